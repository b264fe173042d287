"""Cell table operators: hand-worked cases and a brute-force replay of the mutation log."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from compare import assert_same, rows_of
from quiver.operators import cells as C
from quiver.operators.mutations import apply_mutations

LOG_SCHEMA = (
    "mutation_id bigint, row_key string, family string, qualifier string, value string, version bigint, kind string"
)

# A small sparse table: eight current cells in two families.
SPARSE = [
    ("rowkey1", "family1", "name1", "ann"),
    ("rowkey1", "family2", "name1", "cm"),
    ("rowkey2", "family1", "age", "30"),
    ("rowkey2", "family1", "sex", "f"),
    ("rowkey2", "family2", "name1", "zz"),
    ("rowkey3", "family1", "name1", "bo"),
    ("rowkey3", "family2", "name1", "cm"),
    ("rowkey20", "family1", "age", "41"),
]


@pytest.fixture()
def sparse(spark):
    rows = [(i + 1, r, f, q, v, 1, "put") for i, (r, f, q, v) in enumerate(SPARSE)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _current(log):
    return C.current_cells(C.puts(log))


def test_count_rows_counts_row_keys_not_cells(sparse):
    assert C.count_rows(_current(sparse)).first().asDict() == {"n_rows": 4, "n_cells": 8}


def test_scan_family_gives_null_for_rows_without_the_column(sparse):
    got = {r.row_key: r.value for r in C.scan_family(_current(sparse), "family1", "age").collect()}
    assert got == {"rowkey1": None, "rowkey2": "30", "rowkey20": "41", "rowkey3": None}


def test_regex_scan_matches_anywhere_in_the_key(sparse):
    got = C.key_regex_scan(_current(sparse), "rowkey2").collect()
    assert sorted({r.row_key for r in got}) == ["rowkey2", "rowkey20"] and len(got) == 4


def test_multi_get_keeps_request_order_and_skips_absent_keys(spark, sparse):
    keys = spark.createDataFrame([(0, "rowkey3"), (1, "rowkey9"), (2, "rowkey1")], "request_idx int, row_key string")
    got = [r.value for r in C.multi_get(_current(sparse), keys).collect()]
    assert got == ["bo", "cm", "ann", "cm"]


def test_value_filter_keeps_rows_missing_the_column(sparse):
    kept = C.column_value_filter(_current(sparse), "family2", "name1", "cm").collect()
    assert sorted({r.row_key for r in kept}) == ["rowkey1", "rowkey20", "rowkey3"] and len(kept) == 5
    strict = C.column_value_filter(_current(sparse), "family2", "name1", "cm", keep_missing=False).collect()
    assert len(strict) == 4


def test_upsert_then_delete_latest(spark, sparse):
    update = spark.createDataFrame([(100, "rowkey1", "family1", "name1", "amy", 2, "put")], LOG_SCHEMA)
    log = sparse.unionByName(update)
    current = {(r.row_key, r.family, r.qualifier): r.value for r in _current(log).collect()}
    assert len(current) == 8 and current[("rowkey1", "family1", "name1")] == "amy"
    target = update.select("row_key", "family", "qualifier")
    one = C.delete_latest(C.stored_versions(C.puts(log), 1), target)
    assert one.count() == 7
    two = C.delete_latest(C.stored_versions(C.puts(log), 2), target).collect()
    assert len(two) == 8 and ("rowkey1", "ann") in {(r.row_key, r.value) for r in two}


def test_deletes_by_column_family_and_row(spark, sparse):
    versions = C.stored_versions(C.puts(sparse), 3)
    cols = spark.createDataFrame([("rowkey2", "family1", "age"), ("rowkey2", "family1", "sex")], "row_key string, family string, qualifier string")
    assert C.delete_columns(versions, cols).count() == 6
    fam = spark.createDataFrame([("rowkey3", "family1")], "row_key string, family string")
    assert C.delete_family(versions, fam).count() == 7
    rows = spark.createDataFrame([("rowkey2",)], "row_key string")
    assert C.delete_rows(versions, rows).count() == 5


def test_purge_matching_rows_deletes_whole_rows(sparse):
    matched, remaining = C.purge_matching_rows(_current(sparse), "rowkey2", "family1", "sex")
    assert [r.row_key for r in matched.collect()] == ["rowkey2"]
    rest = remaining.collect()
    assert len(rest) == 5 and "rowkey20" in {r.row_key for r in rest} and "rowkey2" not in {r.row_key for r in rest}


def test_assemble_rows_sorts_family_then_qualifier(sparse):
    got = {r.row_key: [tuple(c) for c in r.cells] for r in C.assemble_rows(_current(sparse)).collect()}
    assert got["rowkey2"] == [("family1", "age", "30"), ("family1", "sex", "f"), ("family2", "name1", "zz")]


def replay_by_hand(rows):
    """The mutation log replayed one write at a time, as the log describes it."""
    cells: dict[tuple, dict[int, str]] = {}
    markers: list[tuple[str, tuple, int]] = []

    def masked(cell, version):
        for scope, key, v in markers:
            if version <= v and (
                (scope == "col" and key == cell)
                or (scope == "fam" and key == cell[:2])
                or (scope == "row" and key == cell[:1])
            ):
                return True
        return False

    for r in sorted(rows, key=lambda r: r["mutation_id"]):
        cell = (r["row_key"], r["family"], r["qualifier"])
        kind, version = r["kind"], r["version"]
        if kind == "put":
            if not masked(cell, version):
                cells.setdefault(cell, {})[version] = r["value"]
        elif kind == "delete_cell":
            present = cells.get(cell)
            if present:
                del present[max(present)]
        else:
            scope, key = {
                "delete_columns": ("col", cell),
                "delete_family": ("fam", cell[:2]),
                "delete_row": ("row", cell[:1]),
            }[kind]
            markers.append((scope, key, version))
            for c, versions in cells.items():
                if (scope == "col" and c == key) or (scope == "fam" and c[:2] == key) or (scope == "row" and c[:1] == key):
                    for v in [v for v in versions if v <= version]:
                        del versions[v]
    out = []
    for cell, versions in cells.items():
        if versions:
            top = max(versions)
            out.append((*cell, versions[top], top))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mutation_replay_matches_a_sequential_replay(spark, folder):
    import os

    from conftest import data_root

    path = os.path.join(data_root(), folder, "cell_mutations.parquet")
    rows = pq.read_table(path).to_pylist()
    expected = rows_of(spark.createDataFrame(replay_by_hand(rows), "row_key string, family string, qualifier string, value string, version bigint"))
    log = spark.read.parquet(path)
    got = apply_mutations(log)
    assert rows_of(got) == expected


def test_replay_handles_delete_cell_order_and_masking(spark):
    # Made-up log: a delete_cell pops the newest version present at its time;
    # a column marker masks a put written after it with an older version.
    log = spark.createDataFrame(
        [
            (1, "r", "f", "q", "a", 5, "put"),
            (2, "r", "f", "q", "b", 7, "put"),
            (3, "r", "f", "q", None, 0, "delete_cell"),
            (4, "r", "f", "q", "c", 9, "put"),
            (5, "r", "f", "q2", "x", 3, "put"),
            (6, "r", "f", "q2", None, 4, "delete_columns"),
            (7, "r", "f", "q2", "y", 2, "put"),
            (8, "r", "f", "q2", "z", 6, "put"),
        ],
        LOG_SCHEMA,
    )
    got = {(r.qualifier, r.value, r.version) for r in apply_mutations(log).collect()}
    assert got == {("q", "c", 9), ("q2", "z", 6)}
    assert_same(apply_mutations(log), rows_of(apply_mutations(log)))


def test_replay_of_busy_cells_matches_a_sequential_replay(spark):
    import random

    rnd = random.Random(7)
    rows = []
    kinds = ["put"] * 12 + ["delete_cell"] * 4 + ["delete_columns", "delete_family", "delete_row"]
    for i in range(1, 1500):
        kind = rnd.choice(kinds)
        row, qual = rnd.choice(["r1", "r2"]), rnd.choice(["a", "b"])
        fam = None if kind == "delete_row" else "f"
        q = None if kind in ("delete_row", "delete_family") else qual
        value = f"v{i}" if kind == "put" else None
        rows.append({"mutation_id": i, "row_key": row, "family": fam, "qualifier": q, "value": value,
                     "version": rnd.randint(0, 400), "kind": kind})
    expected = rows_of(spark.createDataFrame(replay_by_hand(rows), "row_key string, family string, qualifier string, value string, version bigint"))
    log = spark.createDataFrame([tuple(r[c] for c in ("mutation_id", "row_key", "family", "qualifier", "value", "version", "kind")) for r in rows], LOG_SCHEMA)
    assert rows_of(apply_mutations(log)) == expected
