"""Replaying a mutation log of puts and deletes into the current cells.

Log rows: ``mutation_id`` (write order), ``row_key, family, qualifier``,
``value``, ``version`` and ``kind``:

* ``put`` adds ``(version, value)`` to a cell, replacing an equal version;
* ``delete_columns``, ``delete_family`` and ``delete_row`` at version ``v`` are
  markers: they remove every version ``<= v`` of the cell, of the row's family
  or of the whole row, and also mask puts written later with a version
  ``<= v``;
* ``delete_cell`` removes the single greatest version present in its cell at
  that moment (nothing if the cell is empty).

Markers are order-independent: a put survives them exactly when its version
is above the greatest marker version covering its cell, whenever either was
written. Those surviving puts are also the greatest versions in the cell, so
a ``delete_cell`` removes one of them if any is present, and puts below the
marker never change which. Only cells that carry a ``delete_cell`` need the
write order; their writes are sorted by cell and replayed in one pass per
partition. All other cells resolve with a grouped ``max_by``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.functions.text import CELL_KEY
from quiver.operators.cells import current_cells

_CELL_SCHEMA = pa.schema([*((c, pa.string()) for c in (*CELL_KEY, "value")), ("version", pa.int64())])


def marker_floor(mutations: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``floor``: the greatest delete-marker version covering each cell (null if none)."""
    kind = F.col("kind")
    col_m = (
        mutations.where(kind == "delete_columns")
        .groupBy(*CELL_KEY)
        .agg(F.max("version").alias("_m_col"))
    )
    fam_m = (
        mutations.where(kind == "delete_family")
        .groupBy("row_key", "family")
        .agg(F.max("version").alias("_m_fam"))
    )
    row_m = mutations.where(kind == "delete_row").groupBy("row_key").agg(F.max("version").alias("_m_row"))
    out = (
        cells.join(col_m, CELL_KEY, "left")
        .join(fam_m, ["row_key", "family"], "left")
        .join(row_m, ["row_key"], "left")
    )
    return out.withColumn("floor", F.greatest("_m_col", "_m_fam", "_m_row")).drop("_m_col", "_m_fam", "_m_row")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay puts and delete_cell events of many cells, sorted by cell and write order."""
    cell, present, versions = None, {}, []
    done: list[tuple] = []

    def newest() -> int | None:
        """The greatest version present; deleted ones leave the heap when they come up."""
        while versions and -versions[0] not in present:
            heapq.heappop(versions)
        return -versions[0] if versions else None

    def finish() -> None:
        top = newest()
        if top is not None:
            done.append((*cell, present[top], top))

    def output() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * len(_CELL_SCHEMA)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _CELL_SCHEMA.types, strict=True)], schema=_CELL_SCHEMA)

    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in (*CELL_KEY, "kind", "version", "value")), strict=True)
        for *key, kind, version, value in rows:
            if key != cell:
                finish()
                cell, present, versions = key, {}, []
            if kind == "put":
                if version not in present:
                    heapq.heappush(versions, -version)
                present[version] = value
            elif (top := newest()) is not None:
                del present[top]
        yield output()
        done.clear()
    finish()
    yield output()


def apply_mutations(mutations: DataFrame) -> DataFrame:
    """Current cells after replaying the whole log: greatest remaining version and its value."""
    log = mutations.select("mutation_id", *CELL_KEY, "value", "version", "kind")
    puts = log.where(F.col("kind") == "put")
    surviving = marker_floor(log, puts).where(
        F.col("floor").isNull() | (F.col("version") > F.col("floor"))
    ).drop("floor")

    pops = log.where(F.col("kind") == "delete_cell")
    popped_cells = pops.select(*CELL_KEY).distinct()
    plain = surviving.join(popped_cells, CELL_KEY, "left_anti")
    resolved_plain = current_cells(plain).select(*CELL_KEY, "value", "version")

    contested = surviving.join(popped_cells, CELL_KEY, "left_semi").select(
        *CELL_KEY, "mutation_id", "version", "value", "kind"
    )
    pop_events = pops.select(*CELL_KEY, "mutation_id", "version", "value", "kind")
    events = contested.unionByName(pop_events).repartition(*CELL_KEY).sortWithinPartitions(*CELL_KEY, "mutation_id")
    resolved_popped = events.mapInArrow(_replay, "row_key string, family string, qualifier string, value string, version bigint")
    return resolved_plain.unionByName(resolved_popped)
