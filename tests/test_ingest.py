"""Load jobs against a plain-Python reading of the same tables.

The expected rows are computed file by file from the Parquet tables with the
rules of each load (manifest matching, seeded draw, decode, naming), without
Spark.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from compare import _norm, rows_of
from conftest import data_root
from quiver.plans import recording_jobs as R
from quiver.sources.matfile import MatDecodeError, read_variable

ROOTS = ("/data/raw", "E:\\振动采集")


def _tables(folder):
    base = os.path.join(data_root(), folder)
    files = pq.read_table(os.path.join(base, "mat_files.parquet")).to_pylist()
    manifest = pq.read_table(os.path.join(base, "channel_manifest.parquet")).to_pylist()
    entries = sorted({(m["dir"], m["channel"], m["status"], m["rate_hz"]) for m in manifest if m["enabled"]})
    return base, files, entries


def _name(path):
    base = path.replace("\\", "/").rsplit("/", 1)[-1]
    return base[: -len(".mat")] if base.endswith(".mat") else base


def _label(path, entries):
    hits = [e for e in entries if path.startswith(e[0] + "/") or path.startswith(e[0] + "\\")]
    return max(hits, key=lambda e: len(e[0])) if hits else None


def _decode(content):
    try:
        return read_variable(content).values
    except MatDecodeError:
        return None


def _drawn(files, entries, n=100):
    per_entry = {}
    for f in files:
        if f["path"].endswith(".mat"):
            e = _label(f["path"], entries)
            if e is not None:
                per_entry.setdefault(e, []).append(f)
    drawn = []
    for e, fs in per_entry.items():
        fs.sort(key=lambda f: (hashlib.md5(("42:" + f["path"]).encode()).hexdigest(), f["path"]))
        drawn.extend((e, f) for f in fs[:n])
    return per_entry, drawn


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_recordings(spark, folder):
    base, files, entries = _tables(folder)
    _, drawn = _drawn(files, entries)
    best = {}
    for (d, channel, status, rate), f in sorted(drawn, key=lambda x: x[1]["path"]):
        values = _decode(f["content"])
        if values is None:
            continue
        for i, v in enumerate(values):
            best[(_name(f["path"]), channel, status, rate, i)] = float(v)
    expected = Counter(_norm(k + (v,)) for k, v in best.items())
    assert rows_of(R.ingest_recordings(spark, base)) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_report(spark, folder):
    base, files, entries = _tables(folder)
    per_entry, drawn = _drawn(files, entries)
    expected = Counter()
    for e in entries:
        mine = [f for ee, f in drawn if ee == e]
        decoded = [v for v in (_decode(f["content"]) for f in mine) if v is not None]
        expected[(e[0], e[1], e[2], len(per_entry.get(e, [])), len(mine), len(decoded), sum(len(v) for v in decoded))] += 1
    assert rows_of(R.ingest_report(spark, base)) == expected


def test_bulk_load_cells_and_sorted_disjoint_files(spark, sf001):
    base, files, entries = _tables("sf0.01")
    _, drawn = _drawn(files, entries)
    cells = {}
    for (d, channel, status, rate), f in drawn:
        values = _decode(f["content"])
        for i, v in enumerate(values if values is not None else []):
            key = (f"{i:07d}_{_name(f['path'])}", status, f"{channel}_{rate}")
            cells[key] = max(cells.get(key, float("-inf")), float(v))
    got = R.bulk_load_sorted(spark, base)
    assert {(r.row_key, r.family, r.qualifier): float(r.value) for r in got.collect()} == cells
    from pyspark.sql import functions as F

    ranges = got.groupBy(F.input_file_name().alias("f")).agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"))
    spans = sorted((r.lo, r.hi) for r in ranges.collect())
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_recordings(spark, folder):
    base, files, _ = _tables(folder)
    best = {}
    for f in sorted(files, key=lambda f: f["path"]):
        p = f["path"]
        root = next((r for r in ROOTS if p.startswith(r + "/") or p.startswith(r + "\\")), None)
        if root is None or not p.endswith(".mat"):
            continue
        channel = p[len(root) + 1 :].replace("\\", "/").split("/")[0]
        values = _decode(f["content"])
        for i, v in enumerate(values if values is not None else []):
            best[(channel, _name(p), i)] = float(v)
    expected = Counter(_norm(k + (v,)) for k, v in best.items())
    assert rows_of(R.archive_recordings(spark, base)) == expected


def test_publish_samples(spark, sf001):
    base, files, entries = _tables("sf0.01")
    expected = Counter()
    by_entry = {}
    for f in files:
        e = _label(f["path"], entries) if f["path"].endswith(".mat") else None
        if e is not None:
            by_entry.setdefault(e, []).append(f)
    for e, fs in by_entry.items():
        ord_ = 0
        for f in sorted(fs, key=lambda f: f["path"]):
            values = _decode(f["content"])
            for i, v in enumerate(values if values is not None else []):
                expected[(e[0], ord_, f"{i:07d}", (_name(f["path"]), e[2], f"{e[1]}_{e[3]}", float(v)))] += 1
                ord_ += 1
    got = Counter()
    for r in R.publish_samples(spark, base).collect():
        rec, status, qual, reading = r.value.split("\t")
        got[(r.entry_dir, r.ord, r.key, (rec, status, qual, float(reading)))] += 1
    assert got == expected
