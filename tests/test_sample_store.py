"""One samples table kept by several loads: which sample is current, and what is read, reduced and compared."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import _norm
from quiver.operators import samples as S
from quiver.operators.records import records_to_samples
from quiver.plans import recording_jobs
from quiver.sources import mat

STORED = "recording string, channel string, status string, rate_hz int, seq bigint, value double, version bigint, origin string"
SAMPLES = "recording string, channel string, status string, rate_hz int, seq bigint, value double"


def test_samples_of_a_small_file_are_dealt_to_many_tasks(spark, monkeypatch):
    # constant readings, made up for this test: a stored file of them is small whatever their number
    chunks = [(f"{k % 10}.mat", f"{k % 10}", "c", "normal", 1, k // 10 * 100, 100, [0.0] * 100, None) for k in range(100)]
    schema = "path string, recording string, channel string, status string, rate_hz int, start long, n long, readings array<double>, reason string"
    decoded = spark.createDataFrame(chunks, schema).coalesce(1)
    monkeypatch.setattr(recording_jobs, "SAMPLES_PER_TASK", 1000, raising=False)
    samples = recording_jobs.keep_greater_path(decoded, ["channel", "status", "recording"])
    of_task = [r["count"] for r in samples.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(of_task) == 10_000 and max(of_task) <= 3000


def test_numbered_files_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(recording_jobs, "SAMPLES_PER_TASK", 1000)
    rows = [(f"/d/{i:02d}.mat", 0, 500, [1.0] * 500, None) for i in range(20)]
    schema = "path string, start bigint, n bigint, readings array<double>, reason string"
    decoded = spark.createDataFrame(rows, schema).coalesce(1)
    samples = mat.samples_of(recording_jobs.with_samples_before(decoded, [], "before"))
    by_task = samples.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in by_task) == 10_000 and max(r["count"] for r in by_task) <= 2000
    places = samples.select(F.col("before") + F.col("seq")).collect()
    assert sorted(p[0] for p in places) == list(range(10_000))


def _merged(loads):
    merged = {}
    for load in loads:
        merged |= load
    return sorted(((*k, _norm(v)) for k, v in merged.items()), key=str)


def test_levels_of_readings_of_any_size(spark):
    series = {
        "huge": [1e200, -1.7e308, 3e307, 5.0],
        "border": [1.0e100, 1.1e100, -0.9e100],
        "small": [1e-100, 2e-101, 0.0],
        "tiny": [3e-200, -4e-200],
        "zero": [0.0, -0.0],
        "bad": [math.nan, math.inf],
        "some": [math.nan, 3.0, 4.0, -math.inf],
    }
    rows = [(name, "c", "normal", 10, 10 + i, v) for name, values in series.items() for i, v in enumerate(values)]
    rows += [("two seconds", "c", "normal", 2, i, float(i)) for i in (0, 1, 3)] + [("no rate", "c", "normal", 0, 0, 1.0)]
    got = {(r.recording, r.second): r for r in S.level_per_second(spark.createDataFrame(rows, SAMPLES)).collect()}
    assert len(got) == len(series) + 2
    for name, values in series.items():
        row, good = got[name, 1], [v for v in values if math.isfinite(v)]
        assert (row.n_samples, row.n_bad) == (len(values), len(values) - len(good))
        if not good:
            assert row.rms is None and row.peak is None
            continue
        peak = max(map(abs, good))
        rms = peak * math.sqrt(sum((v / peak) ** 2 for v in good) / len(good)) if peak else 0.0
        assert row.peak == peak and row.rms == pytest.approx(rms, rel=1e-12) and row.rms <= row.peak
    assert got["two seconds", 0].rms == pytest.approx(math.sqrt(0.5)) and got["two seconds", 1].n_samples == 1


def _folder_of(spark, folder, tables):
    when = dt.datetime(2026, 3, 1)
    for name, files in tables.items():
        rows = [(p, when, len(c), bytearray(c)) for p, c in files.items()]
        schema = "path string, modification_time timestamp, length long, content binary"
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    entries = [("/d/a", "M1_x", "inner", 25600, True), ("/d/b", "M1_x", "inner", 25600, True), ("/d/c", "M1_x", "Inner", 25600, True)]
    manifest = spark.createDataFrame(entries, "dir string, channel string, status string, rate_hz int, enabled boolean")
    manifest.write.parquet(os.path.join(folder, "channel_manifest.parquet"))
