"""The archive keeps names as they are, in every format, also names that partitioned tables have trouble with."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from quiver.plans import recording_jobs as R
from quiver.sources.matfile import write_level5

# made-up paths: empty names, numbers, dates, reserved words and characters that are special in paths
PATHS = {
    "/data/raw/M1/.mat": ("M1", ""),
    "/data/raw/M1/007.mat": ("M1", "007"),
    "/data/raw/M1/7.mat": ("M1", "7"),
    "/data/raw//r.mat": ("", "r"),
    "/data/raw/2026-03-01/a=b%2F c.mat": ("2026-03-01", "a=b%2F c"),
    "/data/raw/__HIVE_DEFAULT_PARTITION__/null.mat": ("__HIVE_DEFAULT_PARTITION__", "null"),
    "E:\\振动采集\\M2:x\\采集 {1}.mat.mat": ("M2:x", "采集 {1}.mat"),
}
VALUES = [0.1, -0.0, float("nan"), float("inf"), float("-inf"), 1e-300, 123456789.123456789]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive"))
    when = dt.datetime(2026, 3, 1)
    rows = []
    for i, path in enumerate(PATHS):
        content = bytearray(write_level5([("x", np.array([*VALUES, float(i)]))]))
        rows.append((path, when, len(content), content))
    schema = "path string, modification_time timestamp, length long, content binary"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "mat_files.parquet"))
    return folder


def _rows(df):
    return sorted((r.channel, r.recording, r.seq, repr(r.value)) for r in df.collect())


def _expected(names):
    return sorted(
        (*name, seq, repr(v)) for i, name in enumerate(PATHS.values()) if name in names for seq, v in enumerate([*VALUES, float(i)])
    )


def test_parquet_and_text_archives_return_every_name_and_value(spark, data_dir):
    names = list(PATHS.values())
    assert _rows(R.archive_recordings(spark, data_dir)) == _expected(names)
    assert _rows(R.archive_text_partition(spark, data_dir)) == _expected(names)


def test_one_partition_is_chosen_exactly(spark, data_dir):
    assert _rows(R.archive_text_partition(spark, data_dir, "M1", "7")) == _expected([("M1", "7")])
    assert _rows(R.archive_text_partition(spark, data_dir, recording="")) == _expected([("M1", "")])
    assert _rows(R.archive_text_partition(spark, data_dir, "m1", "7")) == []
    plan = R.archive_text_partition(spark, data_dir, "M1", "7")._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "channel" in filters and "recording" in filters


@pytest.mark.parametrize("name", [("M1", ""), ("", "r"), ("2026-03-01", "a=b%2F c")])
def test_orc_copies_and_appends_keep_names(spark, data_dir, name):
    assert _rows(R.convert_to_orc(spark, data_dir, *name)) == _expected([name])
    path = next(p for p, n in PATHS.items() if n == name)
    for fmt in ("parquet", "text", "orc"):
        appended = R.append_partition(spark, data_dir, path, channel="", recording=None, times=2, fmt=fmt)
        assert _rows(appended) == sorted([("", name[1], s, v) for _, _, s, v in _expected([name])] * 2)


def test_merged_series_are_named_after_their_directory(spark, data_dir):
    merged = R.merge_recordings(spark, data_dir).collect()
    series = {}
    for r in merged:
        series.setdefault((r.dir, r.recording), []).append((r.seq, r.value))
    assert set(series) == {
        ("/data/raw/M1", "M1"), ("/data/raw/", ""), ("/data/raw/2026-03-01", "2026-03-01"),
        ("/data/raw/__HIVE_DEFAULT_PARTITION__", "__HIVE_DEFAULT_PARTITION__"), ("E:\\振动采集\\M2:x", "M2:x"),
    }
    joined = sorted(series["/data/raw/M1", "M1"])
    assert [s for s, _ in joined] == list(range(24))
    # by path: .mat, 007.mat, 7.mat
    assert [v for _, v in joined[7::8]] == [0.0, 1.0, 2.0]
