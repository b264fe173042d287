"""SQLite capture scans and path-only file jobs on small tables built here."""

from __future__ import annotations

import os
import sqlite3

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from quiver.sources.capture import read_frames, scan_captures


def _database(frames, table="sensor_data", extra_ts=False) -> bytes:
    con = sqlite3.connect(":memory:")
    cols = "ts INTEGER, data BLOB, data_len INTEGER" if extra_ts else "data BLOB, data_len INTEGER"
    con.execute(f"CREATE TABLE {table} ({cols})")
    for i, (blob, n) in enumerate(frames):
        if extra_ts:
            con.execute(f"INSERT INTO {table} VALUES (?, ?, ?)", (i, blob, n))
        else:
            con.execute(f"INSERT INTO {table} VALUES (?, ?)", (blob, n))
    con.commit()
    return con.serialize()


def test_scan_limits_frames_per_file_and_shows_signed_bytes(spark):
    first = _database([(bytes([0, 0x7F, 0x80, 0xFF]), 4)] + [(b"ab", 2)] * 24)
    second = _database([(b"xyz", 3)] * 25, extra_ts=True)
    files = spark.createDataFrame(
        [("/c/rec_a/sensor.db", first), ("E:\\c\\rec_b\\sensor.db", second)], "path string, content binary"
    )
    rows = scan_captures(files, limit=20).where("reason IS NULL").collect()
    assert len(rows) == 40
    head = [r for r in rows if r.path.startswith("/c/rec_a") and r.frame_idx == 0][0]
    assert head.bytes == [0, 127, -128, -1] and head.data_len == 4


def test_unreadable_and_tableless_files_are_reported(spark):
    good = _database([(b"a", 1)])
    files = spark.createDataFrame(
        [
            ("/c/a/sensor.db", good[: len(good) // 2]),  # made up for the test: a cut-off copy
            ("/c/b/sensor.db", _database([(b"a", 1)], table="sensor_data_bak")),
            ("/c/c/sensor.db", b""),
        ],
        "path string, content binary",
    )
    reasons = {r.path: r.reason for r in scan_captures(files).collect()}
    assert reasons["/c/b/sensor.db"] == "no_table"
    assert reasons["/c/a/sensor.db"] == "unreadable"
    assert reasons["/c/c/sensor.db"] == "unreadable"


def test_null_blobs_and_wrong_lengths(spark):
    db = _database([(None, 0), (b"abc", 5), (b"ab", 2)])
    files = spark.createDataFrame([("/c/r/sensor.db", db)], "path string, content binary")
    rows = {r.frame_idx: r for r in scan_captures(files, limit=None).collect()}
    assert rows[0].bytes is None and rows[0].actual_len == 0
    assert rows[1].data_len == 5 and rows[1].actual_len == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_capture_job_equals_direct_read(spark, folder):
    from quiver.plans.capture_jobs import capture_db_scan, capture_frame_mismatch

    expected, mismatched = [], []
    for row in pq.read_table(os.path.join(data_root(), folder, "capture_files.parquet")).to_pylist():
        try:
            frames = read_frames(row["content"])
        except (LookupError, sqlite3.Error, MemoryError):
            continue
        for i, n, d in frames:
            size = len(d) if d is not None else 0
            if i < 20:
                expected.append((row["path"], i, n))
            if n != size:
                mismatched.append((row["path"], i, n, size))
    got = capture_db_scan(spark, os.path.join(data_root(), folder))
    assert sorted((r.path, r.frame_idx, r.data_len) for r in got.collect()) == sorted(expected)
    got = capture_frame_mismatch(spark, os.path.join(data_root(), folder))
    assert sorted(map(tuple, got.collect())) == sorted(mismatched)


def test_files_listed_from_disk_decode_like_the_table(spark, scratch_dir):
    import numpy as np

    from quiver.sources import mat
    from quiver.sources.files import list_files, read_files
    from quiver.sources.matfile import write_level5

    root = os.path.join(scratch_dir, "raw")
    os.makedirs(os.path.join(root, "M1", "_new", ".late"))
    names = ["M1/r.mat", "M1/_new/_r.mat", "M1/_new/.late/.r.mat", "top.mat"]
    for i, name in enumerate(names):
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(write_level5([("x", np.arange(5.0) + i)]))
    for name in ("M1/notes.txt", "M1/empty.mat"):
        open(os.path.join(root, name), "w").close()
    listing = list_files(spark, root)
    assert {r.path: r.length for r in listing.collect() if not r.length} == {"M1/notes.txt": 0, "M1/empty.mat": 0}
    decoded = mat.decode_files(read_files(mat.mat_paths(listing), f"file:{root}"))
    assert sorted(map(tuple, mat.samples_of(decoded).collect())) == sorted(
        (name, k, float(k + i)) for i, name in enumerate(names) for k in range(5)
    )
    assert [tuple(r) for r in mat.rejects_of(decoded).collect()] == [("M1/empty.mat", "empty")]
