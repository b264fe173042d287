"""MAT Level 5 decoding: hand-assembled files, and Spark jobs against a direct decode."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from compare import rows_of
from conftest import data_root
from quiver.plans import recording_jobs
from quiver.sources import mat
from quiver.sources.matfile import MatDecodeError, read_variable, write_level5


def _tag(kind, payload, endian="<"):
    return struct.pack(endian + "II", kind, len(payload)) + payload + b"\0" * ((-len(payload)) % 8)


def _small(kind, payload, endian="<"):
    """A small element: byte count in the upper half of the first word, data in the tag."""
    halves = (len(payload), kind) if endian == ">" else (kind, len(payload))
    return struct.pack(endian + "HH", *halves) + payload.ljust(4, b"\0")


def _header(endian="<", version=0x0100):
    text = b"MATLAB 5.0 MAT-file, hand made".ljust(116, b" ") + b"\0" * 8
    return text + struct.pack(endian + "H", version) + (b"IM" if endian == "<" else b"MI")


def _matrix(cls, dims, name, real, real_kind, endian="<", complex_part=None):
    flags = struct.pack(endian + "II", cls | (0x0800 if complex_part is not None else 0), 0)
    body = _tag(6, flags, endian) + _tag(5, struct.pack(endian + "ii", *dims), endian)
    body += _small(1, name, endian) if len(name) <= 4 else _tag(1, name, endian)
    body += _tag(real_kind, real, endian)
    if complex_part is not None:
        body += _tag(real_kind, complex_part, endian)
    return _tag(14, body, endian)


def test_round_trip_of_written_files():
    data = np.array([[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]])
    for endian in "<>":
        for compress in (False, True):
            var = read_variable(write_level5([("x", data)], endian=endian, compress=compress))
            assert var.dims == (2, 3)
            assert var.ordered("column").tolist() == [1, 4, 2, 5, 3, 6]
            assert var.ordered("row").tolist() == [1, 2, 3, 4, 5, 6]


def test_hand_assembled_big_endian_int16_storage_after_a_char_variable():
    e = ">"
    chars = _matrix(4, (1, 2), b"c", struct.pack(e + "HH", 104, 105), 4, e)
    values = _matrix(6, (3, 1), b"sig", np.array([7, -2, 300], dtype=">i2").tobytes(), 3, e)
    var = read_variable(_header(e) + chars + values)
    assert var.name == "sig" and var.values.tolist() == [7.0, -2.0, 300.0]


def test_special_values_survive():
    vals = np.array([np.nan, np.inf, -np.inf, -0.0, 1e-4, 1e7])
    got = read_variable(write_level5([("v", vals)])).values
    assert np.isnan(got[0]) and got[1] == np.inf and got[2] == -np.inf
    assert np.signbit(got[3]) and got[4] == 1e-4 and got[5] == 1e7


def test_first_double_matrix_is_chosen_and_named_variable_can_be_picked():
    content = write_level5([("a", np.array([1.0, 2.0])), ("b", np.array([3.0]))])
    assert read_variable(content).values.tolist() == [1.0, 2.0]
    assert read_variable(content, "b").values.tolist() == [3.0]


@pytest.mark.parametrize(
    "content,reason",
    [
        (b"", "empty"),
        (_header(version=0x0200), "not_level5"),
        (b"x" * 200, "not_level5"),
        (write_level5([("x", np.arange(10.0))])[:-12], "truncated"),
        (_header() + struct.pack("<II", 15, 40) + zlib.compress(b"\1" * 64)[:20] + b"\0" * 20, "truncated"),
        (_header() + _matrix(6, (2, 1), b"z", np.ones(2).tobytes(), 9, complex_part=np.ones(2).tobytes()), "complex"),
        (_header() + _matrix(4, (1, 2), b"c", b"hihi", 4), "no_numeric_variable"),
        (_header(), "no_numeric_variable"),
        (write_level5([("x", np.empty((0, 1)))]), "no_elements"),
    ],
)
def test_reject_reasons(content, reason):
    with pytest.raises(MatDecodeError) as err:
        read_variable(content)
    assert err.value.reason == reason


def _direct(folder, order="column"):
    """Decode every '.mat' file of a table in plain Python."""
    samples, rejects = [], []
    for row in pq.read_table(os.path.join(data_root(), folder, "mat_files.parquet")).to_pylist():
        if not row["path"].endswith(".mat"):
            continue
        try:
            values = read_variable(row["content"]).ordered(order)
        except MatDecodeError as err:
            rejects.append((row["path"], err.reason))
            continue
        samples.extend((row["path"], i, float(v)) for i, v in enumerate(values))
    return samples, rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spark_decode_equals_direct_decode(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    samples, rejects = _direct(folder)
    got = recording_jobs.mat_samples(spark, data_dir).select("path", "seq", "value")
    from collections import Counter

    from compare import _norm

    assert rows_of(got) == Counter(tuple(_norm(x) for x in r) for r in samples)
    got_rejects = recording_jobs.mat_decode_rejects(spark, data_dir)
    assert sorted(map(tuple, got_rejects.collect())) == sorted(rejects)


def test_row_major_flatten_equals_direct_decode(spark, sf001):
    samples, _ = _direct("sf0.01", order="row")
    got = recording_jobs.matrix_flatten(spark, sf001)
    assert got.count() == len(samples)
    row = {(p, s): v for p, s, v in samples}
    for r in got.sample(0.01, seed=1).collect():
        assert row[(r.path, r.seq)] == r.value or (np.isnan(r.value) and np.isnan(row[(r.path, r.seq)]))


def test_small_batches_split_large_matrices(spark):
    content = write_level5([("x", np.arange(25.0))])
    files = spark.createDataFrame([("d/a.mat", content)], "path string, content binary")
    out = mat.samples_of(mat.decode_files(files, chunk_elements=4)).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(25)) and out[-1].value == 24.0


def test_merge_numbers_each_directory_continuously(spark, sf001):
    samples, _ = _direct("sf0.01")
    got = recording_jobs.merge_recordings(spark, sf001)
    dirs = {}
    for path, i, v in sorted(samples):
        d = path[: max(path.rfind("/"), path.rfind("\\"))]
        dirs.setdefault(d, []).append(v)
    assert got.count() == len(samples)
    for d, values in dirs.items():
        seqs = [r.seq for r in got.where(got.dir == d).select("seq").collect()]
        assert sorted(seqs) == list(range(len(values)))


@pytest.mark.parametrize("fmt", ["text", "orc", "parquet"])
def test_appending_twice_duplicates_rows(spark, sf001, fmt):
    samples, _ = _direct("sf0.01")
    path = sorted({p for p, _, _ in samples})[0]
    got = recording_jobs.append_partition(spark, sf001, path=path, channel="c", recording="r", times=2, fmt=fmt)
    mine = [v for p, _, v in samples if p == path]
    assert got.count() == 2 * len(mine)
    assert got.select("seq").distinct().count() == len(mine)
