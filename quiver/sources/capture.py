"""Reading frames from SQLite capture databases, on the executors.

A capture is a small SQLite database (``<recording>/sensor.db``) whose table
``sensor_data`` holds opaque frames: ``data`` (a blob) and ``data_len``. The
input is a binary-file listing (``path``, ``content``); each database is
opened in memory from its bytes with the standard library's ``sqlite3``
(``Connection.deserialize``), where the bytes already are, so nothing but
the frames leaves the task. Columns are read by name, so an extra leading
``ts`` column changes nothing, and frames come in ``rowid`` order.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

FRAME_TABLE = "sensor_data"


def read_frames(content: bytes, limit: int | None = None) -> list[tuple[int, int | None, bytes | None]]:
    """``(frame_idx, data_len, data)`` of one database, in rowid order.

    Raises ``LookupError`` when the table is missing and ``sqlite3.Error``
    when the bytes are not a readable database.
    """
    if not content:
        raise sqlite3.DatabaseError("empty file")
    con = sqlite3.connect(":memory:")
    try:
        con.deserialize(content)
        names = {row[1] for row in con.execute(f"PRAGMA table_info({FRAME_TABLE})")}
        if not {"data", "data_len"} <= names:
            raise LookupError("no_table")
        sql = f"SELECT data, data_len FROM {FRAME_TABLE} ORDER BY rowid"
        params: tuple = ()
        if limit is not None:
            sql += " LIMIT ?"
            params = (int(limit),)
        return [(i, n, d) for i, (d, n) in enumerate(con.execute(sql, params))]
    finally:
        con.close()


def _scanner(limit: int | None, with_bytes: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            out = {k: [] for k in ("path", "frame_idx", "data_len", "bytes", "actual_len", "reason")}
            for i, path in enumerate(paths):
                raw = contents[i].as_py() or b""
                try:
                    frames = read_frames(raw, limit)
                    reason = None
                except LookupError:
                    frames, reason = [], "no_table"
                except (sqlite3.Error, ValueError, OverflowError, MemoryError):
                    frames, reason = [], "unreadable"
                if reason is not None:
                    for k, v in (("path", path), ("frame_idx", None), ("data_len", None), ("bytes", None),
                                 ("actual_len", None), ("reason", reason)):
                        out[k].append(v)
                    continue
                for idx, n, data in frames:
                    blob = bytes(data) if isinstance(data, (bytes, bytearray, memoryview)) else None
                    out["path"].append(path)
                    out["frame_idx"].append(idx)
                    out["data_len"].append(int(n) if isinstance(n, int) else None)
                    out["bytes"].append(
                        np.frombuffer(blob, dtype=np.int8) if (with_bytes and blob is not None) else None
                    )
                    out["actual_len"].append(len(blob) if blob is not None else 0)
                    out["reason"].append(None)
            yield pa.RecordBatch.from_pydict(
                {
                    "path": pa.array(out["path"], pa.string()),
                    "frame_idx": pa.array(out["frame_idx"], pa.int64()),
                    "data_len": pa.array(out["data_len"], pa.int32()),
                    "bytes": pa.array(out["bytes"], pa.list_(pa.int8())),
                    "actual_len": pa.array(out["actual_len"], pa.int32()),
                    "reason": pa.array(out["reason"], pa.string()),
                }
            )

    return scan


SCAN_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("frame_idx", LongType()),
        StructField("data_len", IntegerType()),
        StructField("bytes", ArrayType(ByteType())),
        StructField("actual_len", IntegerType()),
        StructField("reason", StringType()),
    ]
)


def scan_captures(files: DataFrame, limit: int | None = 20, with_bytes: bool = True) -> DataFrame:
    """Frames of every capture database, at most ``limit`` per file (None for all).

    Files that are not readable databases, or lack the frame table, give one
    row with ``reason`` (``unreadable`` or ``no_table``) and no frame.
    """
    return files.select("path", "content").mapInArrow(_scanner(limit, with_bytes), SCAN_SCHEMA)


def capture_recording(path: str = "path"):
    """The directory holding a capture file (either separator)."""
    return F.element_at(F.split(F.col(path), r"[/\\]", -1), -2)
