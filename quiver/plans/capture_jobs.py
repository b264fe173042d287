"""Jobs over SQLite capture databases (``capture_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.plans.storage import save
from quiver.session import new_folder
from quiver.sources.capture import capture_recording, scan_captures
from quiver.sources.tables import read_table

FRAME_LIMIT = 20


def capture_db_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 frames of each capture, blobs as signed bytes; unreadable files are reported.

    The scan runs once into a staging folder, from which the frames are
    returned and the unreadable or tableless files are written with a reason.
    """
    scanned = scan_captures(read_table(spark, data_dir, "capture_files"), limit=FRAME_LIMIT)
    staged_path = new_folder(spark, "capture-scan")
    save(scanned, staged_path)
    staged = spark.read.schema(scanned.schema).parquet(staged_path)
    save(staged.where(F.col("reason").isNotNull()).select("path", "reason"), new_folder(spark, "capture-rejects"))
    return staged.where(F.col("reason").isNull()).select(
        "path", capture_recording("path").alias("recording"), "frame_idx", "data_len", "bytes"
    )


def capture_frame_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames whose stored length differs from the blob's size (a null blob has size 0)."""
    scanned = scan_captures(read_table(spark, data_dir, "capture_files"), limit=None, with_bytes=False)
    return scanned.where(F.col("reason").isNull() & ~F.col("data_len").eqNullSafe(F.col("actual_len"))).select(
        "path", "frame_idx", "data_len", "actual_len"
    )
