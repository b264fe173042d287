"""Files of a folder, as a table: ``path, modification_time, length`` and, once read, ``content``.

Spark's own listing leaves out empty files and names that start with ``_`` or
``.``, which recordings may have. Here tasks list the folders of one depth
after another, and tasks read the files, so neither passes through the driver.

``root`` is a path or URI that pyarrow can open (local or mounted folders,
``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.plans.storage import save_and_read

#: Bytes of files that one task reads.
BYTES_PER_TASK = 128 << 20
_LISTED = "path string, is_folder boolean, length long, modification_time timestamp"


def open_folder(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` at any depth, with its path relative to ``root``; none is opened."""

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_folder(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": pa.array([f"{folder}/{f.base_name}".lstrip("/") for f in found], pa.string()),
                        "is_folder": pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_()),
                        "length": pa.array([f.size for f in found], pa.int64()),
                        "modification_time": pa.array([f.mtime for f in found], pa.timestamp("us", "UTC")),
                    }
                )

    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        level = save_and_read(spark, folders.repartition("path").mapInArrow(children, _LISTED), "listing")
        levels.append(level.where(~F.col("is_folder")).drop("is_folder"))
        folders = level.where("is_folder").select("path")
    return reduce(DataFrame.union, levels)


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Listed files of ``root`` with their ``content``, read by tasks that take about BYTES_PER_TASK each."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_folder(root)
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                with filesystem.open_input_stream(f"{base}/{path}") as file:
                    content = pa.array([file.read()], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, content], [*batch.schema.names, "content"])

    tasks = 1 + (files.agg(F.sum("length")).first()[0] or 0) // BYTES_PER_TASK
    return files.repartition(tasks).mapInArrow(read, f"{schema}, content binary")
