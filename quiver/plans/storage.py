"""Writing job outputs and reading them back.

A job that stores a table returns what was stored: it writes into a fresh
folder of the shared work area and reads the folder back, which also cuts
the lineage for whatever follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quiver.session import new_folder


def save(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
    options: dict[str, str] | None = None,
) -> None:
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def save_and_read(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a new folder named after ``name`` and return the stored table."""
    path = new_folder(spark, name)
    save(df, path, fmt=fmt, partition_by=partition_by, options=options)
    # An explicit schema keeps partition values as written ('007' stays text).
    reader = spark.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
    out = reader.load(path)
    return out.select(*df.columns)


# What a label's folder name starts with. Spark stores an empty partition value
# as null, and reads one name back as null; neither can happen with a mark.
LABEL_MARK = "~"


def write_by_label(
    df: DataFrame,
    path: str,
    labels: list[str],
    fmt: str = "parquet",
    mode: str = "append",
    options: dict[str, str] | None = None,
    order: list[str] | None = None,
) -> None:
    """Write ``df`` partitioned by text labels, so that any text comes back unchanged.

    Spark itself escapes characters that are special in paths. A null label stays null.
    Each file is sorted by the columns of ``order``. The sort takes the marked labels first,
    as the write needs them, so that it doesn't sort the rows again.
    """
    marked = df.withColumns({c: F.concat(F.lit(LABEL_MARK), F.col(c)) for c in labels})
    if order:
        marked = marked.sortWithinPartitions(*labels, *order)
    save(marked, path, fmt=fmt, partition_by=labels, mode=mode, options=options)


def read_by_label(
    spark: SparkSession, path: str, schema: str | StructType, labels: list[str], fmt: str = "parquet", only: dict[str, str] | None = None
) -> DataFrame:
    """Read what :func:`write_by_label` wrote; ``only`` names the labels to keep, and no other partition is read."""
    stored = spark.read.format(fmt).schema(schema).load(path)
    for label, value in (only or {}).items():
        stored = stored.where(F.col(label) == F.lit(LABEL_MARK + value))
    return stored.withColumns({c: F.expr(f"substring(`{c}`, {len(LABEL_MARK) + 1})") for c in labels})
