"""Ordinary wide tables to cells and back, and key,value text lines to cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def _as_text(df: DataFrame, name: str):
    t = df.schema[name].dataType
    c = F.col(name)
    if isinstance(t, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(t, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def wide_to_cells(df: DataFrame, key: str, family: str = "info") -> DataFrame:
    """One cell per (record, present column) under one family.

    ``row_key`` is the key column as text, ``qualifier`` the column name and
    ``value`` the value as text (integers in decimal, dates as yyyy-MM-dd,
    strings unchanged, empty strings kept). Null values give no cell.
    """
    columns = [c for c in df.columns if c != key]
    texts = df.select(F.col(key).cast("string").alias("row_key"), *[_as_text(df, c).alias(c) for c in columns])
    long = texts.unpivot(["row_key"], columns, "qualifier", "value")
    return long.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value"
    )


def cells_to_wide(cells: DataFrame, qualifiers: list[str]) -> DataFrame:
    """One row per row key with a text column per qualifier; absent cells are null."""
    return cells.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == F.lit(q), F.col("value"))).alias(q) for q in qualifiers]
    )


def delimited_lines(lines: DataFrame, family: str = "cf1", qualifier: str = "clict_count") -> tuple[DataFrame, DataFrame]:
    """``key,value`` lines as cells of one fixed family and qualifier.

    Fields are kept exactly, spaces included, and the value need not be
    numeric; fields after the second are ignored. Lines with fewer than two
    fields are rejected. A key given more than once keeps the line with the
    greatest ``(source, line_no)``. Returns ``(cells, rejects)``.
    """
    fields = F.split(F.col("line"), ",", -1)
    parsed = lines.withColumn("_f", fields)
    ok = F.size("_f") >= 2
    rejects = parsed.where(~ok | F.col("line").isNull()).select("source", "line_no", "line")
    accepted = parsed.where(ok).select(
        F.get("_f", 0).alias("row_key"), F.get("_f", 1).alias("value"), "source", "line_no"
    )
    cells = accepted.groupBy("row_key").agg(
        F.max_by("value", F.struct("source", "line_no")).alias("value")
    ).select("row_key", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), "value")
    return cells, rejects
