"""Key-range layout of cell tables and globally ordered cell batches.

Row keys lead with the zero-padded position, so a table split at fixed text
points spreads one recording's positions over many ranges. Keys compare as
binary text: ``10000000_x`` sorts between ``0999999`` and ``1500000``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.ranking import number_within


def split_points(count: int = 19, step: int = 500_000, width: int = 7) -> list[str]:
    """Text split points ``step, 2*step, ...`` zero-padded to ``width`` digits.

    The defaults give the 19 points ``0500000`` to ``9500000``, i.e. 20 ranges.
    """
    return [str(step * i).zfill(width) for i in range(1, count + 1)]


def range_bucket(key: str = "row_key", points: list[str] | None = None):
    """Number of split points at or below the key: a split point starts its range."""
    pts = F.array(*[F.lit(p) for p in (points or split_points())])
    return F.size(F.filter(pts, lambda p: p <= F.col(key))).cast("int")


def range_buckets(cells: DataFrame, points: list[str] | None = None) -> DataFrame:
    """Each distinct row key with its preset key range."""
    return cells.select("row_key").distinct().select("row_key", range_bucket("row_key", points).alias("bucket"))


def range_profile(cells: DataFrame, points: list[str] | None = None) -> DataFrame:
    """Distinct row keys and cells per non-empty key range, labelled ``part_<bucket>``."""
    return (
        cells.withColumn("bucket", range_bucket("row_key", points))
        .groupBy("bucket")
        .agg(F.count_distinct("row_key").alias("n_rows"), F.count(F.lit(1)).alias("n_cells"))
        .select(F.concat(F.lit("part_"), F.col("bucket").cast("string")).alias("label"), "n_rows", "n_cells")
    )


def sort_cells(cells: DataFrame) -> DataFrame:
    """Every cell with ``ord``, its 0-based place in (row_key, family, qualifier, value) order.

    A range-partitioned sort numbers rows without a single-task global window.
    Partition ``i`` holds only positions below those of partition ``i + 1``,
    so sorting within partitions gives a globally ordered result without a
    second shuffle.
    """
    order = ["row_key", "family", "qualifier", "value"]
    numbered = number_within(cells.select(*order), [], order, name="ord")
    return numbered.select("ord", *order).sortWithinPartitions("ord")
