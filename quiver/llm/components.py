"""Connected components of a link table, by rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _closer(links: DataFrame) -> DataFrame:
    """One round: each node's larger neighbours, then each node itself, move to the smallest node next to it.

    The two steps are the large-star and small-star operations; they keep the
    components and shrink every path towards its smallest node.
    """
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    lower = large.groupBy("a").agg(F.min("b").alias("root"))
    moved = large.join(lower, "a")
    return (
        moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
        .where("a <> b")
        .union(lower.select("a", F.col("root").alias("b")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Links may repeat, point either way or from a node to itself. Each round's links are
    checkpointed; the number of rounds grows with the logarithm of the longest
    path. Nodes without a link to another node are not returned.
    """
    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    )
    before = summary(current)
    while before[0]:
        current = _closer(current).checkpoint()
        after = summary(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
