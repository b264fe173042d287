"""Gap-free numbering and running sums within groups, without gathering a group in one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to one task; a recording that holds a third of the data would then be
sorted by one core. The functions here instead range-partition on
``(group, order)``, so a large group is spread over many partitions, work out
each row's position (or running sum) inside its partition, and add the total
of the partitions before it. Only small tables (one row per partition, one
row per partition and group) are aggregated on the side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.session import work_root

_PID = "_quiver_pid"
_POS = "_quiver_pos"
_LOCAL = "_quiver_local"


def _null_safe_on(left: str, right: str, cols: list[str]) -> Column:
    """Join condition on equal columns of two aliased sides, nulls matching nulls."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def _within(
    df: DataFrame,
    group: list[str],
    order: list[str | Column],
    name: str,
    weight: str | None,
    num_partitions: int | None,
) -> DataFrame:
    cols = df.columns
    work_root(df.sparkSession)  # makes sure a checkpoint directory is set
    keys = [F.col(c) for c in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    spread = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    staged = (
        spread.sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        # monotonically_increasing_id puts the partition id in the upper bits
        # and the row's position inside the partition in the lower 33 bits.
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    if weight is None:
        local = staged.withColumn(_LOCAL, F.col(_POS))
        amount = F.count(F.lit(1))
    else:
        # Rows of one range partition only, so this window is bounded by the
        # partition size, not by the group size.
        before = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
        local = staged.withColumn(_LOCAL, F.coalesce(F.sum(weight).over(before), F.lit(0)))
        amount = F.coalesce(F.sum(weight), F.lit(0))

    # One row per partition: the total of the partitions before it. Bounded
    # by the partition count, so it is broadcast.
    totals = staged.groupBy(_PID).agg(amount.alias("_n"))
    earlier = F.coalesce(F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(totals.select(_PID, earlier.alias("_base")))
    placed = local.join(offsets, _PID).withColumn("_global", F.col("_base") + F.col(_LOCAL))

    if not group:
        return placed.select(*cols, F.col("_global").alias(name))

    # One row per (partition, group) chunk; a group starts at the smallest
    # global value over its chunks.
    chunks = placed.groupBy(_PID, *group).agg(F.min("_global").alias("_chunk_start"))
    starts = chunks.groupBy(*group).agg(F.min("_chunk_start").alias("_group_start"))
    chunk_info = (
        chunks.alias("c")
        .join(starts.alias("s"), _null_safe_on("c", "s", group))
        .select(*[F.col(f"c.{c}").alias(c) for c in [_PID, *group]], F.col("s._group_start"))
    )
    # Joining on (partition, group) keeps a large group spread over its partitions.
    joined = placed.alias("d").join(chunk_info.alias("k"), _null_safe_on("d", "k", [_PID, *group]))
    return joined.select(
        *[F.col(f"d.{c}").alias(c) for c in cols],
        (F.col("d._global") - F.col("k._group_start")).alias(name),
    )


def number_within(
    df: DataFrame,
    group: list[str],
    order: list[str | Column],
    name: str = "ord",
    num_partitions: int | None = None,
    small_rows: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group.

    Rows are ordered by ``order`` inside each ``group``; ties get consecutive
    positions in an arbitrary order. With an empty ``group`` the position is
    global. The sorted rows are checkpointed into the session's checkpoint
    directory, so positions are fixed once computed and survive lost executors.
    With ``small_rows`` set, an input that a count shows to have at most that
    many rows is numbered with a plain window instead.
    """
    if small_rows is not None and df.count() <= small_rows:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))
    return _within(df, group, order, name, None, num_partitions)


# Inputs of at most this many rows are small enough for one window sort.
SMALL_ROWS = 1_000_000


def sum_before_within(
    df: DataFrame,
    group: list[str],
    order: list[str | Column],
    weight: str,
    name: str = "base",
    num_partitions: int | None = None,
    small_rows: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows before each row in its group.

    This is a row's offset when the rows of a group are laid end to end, such
    as a file's first position when a directory's files are concatenated.
    Inputs are usually small tables (one row per file); when a count shows
    at most ``small_rows`` rows (default ``SMALL_ROWS``), a plain window does
    the job, and larger inputs take the range-partitioned path.
    """
    limit = SMALL_ROWS if small_rows is None else small_rows
    if df.count() <= limit:
        before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.coalesce(F.sum(weight).over(before), F.lit(0)))
    return _within(df, group, order, name, weight, num_partitions)


def number_by_blocks(df: DataFrame, group: list[str], order: str, name: str = "ord", block: int = 1 << 16) -> DataFrame:
    """Add ``name``: the 0-based position within the group, for a distinct integer ``order``.

    Rows are cut into blocks of ``block`` consecutive ``order`` values; each
    row is numbered inside its block by a window that holds at most one block
    of one group, and the counts of the group's earlier blocks (one row per
    block) are added. Unlike :func:`number_within` this needs no sampling or
    checkpoint, but it relies on ``order`` being an integer that is unique
    within the group, such as a line offset.
    """
    # One key for a group's block: the window, the counts and the join then share one shuffle of the
    # rows, and null groups match. Joined column by column, nulls would need other keys and so a second one.
    blocked = df.withColumn("_block", F.struct(*group, F.floor(F.col(order) / F.lit(block)).alias("_at")))
    local = (F.row_number().over(Window.partitionBy("_block").orderBy(order)) - 1).cast("long")
    counts = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*(F.col("_block")[c] for c in group)).orderBy("_block._at").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    joined = blocked.withColumn("_local", local).join(bases, "_block")
    return joined.select(*df.columns, (F.col("_base") + F.col("_local")).alias(name))
