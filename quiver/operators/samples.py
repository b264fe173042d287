"""Reads and summaries over typed samples.

A sample table has ``recording, channel, status, rate_hz, seq, value``; one
row per position of a series. Filters use typed columns so Catalyst pushes
them into the Parquet scan, and a table written sorted by
``(recording, seq)`` lets row-group statistics skip most of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.functions.text import pad_seq, reading_text
from quiver.operators.records import SERIES_KEY


def sample_range(samples: DataFrame, recording: str, start: int, end: int) -> DataFrame:
    """Samples ``start`` to ``end`` of one recording, counted from 1, ends included.

    Every channel and status of the recording is returned; missing positions
    are skipped and ``end < start`` gives no rows. Ordered by seq, channel,
    status.
    """
    return (
        samples.where(
            (F.col("recording") == F.lit(recording))
            & (F.col("seq") >= F.lit(start - 1))
            & (F.col("seq") <= F.lit(end - 1))
        )
        .select("recording", "channel", "status", "rate_hz", "seq", "value")
        .orderBy("seq", "channel", "status", "rate_hz")
    )


def scan_column(samples: DataFrame, status: str, channel: str, rate_hz: int) -> DataFrame:
    """All samples of one status and ``<channel>_<rate>`` column, by seq then recording."""
    return (
        samples.where(
            (F.col("status") == F.lit(status))
            & (F.col("channel") == F.lit(channel))
            & (F.col("rate_hz") == F.lit(rate_hz))
        )
        .select("recording", "seq", "value")
        .orderBy("seq", "recording")
    )


# Squares of readings beyond these bounds may leave the range of a double, so they are scaled first.
_TINY, _HUGE, _SCALE = 1e-100, 1e100, 1e200


def level_per_second(samples: DataFrame) -> DataFrame:
    """RMS and peak of each series per second, a second being ``rate_hz`` positions.

    ``n_bad`` readings are NaN or infinite and take no part in the levels,
    which are null if no others are left. Missing positions are skipped, and
    series without a positive rate give no rows. Readings are squared in three
    ranges of size, each in a scale of its own, so one pass over the samples
    is enough whatever their magnitude.
    """
    size = F.abs("value")
    good = ~(F.isnan("value") | (size == float("inf")))

    def squares(within: Column, scale: float) -> Column:
        scaled = size * F.lit(scale)
        return F.sum(F.when(good & within, scaled * scaled).otherwise(0.0))

    seconds = samples.where("rate_hz > 0").groupBy(*SERIES_KEY, F.floor(F.col("seq") / F.col("rate_hz")).alias("second")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(~good, 1)).alias("n_bad"),
        F.max(F.when(good, size)).alias("peak"),
        squares(size > _HUGE, 1 / _SCALE).alias("_huge"),
        squares(size.between(_TINY, _HUGE), 1.0).alias("_plain"),
        squares(size < _TINY, _SCALE).alias("_tiny"),
    )
    n = F.col("n_samples") - F.col("n_bad")
    rms = (
        F.when(F.col("peak") > _HUGE, F.sqrt((F.col("_huge") + F.col("_plain") / _SCALE / _SCALE) / n) * _SCALE)
        .when(F.col("peak") >= _TINY, F.sqrt((F.col("_plain") + F.col("_tiny") / _SCALE / _SCALE) / n))
        .when(F.col("peak").isNotNull(), F.sqrt(F.col("_tiny") / n) / _SCALE)
    )
    return seconds.select(*SERIES_KEY, "second", "n_samples", "n_bad", F.least(rms, "peak").alias("rms"), "peak")


def samples_to_cells(samples: DataFrame) -> DataFrame:
    """Lay samples out as wide-column cells with position-led row keys.

    ``row_key = <seq padded to 7 digits>_<recording>``, ``family = status``,
    ``qualifier = <channel>_<rate_hz>``, ``value`` = the reading as text.
    Samples that differ only in channel share a row but not a cell.
    """
    return samples.select(
        F.concat(pad_seq("seq"), F.lit("_"), F.col("recording")).alias("row_key"),
        F.col("status").alias("family"),
        F.concat(F.col("channel"), F.lit("_"), F.col("rate_hz").cast("string")).alias("qualifier"),
        reading_text("value").alias("value"),
    )


def modulo_buckets(samples: DataFrame, n: int) -> DataFrame:
    """Give each sample ``bucket = seq mod n``, never negative."""
    bucket = F.pmod(F.col("seq"), F.lit(n)).cast("int")
    return samples.select("recording", "channel", "status", "rate_hz", "seq", bucket.alias("bucket"))


def place_by_bucket(bucketed: DataFrame, n: int) -> DataFrame:
    """Move every bucket into the Spark partition with its number.

    ``repartitionById`` places rows by the bucket number itself, unlike a
    hash repartition, so partition ``i`` holds exactly bucket ``i``. With few
    buckets each partition holds a large share of the data; for storage,
    prefer writing with ``partitionBy("bucket")``, which gives every bucket
    its own folder while many tasks write it.
    """
    return bucketed.repartitionById(n, F.col("bucket"))


def bucket_profile(bucketed: DataFrame) -> DataFrame:
    """Rows per non-empty bucket, labelled ``part_<bucket>``."""
    return bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_records")).select(
        F.concat(F.lit("part_"), F.col("bucket").cast("string")).alias("label"), "n_records"
    )


def inventory(samples: DataFrame) -> DataFrame:
    """Per series: number of positions, first and last position, NaN readings."""
    return samples.groupBy(*SERIES_KEY).agg(
        F.count_distinct("seq").alias("n_samples"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.count(F.when(F.isnan("value"), F.lit(1))).alias("n_nan"),
    )


# Positions per block when looking for gaps: a window never holds more than
# one block of one series.
GAP_BLOCK = 1 << 16


def sequence_gaps(samples: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Maximal runs of missing positions between 0 and each series' last position.

    Positions are cut into blocks of ``block`` consecutive values. Inside a
    block, a jump from one position to the next larger one by more than 1
    is a gap; between blocks, the gap runs from the last position of one
    non-empty block to the first of the next (the first block starts after
    position -1, so a series that does not start at 0 has a leading gap).
    Windows therefore hold one block of one series, however long the series,
    and only one row per block is ordered per series.
    """
    pos = samples.select(*SERIES_KEY, "seq").withColumn("block", F.floor(F.col("seq") / F.lit(block)))
    in_block = Window.partitionBy(*SERIES_KEY, "block").orderBy("seq")
    inner = (
        pos.withColumn("prev", F.lag("seq").over(in_block))
        .where(F.col("seq") - F.col("prev") > 1)
        .select(*SERIES_KEY, (F.col("prev") + 1).alias("gap_start"), (F.col("seq") - 1).alias("gap_end"))
    )
    bounds = pos.groupBy(*SERIES_KEY, "block").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    by_block = Window.partitionBy(*SERIES_KEY).orderBy("block")
    across = (
        bounds.withColumn("prev_hi", F.coalesce(F.lag("hi").over(by_block), F.lit(-1)))
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select(*SERIES_KEY, (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1)
