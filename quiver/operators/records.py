"""Keyed sample records: validation, decoding into cells and into samples.

A record is one sample as a topic carries it: ``key`` is the 0-based
position ``seq`` zero-padded to at least 7 digits, and ``value`` is
``recording TAB status TAB <channel>_<rate_hz> TAB reading``. Fields after the
fourth are ignored. The same expressions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quiver.functions.text import STATUSES, is_digits, is_reading

SAMPLE_KEY = ["recording", "channel", "status", "rate_hz", "seq"]
SERIES_KEY = ["recording", "channel", "status", "rate_hz"]


def _split(records: DataFrame) -> DataFrame:
    """Add the TAB-split fields once, so later expressions reuse them.

    They are exploded from an array of one, since Spark would split the value
    again wherever a filter uses a plain column.
    """
    return records.withColumn("_f", F.explode(F.array(F.split(F.col("value"), "\t", -1))))


def _rate() -> Column:
    """What follows the last ``_`` of a split record's third field, or all of the field if it has none."""
    return F.substring_index(F.get("_f", 2), "_", -1)


def _is_rated() -> Column:
    """Whether the third field ends in ``_`` and digits."""
    return F.coalesce(is_digits(_rate()) & (_rate() != F.get("_f", 2)), F.lit(False))


def reject_reason(key: Column | str = "key", value: Column | str = "value", fields: Column | None = None) -> Column:
    """The first rule a record breaks, or null for a valid record.

    Reasons in order: ``null_key``, ``bad_key`` (not all ASCII digits),
    ``null_value``, ``too_few_fields`` (under four TAB-separated fields),
    ``unknown_status`` (not exactly normal, inner or outer) and
    ``bad_reading`` (field 3 is not a reading). ``fields`` may pass the
    already split value.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    f = fields if fields is not None else F.split(v, "\t", -1)
    return (
        F.when(k.isNull(), F.lit("null_key"))
        .when(~is_digits(k), F.lit("bad_key"))
        .when(v.isNull(), F.lit("null_value"))
        .when(F.size(f) < 4, F.lit("too_few_fields"))
        .when(~F.get(f, 1).isin(*STATUSES), F.lit("unknown_status"))
        .when(~is_reading(F.get(f, 3)), F.lit("bad_reading"))
    )


def _valid(records: DataFrame) -> DataFrame:
    """Valid records with their split fields in ``_f``."""
    split = _split(records)
    return split.where(reject_reason(fields=F.col("_f")).isNull())


def with_reason(records: DataFrame) -> DataFrame:
    split = _split(records)
    return split.withColumn("reason", reject_reason(fields=F.col("_f"))).drop("_f")


def decode_cells(records: DataFrame) -> DataFrame:
    """Valid records as cells, repeats kept.

    ``row_key = key + '_' + recording``, ``family = status``,
    ``qualifier = <channel>_<rate>`` and ``value`` is the reading text
    unchanged; ``partition`` and ``offset`` are carried along.
    """
    f = F.col("_f")
    return _valid(records).select(
        F.concat(F.col("key"), F.lit("_"), F.get(f, 0)).alias("row_key"),
        F.get(f, 1).alias("family"),
        F.get(f, 2).alias("qualifier"),
        F.get(f, 3).alias("value"),
        F.col("partition"),
        F.col("offset"),
    )


def rejects(records: DataFrame) -> DataFrame:
    """Invalid records with the first reason each fails; copies of a record once."""
    return (
        with_reason(records)
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["topic", "partition", "offset"])
        .select("partition", "offset", "key", "value", "reason")
    )


def sample_rejects(records: DataFrame) -> DataFrame:
    """Records that :func:`decode_samples` leaves out, each with the first reason; exact copies are kept.

    On top of :func:`reject_reason`: ``bad_column``, a field 2 that does not end in ``_`` and digits.
    """
    reason = F.coalesce(reject_reason(fields=F.col("_f")), F.when(~_is_rated(), F.lit("bad_column")))
    return (
        _split(records)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "key", "value", "reason")
    )


def decode_samples(records: DataFrame) -> DataFrame:
    """Valid records as typed sample rows, repeats kept, with their offset.

    On top of the cell rules the qualifier must end in ``_`` plus digits,
    which it is split at into ``channel`` and ``rate_hz``. A valid reading
    casts straight to a double (NaN and the infinities included).
    """
    f = F.col("_f")
    return _valid(records).where(_is_rated()).select(
        F.get(f, 0).alias("recording"),
        F.expr("substring(_f[2], 1, length(_f[2]) - length(substring_index(_f[2], '_', -1)) - 1)").alias("channel"),
        F.get(f, 1).alias("status"),
        _rate().try_cast("int").alias("rate_hz"),
        F.col("key").try_cast("bigint").alias("seq"),
        F.get(f, 3).try_cast("double").alias("value"),
        F.col("offset"),
    )


def by_sample(samples: DataFrame) -> GroupedData:
    """Rows grouped by sample key, for an aggregate that sorts its rows, as one that picks a whole row does.

    Rows are dealt by key first: a task that reads a large file would otherwise
    sort all of it before the shuffle. The position leads the key, since it
    tells most rows apart, while recordings share long beginnings.
    """
    return samples.repartition(*SAMPLE_KEY).groupBy("seq", *SERIES_KEY)


def latest_samples(samples: DataFrame) -> DataFrame:
    """One row per sample key: the greatest offset wins, then the greater value."""
    return by_sample(samples).agg(F.max_by("value", F.struct("offset", "value")).alias("value")).select(*SAMPLE_KEY, "value")


def records_to_samples(records: DataFrame) -> DataFrame:
    """Typed, labelled samples recovered from a record table in one batch."""
    return latest_samples(decode_samples(records))


def latest_cells(cells: DataFrame) -> DataFrame:
    """One row per cell of decoded records: greatest offset, then greater value text."""
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", F.struct("offset", "value")).alias("value")
    )


def replayed(records: DataFrame) -> DataFrame:
    """(key, value) pairs delivered at two or more distinct (partition, offset)."""
    return (
        records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .select("key", "value", "partition", "offset")
        .distinct()
        .groupBy("key", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
