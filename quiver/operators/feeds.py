"""Raw line feeds: one reading per line, labelled and numbered per feed.

A feed carries no positions or labels of its own. Lines are numbered by
their ``offset`` within the feed, 0, 1, 2, ... without gaps, and the labels
(recording, status, channel, rate) come from a separate label table. The
same transforms serve the batch jobs and each micro-batch of the streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.functions.text import is_reading, pad_seq
from quiver.operators.ranking import number_by_blocks

LABEL_COLUMNS = ["recording", "status", "channel", "rate_hz"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (feed, offset); repeated deliveries of a line count once."""
    return lines.dropDuplicates(["feed", "offset"])


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``seq``: the 0-based rank of ``offset`` among the feed's distinct offsets.

    Bad lines take a number too. Offsets are unique integers within a feed
    once repeats are dropped, so a long feed is numbered block by block over
    many tasks.
    """
    return number_by_blocks(distinct_lines(lines), ["feed"], "offset", name="seq")


def line_rejects(numbered: DataFrame) -> DataFrame:
    """Numbered lines that are not readable numbers, copied unchanged."""
    return numbered.where(~is_reading("line")).select("feed", "offset", "seq", "line")


def feed_labels(labels: DataFrame) -> DataFrame:
    """The label table with exact repeats once."""
    return labels.select("feed", *LABEL_COLUMNS).distinct()


def label_lines(numbered: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach each feed's labels; feeds without a label row are dropped."""
    return numbered.join(feed_labels(labels), "feed")


def qualifier_of(channel="channel", rate="rate_hz"):
    return F.concat(F.col(channel), F.lit("_"), F.col(rate).cast("string"))


def lines_to_records(labelled: DataFrame) -> DataFrame:
    """Keyed records: ``key`` = padded seq, ``value`` = recording, status, qualifier, line by TAB.

    Feeds whose rate is unknown cannot name a qualifier and give no record.
    """
    return labelled.where(F.col("rate_hz").isNotNull()).select(
        "feed",
        "offset",
        pad_seq("seq").alias("key"),
        F.concat_ws("\t", "recording", "status", qualifier_of(), "line").alias("value"),
    )


def lines_to_cells(labelled: DataFrame) -> DataFrame:
    """Readable lines of rated feeds as cells, with ``received`` and ``feed`` for ordering."""
    return labelled.where(F.col("rate_hz").isNotNull() & is_reading("line")).select(
        F.concat(pad_seq("seq"), F.lit("_"), F.col("recording")).alias("row_key"),
        F.col("status").alias("family"),
        qualifier_of().alias("qualifier"),
        F.col("line").alias("value"),
        "received",
        "feed",
    )


def latest_feed_cells(cells: DataFrame) -> DataFrame:
    """One row per cell: the later received line wins, then the greater feed."""
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", F.struct("received", "feed")).alias("value")
    )
