"""Streaming numbering of raw line feeds with checkpointed per-feed counters.

Each feed's counter (next position, last offset seen) lives in Spark's state
store, keyed by feed, and is checkpointed with the query, so a restarted
query carries on numbering where it stopped instead of starting again at 0.
A group's rows of one micro-batch are gathered across Arrow chunks and
sorted by offset before numbering; lines at or below the last offset seen
are repeats and are skipped. Feeds must therefore arrive in offset order
across micro-batches (within a batch any order is fine).

Each micro-batch's numbered lines are written once to durable storage; the
labelled lines, records, cells and rejects are derived from that copy, so
the stateful step runs once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quiver.operators import feeds
from quiver.streaming.identity import batch_name

NUMBERED_SCHEMA = "feed string, offset bigint, line string, received timestamp, seq bigint"
STATE_SCHEMA = "next_seq bigint, last_offset bigint"


def _number_feed(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    next_seq, last_offset = state.get if state.exists else (0, -1)
    pdf = pd.concat(list(chunks), ignore_index=True)
    pdf = pdf.drop_duplicates("offset").sort_values("offset", kind="stable")
    late, pdf = pdf[pdf["offset"] <= last_offset], pdf[pdf["offset"] > last_offset]
    n = len(pdf)
    if len(late):
        yield late.assign(seq=pd.array([pd.NA] * len(late), "Int64"))[["feed", "offset", "line", "received", "seq"]]
    if n:
        pdf = pdf.assign(seq=np.arange(next_seq, next_seq + n, dtype=np.int64))
        state.update((int(next_seq + n), int(pdf["offset"].iloc[-1])))
        yield pdf[["feed", "offset", "line", "received", "seq"]]


def number_stream(lines: DataFrame) -> DataFrame:
    """Add ``seq`` to a stream of feed lines, continuing across batches and restarts."""
    return lines.groupBy("feed").applyInPandasWithState(
        _number_feed, NUMBERED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def load_feed_batch(spark: SparkSession, batch: DataFrame, batch_id: int, labels: DataFrame, out: str) -> None:
    """Store one batch of numbered lines and derive its labelled lines, records, cells and rejects.

    Lines without a number arrived after a later offset of their feed. Those
    that were numbered before are repeats and are skipped; the rest are rejected as ``late``.
    """
    name = batch_name(spark, batch_id)
    arrived_path = f"{out}/arrived/batch={name}"
    batch.write.mode("overwrite").parquet(arrived_path)
    arrived = spark.read.schema(NUMBERED_SCHEMA).parquet(arrived_path)
    numbered, late = arrived.where("seq is not null"), arrived.where("seq is null")
    rejects = feeds.line_rejects(numbered).withColumn("reason", F.lit("unreadable"))
    if not late.isEmpty():
        known = spark.read.schema(NUMBERED_SCHEMA).parquet(f"{out}/arrived").where("seq is not null")
        lost = late.join(known, ["feed", "offset"], "left_anti").select(*rejects.columns[:-1])
        rejects = rejects.unionByName(lost.withColumn("reason", F.lit("late")))
    labelled = feeds.label_lines(numbered, labels)
    labelled.write.mode("overwrite").parquet(f"{out}/labelled/batch={name}")
    feeds.lines_to_records(labelled).write.mode("overwrite").parquet(f"{out}/records/batch={name}")
    feeds.lines_to_cells(labelled).write.mode("overwrite").parquet(f"{out}/cells/batch={name}")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch={name}")


def run_feeds(
    spark: SparkSession,
    lines: DataFrame,
    labels: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_seconds: float = 1.0,
) -> StreamingQuery:
    """Start numbering a feed-line stream; outputs go under ``out``."""
    label_rows = feeds.feed_labels(labels)
    writer = (
        number_stream(lines)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, bid: load_feed_batch(spark, df, bid, label_rows, out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def read_output(spark: SparkSession, out: str, kind: str, schema: str) -> DataFrame:
    """All batches of one output kind (``labelled``, ``records``, ``cells``, ``rejects``)."""
    return spark.read.schema(schema + ", batch string").parquet(f"{out}/{kind}").drop("batch")


LABELLED_SCHEMA = (
    "feed string, offset bigint, line string, received timestamp, seq bigint, "
    "recording string, status string, channel string, rate_hz int"
)
RECORDS_SCHEMA = "feed string, offset bigint, key string, value string"
CELLS_SCHEMA = "row_key string, family string, qualifier string, value string, received timestamp, feed string"
REJECTS_SCHEMA = "feed string, offset bigint, seq bigint, line string, reason string"


def current_feed_cells(spark: SparkSession, out: str) -> DataFrame:
    return feeds.latest_feed_cells(read_output(spark, out, "cells", CELLS_SCHEMA))
