"""Record transports for the streaming jobs: a Kafka topic, or a folder of files.

Every streaming transform takes and returns DataFrames, so the transport is
only a matter of how the stream is opened:

* :class:`KafkaTopic` reads a topic from its earliest offsets with Spark's
  Kafka source, capping intake per trigger with ``maxOffsetsPerTrigger``
  (records per second per partition x partitions x trigger seconds).
* :class:`FileTopic` reads a folder of Parquet record files with the file
  source. :func:`publish_to_files` lays a record table out as such a folder,
  a fixed number of files per trigger, which together hold at most one
  trigger's share of every partition. Read so many at a time, no partition
  exceeds its cap, however unevenly records are spread. A share lies in
  several files, so that many tasks read it.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quiver.operators.ranking import number_by_blocks

RECORD_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        StructField("offset", LongType()),
        StructField("line", StringType()),
        StructField("received", TimestampType()),
    ]
)

# Intake cap of the record stream: records per second per topic partition.
RECORDS_PER_SECOND_PER_PARTITION = 7000
# Files that a trigger's share is cut into, so that as many tasks read it.
TRIGGER_FILES = 8
# A topic that waits in full is taken in larger batches than a live one: this many seconds of intake each, in more files.
BACKLOG_SECONDS = 60.0
BACKLOG_FILES = 30


@dataclass
class FileTopic:
    path: str
    schema: StructType = RECORD_SCHEMA
    max_files_per_trigger: int | None = None

    def open(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.path).select(*self.schema.fieldNames())


@dataclass
class KafkaTopic:
    servers: str
    topic: str
    partitions: int
    trigger_seconds: float = 1.0
    per_partition_rate: int = RECORDS_PER_SECOND_PER_PARTITION

    def open(self, spark: SparkSession) -> DataFrame:
        cap = int(self.per_partition_rate * self.partitions * self.trigger_seconds)
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", cap)
            .load()
        )
        return raw.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )


def write_in_shares(rows: DataFrame, path: str, group: str, order: str, share: int) -> None:
    """Write ``rows`` as one file per ``slot``, slot k holding the k-th ``share`` rows of every ``group``.

    Slots count rows, not ``order`` values, so gaps and large first offsets
    leave no empty slot. A file stream takes files by their time, so once all
    are written they get rising times by slot.
    """
    slots = number_by_blocks(rows, [group], order, "_place").withColumn("slot", F.floor(F.col("_place") / share)).drop("_place")
    slots.repartition("slot").sortWithinPartitions("slot", group, order).write.partitionBy("slot").parquet(path)
    spark = rows.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/slot=*/*.parquet")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [status.getPath() for status in fs.globStatus(folder) or []]
    first = int(time.time() * 1000) - len(files)
    for i, file in enumerate(sorted(files, key=lambda f: int(f.getParent().getName().removeprefix("slot=")))):
        fs.setTimes(file, first + i, -1)


def publish_to_files(
    records: DataFrame,
    path: str,
    trigger_seconds: float = 1.0,
    per_partition_rate: int = RECORDS_PER_SECOND_PER_PARTITION,
    files_per_trigger: int = TRIGGER_FILES,
) -> FileTopic:
    """Write a record table as a file topic that gives each trigger at most its share of every partition, in order.

    A trigger's share is cut into ``files_per_trigger`` equal files, or into fewer if it doesn't divide by that.
    """
    share = max(1, int(per_partition_rate * trigger_seconds))
    files = math.gcd(share, files_per_trigger)
    write_in_shares(records, path, "partition", "offset", share // files)
    return FileTopic(path, records.schema, files)


def publish_to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Write keyed records (``key``, ``value`` text) to a Kafka topic in one batch.

    Needs Spark's Kafka connector on the classpath; the key decides the
    topic partition, so a position's records stay in one partition.
    """
    (
        records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
