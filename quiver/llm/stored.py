"""Keep an intermediate result as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quiver.plans.storage import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither repeat it nor need lost executors.

    The file goes to a fresh folder under ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
