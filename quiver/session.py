"""Where jobs keep their outputs and lineage cuts.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``. When a session has none, a cluster run stops with
an error; on a single machine (a laptop or a test) a folder under the session's warehouse directory is used and registered as the
checkpoint directory, so ``DataFrame.checkpoint()`` works the same way.
Every run takes a fresh sub-folder, so outputs of earlier runs are never
overwritten or removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/quiver-work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under :func:`work_root` for one run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
