"""quiver: ingest, store and query machine-tool sensor recordings on Spark.

Recordings arrive as MATLAB Level 5 files, SQLite capture databases, keyed
record streams and raw line feeds. quiver turns them into labelled, numbered
samples and wide-column cells, keeps them in partitioned Parquet, ORC or text
tables, and answers range reads, keyed lookups, pattern and value filters,
upserts, deletes, sampling and merges as DataFrame operators.

Sub-packages:

* ``functions`` - column expressions shared by every job (key padding,
  reading validation, path parsing).
* ``sources`` - readers: named tables, MAT and SQLite decoding on executors,
  file catalogues and file-backed topics.
* ``operators`` - DataFrame -> DataFrame transforms (cells, records, samples,
  layout, manifests, wide tables, feeds).
* ``streaming`` - Structured Streaming jobs (record ingest, upsert, feed
  numbering with checkpointed state).
* ``plans`` - end-to-end jobs of ``(spark, data_dir)`` that read the input
  tables, run the operators, write their outputs and return the result.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors (file decoders, per-cell replays, stream
# state) are shipped with the task by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
