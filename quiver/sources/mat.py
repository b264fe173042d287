"""Decoding a corpus of MAT files into samples, on the executors.

Input is a file table as Spark's ``binaryFile`` source gives it (``path``,
``content``, ...). ``mapInArrow`` decodes each file where its bytes already
are, so file content never crosses a shuffle.

The output has one row per chunk of up to 65,536 elements: ``start`` (0-based
position of the first), ``n`` and ``readings``. Names and labels are thus
carried once per chunk, and joins on them happen before :func:`samples_of`
gives each element a row. A file that gives no samples has one row with
``reason`` set and no readings; :func:`rejects_of` returns those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from quiver.functions.text import ends_with_mat
from quiver.sources.matfile import MatDecodeError, read_variable

# Elements per chunk, and about how many leave the decoder at a time: bounds the memory of a task.
CHUNK_ELEMENTS = 1 << 16
BATCH_ELEMENTS = 1 << 20


def _decoder(keep: list[str], order: str, variable: str | None, chunk_elements: int):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content")
            chunks: list[tuple[int, int | None, np.ndarray, str | None]] = []
            waiting = 0

            def flush() -> pa.RecordBatch:
                files, starts, values, reasons = zip(*chunks, strict=True)
                sizes = np.array([v.size for v in values])
                readings = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(np.concatenate(values), pa.float64())
                )
                return pa.RecordBatch.from_pydict(
                    {
                        **{c: batch.column(c).take(pa.array(files, pa.int64())) for c in keep},
                        "start": pa.array(starts, pa.int64()),
                        "n": pa.array(sizes, pa.int64()),
                        "readings": readings,
                        "reason": pa.array(reasons, pa.string()),
                    }
                )

            for i in range(batch.num_rows):
                raw = contents[i].as_buffer()
                try:
                    values = read_variable(raw if raw is not None else b"", variable).ordered(order)
                except MatDecodeError as err:
                    chunks.append((i, None, np.empty(0), err.reason))
                    continue
                for lo in range(0, values.size, chunk_elements):
                    chunks.append((i, lo, values[lo : lo + chunk_elements], None))
                    waiting += chunks[-1][2].size
                    if waiting >= BATCH_ELEMENTS:
                        yield flush()
                        chunks, waiting = [], 0
            if chunks:
                yield flush()

    return decode


def decode_files(
    files: DataFrame,
    keep: list[str] | None = None,
    order: str = "column",
    variable: str | None = None,
    chunk_elements: int = CHUNK_ELEMENTS,
) -> DataFrame:
    """Decode every file of ``files`` (``path``, ``content`` and the ``keep`` columns) into chunks.

    ``order`` is ``"column"`` (MAT's stored order) or ``"row"``; ``variable``
    names the matrix to read, by default the first real double matrix.
    """
    keep = list(dict.fromkeys(["path", *(keep or [])]))
    schema = StructType(
        [files.schema[c] for c in keep]
        + [
            StructField("start", LongType()),
            StructField("n", LongType()),
            StructField("readings", ArrayType(DoubleType())),
            StructField("reason", StringType()),
        ]
    )
    return files.select(*keep, "content").mapInArrow(_decoder(keep, order, variable, chunk_elements), schema)


def samples_of(decoded: DataFrame) -> DataFrame:
    """One row per element of decoded chunks: the columns beside them, ``seq`` (0-based position) and ``value``."""
    others = [c for c in decoded.columns if c not in ("start", "n", "readings", "reason")]
    each = decoded.where(F.col("reason").isNull()).select(*others, "start", F.posexplode("readings").alias("_i", "value"))
    return each.select(*others, (F.col("start") + F.col("_i")).alias("seq"), "value")


def counts_of(decoded: DataFrame, by: list[str]) -> DataFrame:
    """Elements of each decoded file, ``n_samples``, without reading them."""
    return decoded.where(F.col("reason").isNull()).groupBy(*by).agg(F.sum("n").alias("n_samples"))


def rejects_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("path", "reason")


def mat_paths(files: DataFrame) -> DataFrame:
    """Files whose path ends in ``.mat`` exactly."""
    return files.where(ends_with_mat("path"))


def _summarizer(keep: list[str], variable: str | None):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content")
            counts, reasons = [], []
            for i in range(batch.num_rows):
                raw = contents[i].as_buffer()
                try:
                    counts.append(read_variable(raw if raw is not None else b"", variable, values=False).count)
                    reasons.append(None)
                except MatDecodeError as err:
                    counts.append(0)
                    reasons.append(err.reason)
            yield pa.RecordBatch.from_pydict(
                {
                    **{c: batch.column(c) for c in keep},
                    "n_elements": pa.array(counts, pa.int64()),
                    "reason": pa.array(reasons, pa.string()),
                }
            )

    return summarize


def summarize_files(files: DataFrame, keep: list[str] | None = None, variable: str | None = None) -> DataFrame:
    """One row per file: its element count, and the reason when it cannot be decoded."""
    keep = list(dict.fromkeys(["path", *(keep or [])]))
    schema = StructType(
        [files.schema[c] for c in keep]
        + [StructField("n_elements", LongType()), StructField("reason", StringType())]
    )
    return files.select(*keep, "content").mapInArrow(_summarizer(keep, variable), schema)
