"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and a rest.
Documents and rests are packed first-fit decreasing: longest first, each into
the first sequence with room. A tournament tree over the free room of all
sequences finds that one in a few steps. Groups of documents drawn by a seeded
hash are packed independently, one group per task, so the work spreads over
any number of tasks and a group looks like the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.stored import stored
from quiver.llm.word_bpe import shared_encoder

SEQUENCE_TOKENS = 2048
#: The id that closes each document.
CLOSING_ID = 1
#: Documents per group, on average: enough to fill sequences well, little for one task.
GROUP_DOCUMENTS = 10_000
#: Documents of which a task holds the ids at a time.
DOCUMENTS_AT_ONCE = 2_000


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size, and where in the bin it starts; every size is at most ``capacity``."""
    leaves = 1 << max(1, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # room[1] is the winner, node i has the children 2i and 2i + 1
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        node //= 2
        while node:
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
            node //= 2
    return bins, offsets


def cut_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Per document: its tokens, with the closing id, and the CRC-32 of each piece of ``capacity`` ids."""
    encoder = shared_encoder(docs.sparkSession, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closing, step = CLOSING_ID.to_bytes(4, "little"), 4 * capacity
        for batch in (b.slice(lo, DOCUMENTS_AT_ONCE) for b in batches for lo in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            tokens, sums = [], []
            for ids in encoder().encode([t.as_py() or b"" for t in batch.column(1)]):
                whole = memoryview(ids + closing)
                tokens.append(len(whole) // 4)
                sums.append([zlib.crc32(whole[lo : lo + step]) for lo in range(0, len(whole), step)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.int64()), pa.array(sums, pa.list_(pa.int64()))], ["id", "tokens", "sums"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(cut, "id long, tokens long, sums array<long>")


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """One row per piece of a document and its place in a training sequence.

    Columns: the id, ``start`` and ``length`` in the document's ids,
    ``ids_crc32`` of the piece's ids, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. A null or blank text has only the closing id.
    Repeated rows and rows with a null id are packed like any other; other
    columns are ignored; an empty table gives an empty result.
    """
    cut = stored(
        cut_documents(docs, vocabulary, id_col, text_col, capacity).withColumn("row", F.monotonically_increasing_id()), "tokens"
    )
    groups = -(-cut.count() // group_documents)
    output = (
        f"`{id_col}` long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        pieces = np.array([len(s) for s in group["sums"]])
        row = np.repeat(np.arange(len(group)), pieces)
        start = (np.arange(row.size) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        tokens = group["tokens"].to_numpy()[row]
        length = np.minimum(capacity, tokens - start)
        bins, offsets = first_fit_decreasing(length, capacity)
        return pd.DataFrame(
            {
                id_col: group["id"].astype("Int64").to_numpy()[row],
                "start": start,
                "length": length,
                "ids_crc32": np.concatenate(group["sums"].to_numpy()),
                "doc_tokens": tokens,
                "sequence_id": (int(group["part"].iloc[0]) << 32) + bins,
                "offset": offsets,
            }
        )

    part = F.pmod(F.xxhash64("row"), F.lit(max(1, groups)))
    return cut.withColumn("part", part).groupBy("part").applyInPandas(pack, output)
