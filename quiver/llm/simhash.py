"""Near-duplicate texts by SimHash fingerprints, compared through pivot distance tables.

A fingerprint has 64 bits; texts that differ in few words get fingerprints
that differ in few bits. To find all pairs within ``max_bits`` bits without
comparing every pair:

1. Equal fingerprints are merged first, so copies cost one row.
2. The 64 bits form eight blocks. Two fingerprints within ``max_bits`` bits
   agree on all blocks but ``max_bits`` at least, so they meet under one of
   the keys that leave out ``max_bits`` blocks. With two bits, a key fixes 48
   bits, and at most 65,536 fingerprints can ever share it.
3. Where fingerprints share a key, a table holds their Hamming distances to
   many reference fingerprints. By the triangle inequality two fingerprints
   within ``max_bits`` bits differ by at most that in every coordinate; all
   other pairs are discarded by their largest coordinate difference.
4. The bits of the survivors are compared, and a link is kept where it joins
   two groups that were still apart, so a dense group yields a tree of links
   and not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.components import connected_components
from quiver.llm.stored import stored

BLOCKS = 8
BLOCK_BITS = 8
REFERENCES = 16
#: Shingle hashes turned into bits at a time; bounds the memory a long text takes.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is set if
    it is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], seed) for s, e in zip(starts.tolist(), ends[last:].tolist(), strict=False)),
        np.uint64,
        len(words) - last,
    )
    counts = np.zeros(64, np.int64)
    for lo in range(0, hashes.size, HASHES_AT_ONCE):
        part = hashes[lo : lo + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > hashes.size, bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` per row of ``docs``, the fingerprint as a signed 64-bit number."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(measure, "id long, fingerprint long")


def _links_in_sorted(key: np.ndarray, prints: np.ndarray, max_bits: int, references: np.ndarray) -> list[tuple[int, int]]:
    """Positions of linked fingerprints with equal keys; ``key`` is sorted."""
    table = np.bitwise_count(prints[:, None] ^ references[None, :]).astype(np.int8)
    group = np.arange(key.size)
    links: list[tuple[int, int]] = []
    left = np.arange(key.size)
    apart = 1
    while True:
        left = left[left + apart < key.size]
        left = left[key[left] == key[left + apart]]
        if not left.size:
            return links
        right = left + apart
        pairs = np.flatnonzero(group[left] != group[right])
        a, b = left[pairs], right[pairs]
        near = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        for i, j in zip(a[near].tolist(), b[near].tolist(), strict=True):
            root, other = i, j
            while group[root] != root:
                root = group[root]
            while group[other] != other:
                other = group[other]
            if root != other:
                group[max(root, other)] = min(root, other)
                links.append((i, j))
        if near.any():
            while (group[group] != group).any():
                group = group[group]
        apart += 1


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has a distinct ``fingerprint`` and its ``id`` per row. The
    links connect what the full set of pairs would connect.
    """
    keep = BLOCKS - max_bits
    if keep < 1:
        raise ValueError(f"max_bits must be below {BLOCKS}")
    masks = []
    for blocks in combinations(range(BLOCKS), keep):
        mask = sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * b) for b in blocks)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    references = np.random.default_rng(64).integers(0, 1 << 64, REFERENCES, np.uint64)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] | None = None

        def found(rows: list[np.ndarray]) -> pa.RecordBatch:
            choice, shared, prints_, ids = rows
            changes = np.flatnonzero((np.diff(choice) != 0) | (np.diff(shared) != 0))
            key = np.zeros(choice.size, np.int64)
            key[changes + 1] = 1
            pairs = np.array(_links_in_sorted(np.cumsum(key), prints_.view(np.uint64), max_bits, references), np.int64)
            pairs = pairs.reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])

        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest is not None:
                rows = [np.concatenate(x) for x in zip(rest, rows, strict=True)]
            if not rows[0].size:
                continue
            # the last key may go on in the next batch
            whole = int(np.argmax((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])))
            rest = [x[whole:] for x in rows]
            if whole:
                yield found([x[:whole] for x in rows])
        if rest is not None:
            yield found(rest)

    keyed = prints.select(
        F.explode(
            F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(masks)))
        ).alias("key"),
        "fingerprint",
        "id",
    ).select("key.choice", "key.shared", "fingerprint", "id")
    return (
        keyed.repartition("choice", "shared")
        .sortWithinPartitions("choice", "shared", "fingerprint")
        .mapInArrow(link, "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, fingerprint and component.

    Texts link if their fingerprints differ in at most ``max_bits`` bits; the
    component is the smallest id reachable over links. Null and empty texts
    have fingerprint 0, as has a text whose bits are all in the minority, and
    link like any other. Repeated rows are returned as often as they occur;
    rows with a null id are returned but never name a component unless all
    texts of the component lack an id. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("id"))
    components = connected_components(near_links(distinct.where("id is not null"), max_bits))
    classes = (
        distinct.join(components, distinct["id"] == components["node"], "left")
        .select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    )
    return marked.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
