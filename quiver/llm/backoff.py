"""Score documents by a stupid-backoff language model of the corpus they belong to.

A word costs the logarithm of how often it followed the word before it,
relative to how often that one occurred; if the pair never occurred, it costs
that of its own share of all words, times 0.4. Counts leave out the document that is
scored, so that a text is judged by what others say and not by itself.

Pairs are exploded, one row per document and distinct pair, and partitioned
by hash. Each partition is put in order of pairs once; there every row is joined
to the count of its pair, and the gains of known pairs are summed per document. Two small tables
of proven size go to every task instead: exact counts of the most frequent
words and pairs, which would otherwise crowd a few partitions. Counts of all
other words stay partitioned and are joined to the documents that hold them. A pair with a word that no other
document has is unknown for certain and is not sent at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.stored import stored

BACKOFF = 0.4
#: Words whose counts go to every task, at most; the rest is partitioned.
FREQUENT_WORDS = 1 << 20
#: Pairs whose exact counts go to every task, at most; the rest is partitioned.
FREQUENT_PAIRS = 200_000
#: Frequent pairs that each batch of texts proposes.
PROPOSED_PAIRS = 20_000
#: What a word counts that no other document has.
UNSEEN_COUNT = 0.5
#: Bytes of text that are split into words at once.
SLICE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the place of its text; words are runs without ASCII white space, A-Z lower-cased."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().dictionary_encode()  # most words repeat: each is hashed once
    distinct = words.dictionary.cast("binary").to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, distinct.size)
    is_word = pc.binary_length(words.dictionary).to_numpy() > 0  # white space at an end of a text leaves an empty one
    which = words.indices.to_numpy()
    kept = is_word[which]
    return hashes[which[kept]], pc.list_parent_indices(split).to_numpy()[kept]


def _pair_hashes(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per pair of neighbours in a text, and the place of the second word."""
    second = 1 + np.flatnonzero(texts[1:] == texts[:-1])
    pairs = words[second - 1] * _MIX + words[second]
    return (pairs ^ pairs >> np.uint64(32)).view(np.int64), second


def _distinct(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of each text, in order of keys: where each is first, how often it occurs, and which of them every key is."""
    order = np.argsort(keys, kind="stable")
    is_new = np.ones(keys.size, bool)
    is_new[1:] = (np.diff(keys[order]) != 0) | (np.diff(texts[order]) != 0)
    starts = np.flatnonzero(is_new)
    which = np.empty(keys.size, np.int64)
    which[order] = np.cumsum(is_new) - 1
    return order[starts], np.diff(starts, append=keys.size), which


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in runs of texts of about SLICE_BYTES, so that what is kept per word stays small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
        bounds = np.append(np.unique(ends // SLICE_BYTES, return_index=True)[1], len(batch))
        for start, end in pairwise(bounds.tolist()):
            yield batch.slice(start, end - start)


class Counts(NamedTuple):
    """What every task knows of the corpus: its frequent words and pairs, each in order with their counts, and its size."""

    words: np.ndarray
    occurrences: np.ndarray
    total: int
    pairs: np.ndarray
    times: np.ndarray


def count_corpus(texts: DataFrame) -> tuple[Counts, DataFrame | None]:
    """Count all words and the most frequent pairs; the second result has ``(key, n)`` of the
    repeated words that are not among the frequent ones, or is None without any."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, neighbours = [], []
            for part in _slices([batch]):
                words, texts = _word_hashes(part["text"])
                hashes.append(words.view(np.int64))
                neighbours.append(_pair_hashes(words, texts)[0])
            words, times = np.unique(np.concatenate(hashes), return_counts=True)
            pairs, often = np.unique(np.concatenate(neighbours), return_counts=True)
            top = np.argsort(-often, kind="stable")[:PROPOSED_PAIRS]
            for is_pair, key, n in ((False, words, times), (True, pairs[top], often[top])):
                yield pa.RecordBatch.from_arrays([pa.repeat(is_pair, n.size), pa.array(key), pa.array(n)], ["is_pair", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, total = known.value, np.zeros(known.value.size, np.int64)
        for batch in _slices(batches):
            pairs = np.sort(_pair_hashes(*_word_hashes(batch["text"]))[0])  # found faster in order
            place, found = _look_up(frequent, pairs)
            total += np.bincount(place[found], minlength=total.size)
        met = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(frequent[met]), pa.array(total[met])], ["key", "n"])

    proposed = stored(
        texts.select("text").mapInArrow(propose, "is_pair boolean, key long, n long").groupBy("is_pair", "key").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    words = proposed.where("not is_pair").select("key", "n")
    sizes = words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    n, many = sizes["n"].to_numpy(), sizes["words"].to_numpy()
    fitting = int((np.cumsum(many) <= FREQUENT_WORDS).sum())
    above = int(n[fitting]) if fitting < n.size else 0
    common = words.where(F.col("n") > above).toArrow().sort_by("key")  # at most FREQUENT_WORDS rows
    rare = words.where((F.col("n") > 1) & (F.col("n") <= above)) if above > 1 else None
    top = proposed.where("is_pair").orderBy(F.desc("n"), "key").limit(FREQUENT_PAIRS).select("key").toArrow()
    known = texts.sparkSession.sparkContext.broadcast(np.sort(top["key"].to_numpy()))
    exact = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").toArrow()
    counts = Counts(common["key"].to_numpy(), common["n"].to_numpy(), int((n * many).sum()), exact["key"].to_numpy(), exact["n"].to_numpy())
    return counts, rare


def _look_up(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is or would be in ``ordered``, and whether it is there."""
    if not ordered.size:
        return np.zeros(keys.size, np.int64), np.zeros(keys.size, bool)
    place = np.minimum(np.searchsorted(ordered, keys), ordered.size - 1)
    return place, ordered[place] == keys


def _with_rare_words(texts: DataFrame, counts: Counts, rare: DataFrame) -> DataFrame:
    """``texts`` with ``rare``: the words of each that are in the table ``rare``, and their counts."""
    shared = texts.sparkSession.sparkContext.broadcast(counts.words)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            hashes, texts = _word_hashes(batch["text"])
            first = _distinct(hashes, texts)[0]
            words = hashes[first].view(np.int64)
            is_rare = ~_look_up(shared.value, words)[1]
            rows = batch["row"].to_numpy()[texts[first[is_rare]]]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(words[is_rare])], ["row", "key"])

    held = texts.select("row", "text").mapInArrow(pick, "row long, key long").join(rare, "key")
    return texts.join(held.groupBy("row").agg(F.collect_list(F.struct("key", "n")).alias("rare")), "row", "left")


def _exploded(texts: DataFrame, counts: Counts) -> DataFrame:
    """One row per document, with ``times`` 0: its words, and its score as far as the task can tell; and one per
    distinct pair to look up: its occurrences, and the gain of each but for the logarithm of the pair's count."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(tuple(counts))

    def measure(batch: pa.RecordBatch, known: Counts) -> pa.RecordBatch:
        hashes, texts = _word_hashes(batch["text"])
        sizes = np.bincount(texts, minlength=len(batch))
        first, own, which = _distinct(hashes.view(np.int64), texts)
        words, occurrences = hashes[first].view(np.int64), own.copy()  # holds for words in neither table: they occur once in all
        keys, times = (c.to_numpy() for c in batch["rare"].flatten().flatten())
        keys, at = np.unique(keys, return_index=True)
        for table, counts in ((known.words, known.occurrences), (keys, times[at])):
            place, found = _look_up(table, words)
            occurrences[found] = counts[place[found]]
        others = (occurrences - own)[which]
        alone = np.log(np.maximum(others, UNSEEN_COUNT) / np.maximum(1, known.total - sizes)[texts])
        backed_off = alone + np.log(BACKOFF)
        pairs, second = _pair_hashes(hashes, texts)
        alone[second] = backed_off[second]
        first, times, _ = _distinct(pairs, texts[second])
        pairs, second = pairs[first], second[first]
        # what a pair gains over backing off, if it is known
        gain = -np.log(np.maximum(others[second - 1], UNSEEN_COUNT)) - backed_off[second]
        place, frequent = _look_up(known.pairs, pairs)
        elsewhere = np.where(frequent, known.times[place] if known.times.size else 0, 0) - times
        sure = frequent & (elsewhere > 0)
        gained = (times * (np.log(np.maximum(elsewhere, 1)) + gain))[sure]
        score = np.bincount(texts, alone, len(batch)) + np.bincount(texts[second[sure]], gained, len(batch))
        ask = np.flatnonzero(~frequent & (others[second - 1] > 0) & (others[second] > 0))
        ask = ask[np.argsort(second[ask])]  # neighbours of one text are alike and compress better
        rows, none = batch["row"].to_numpy(), np.zeros(ask.size, np.int64)
        columns = {
            "row": np.append(rows[texts[second[ask]]], rows),
            "times": np.append(times[ask], np.zeros(len(batch), np.int64)),
            "words": np.append(none, sizes),
            "id": pa.concat_arrays([pa.nulls(ask.size, pa.int64()), batch["id"]]),
            "gain": np.append(gain[ask].astype(np.float32), score),
            "pair": np.append(pairs[ask], rows),
        }
        return pa.RecordBatch.from_pydict(columns)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Counts(*shared.value)
        for batch in _slices(batches):
            yield measure(batch, known)

    return texts.mapInArrow(explode, "row long, times long, words long, id long, gain double, pair long")


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``log_score`` and ``word_score``, the mean per word.

    Scores are natural logarithms; higher means more like the other
    documents. A null or blank text has no words, score 0 and a null mean.
    Copies count as other documents of each other. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.monotonically_increasing_id().alias("row")
    )
    counted, rare = count_corpus(texts)
    if rare is None:
        texts = texts.withColumn("rare", F.lit(None).cast("array<struct<key:bigint,n:bigint>>"))
    else:
        texts = _with_rare_words(stored(texts, "numbered-texts"), counted, rare)
    # partitioned by pair once: each row meets the count of its pair there
    counts = F.sum("times").over(Window.partitionBy("pair"))
    exploded = _exploded(texts, counted).withColumn("count", counts)
    elsewhere = F.col("count") - F.col("times")
    gained = F.when(F.col("times") == 0, F.col("gain")).when(elsewhere > 0, F.col("times") * (F.log(elsewhere) + F.col("gain")))
    scores = exploded.groupBy("row")
    return scores.agg(
        F.max("id").alias(id_col), F.sum("words").alias("n_words"), F.coalesce(F.sum(gained), F.lit(0.0)).alias("log_score")
    ).select(id_col, "n_words", "log_score", (F.col("log_score") / F.nullif("n_words", F.lit(0))).alias("word_score"))
