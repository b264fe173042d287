"""Find the stretches of a text that repeat with a period, by seeds extended along diagonals.

A run is a longest stretch of words whose smallest period q fits at least
twice: words q apart are equal all along it. Comparing a text with itself
shifted by a lag of q words, the run is one unbroken diagonal of at least q
matches. So for lags from k up to 2k, each diagonal holds a k-gram of words
that occurs again at that lag: k is the least overlap guaranteed.

1. *Index.* Words get numbers, and k-grams get numbers from those of their
   halves, for k = 6, 12, 24 and so on. A gram that occurs once leaves the index.
2. *Seeds.* Two occurrences of a k-gram in one text, k to 2k words apart, are a
   seed. Occurrences close together form a chain (they lie in one run of a
   smaller period). Seeds within a chain belong to that run, and of the seeds
   between two chains one for each lag is enough, so their number stays in
   proportion to the text however often a word is repeated.
3. *Extend.* A seed grows both ways as far as the diagonal matches, in steps
   of the numbered grams. For each lag a table keeps how far its diagonal is
   covered, and a seed within that is not extended again.

A text is handled in one task, with memory in proportion to its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run, in words, and the shortest gram: for every lag q, a run of
#: SHORTEST words has max(SHORTEST - q, q) >= SEED matches.
SHORTEST = 12
SEED = SHORTEST // 2
#: Characters of text searched at a time.
TEXT_AT_ONCE = 1 << 20
_WORD = re.compile(r"[^ \t-\r]+")

RUNS = "runs array<struct<start: long, length: long, period: long>>"


def _number(keys: np.ndarray, positions: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the grams at ``positions`` by their keys; also the positions of grams that repeat, sorted by number.

    A gram that occurs once gets a number below zero that no other has.
    """
    order = np.argsort(keys, kind="stable")
    keys, sorted_positions = keys[order], positions[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1])) if keys.size else np.zeros(0, bool)
    gram = np.cumsum(new) - 1
    again = np.bincount(gram)[gram] > 1 if gram.size else new
    numbers = -1 - np.arange(size)
    numbers[sorted_positions[again]] = gram[again]
    return numbers, sorted_positions[again]


def _gram_levels(words: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(k, number of the k-gram at each position, positions of repeated ones)`` for k = 6, 12, 24, ..."""
    n = words.size

    def join(left: np.ndarray, at: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Grams made of two of ``left``, the second ``step`` words after the first."""
        at = at[at + step < n]
        at = at[(left[at] >= 0) & (left[at + step] >= 0)]
        return _number(left[at] * n + left[at + step], at, n)

    numbers, at = _number(words, np.arange(n), n)
    for step in (1, 1, 3):  # grams of 2, 3 and 6 words
        numbers, at = join(numbers, np.sort(at), step)
    levels, k = [], SEED
    while at.size:
        levels.append((k, numbers, at))
        numbers, at = join(numbers, np.sort(at), k)
        k *= 2
    return levels


def _close_seeds(numbers: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of one gram under SHORTEST words apart, as (first position, lag)."""
    starts, lags = [], []
    for apart in range(1, SHORTEST):
        left, right = at[:-apart], at[apart:]
        near = (numbers[left] == numbers[right]) & (right - left < SHORTEST)
        if not near.any():
            break
        starts.append(left[near])
        lags.append((right - left)[near])
    return np.concatenate([*starts, at[:0]]), np.concatenate([*lags, at[:0]])


def _far_seeds(k: int, numbers: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each lag from k to 2k between two chains of one gram a pair, as (first position, lag).

    A pair whose two ends both go on in their chains matches further right
    too, so only pairs in which one end is the last of its chain are made.
    """
    if at.size < 2:
        return at[:0], at[:0]
    breaks = (numbers[at[1:]] != numbers[at[:-1]]) | (at[1:] - at[:-1] > k // 2)
    chain = np.concatenate(([0], np.cumsum(breaks)))
    last = at[np.concatenate((np.flatnonzero(breaks), [at.size - 1]))]
    starts, lags = [at[:0]], [at[:0]]
    for direction in (1, -1):
        open_at, open_chain = at, chain
        while open_at.size:
            open_chain = open_chain + direction
            inside = (open_chain >= 0) & (open_chain < last.size)
            open_at, open_chain = open_at[inside], open_chain[inside]
            other = last[open_chain]
            lag = (other - open_at) * direction
            more = (numbers[other] == numbers[open_at]) & (lag < 2 * k)
            open_at, open_chain, other, lag = open_at[more], open_chain[more], other[more], lag[more]
            wide = lag >= k
            starts.append(np.minimum(open_at, other)[wide])
            lags.append(lag[wide])
    return np.concatenate(starts), np.concatenate(lags)


def _uncovered(start: np.ndarray, lag: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds that begin beyond what the earlier seeds of their lag cover."""
    order = np.lexsort((start, lag))
    start, lag = start[order], lag[order]
    fresh = np.ones(start.size, bool)
    fresh[1:] = (lag[1:] != lag[:-1]) | (start[1:] > start[:-1] + k)
    return start[fresh], lag[fresh]


def _extend(start: np.ndarray, lag: np.ndarray, words: np.ndarray, levels: list) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of the diagonal match around each seed."""
    n = words.size
    steps = [(k, numbers) for k, numbers, _ in reversed(levels)] + [(1, words)] * (SEED - 1)
    lo, hi = start.copy(), start.copy()
    for k, numbers in steps:
        fits = hi + lag + k <= n
        at = np.where(fits, hi, 0)
        hi += k * (fits & (numbers[at] == numbers[np.where(fits, hi + lag, 0)]))
        fits = lo >= k
        at = np.where(fits, lo - k, 0)
        lo -= k * (fits & (numbers[at] == numbers[at + lag]))
    return lo, hi


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in a sequence of word numbers, by start, then period.

    Texts may stand one after another if they share no number: no run crosses from one to the next.
    """
    levels = _gram_levels(words)
    found = [np.zeros((3, 0), np.int64)]
    for k, numbers, at in levels:
        start, lag = _close_seeds(numbers, at) if k == SEED else _far_seeds(k, numbers, at)
        start, lag = _uncovered(start, lag, k)
        lo, hi = _extend(start, lag, words, levels)
        long = hi - lo >= np.maximum(SHORTEST - lag, lag)
        found.append(np.stack((lo, hi + lag - lo, lag))[:, long])
    start, length, period = np.concatenate(found, axis=1)
    # a multiple of a period gives the same stretch: the smallest counts
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.ones(start.size, bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _search(texts: list[str | None]) -> tuple[pa.ListArray, list[str]]:
    """The runs of each text, and what is left of it when every run is cut to its first period."""
    split = [_WORD.findall(t) if t else [] for t in texts]
    numbers: list[int] = []
    first = 0
    for words in split:
        known: dict[str, int] = {}
        numbers += [known.setdefault(w, first + len(known)) for w in words]
        first += len(known)
    start, length, period = find_runs(np.array(numbers, np.int64))
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.cumsum([len(words) for words in split])
    left, at = [], 0
    for words, end in zip(split, ends.tolist(), strict=True):
        keep = kept[at:end]
        left.append(" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()]))
        at = end
    offsets = np.concatenate(([0], np.searchsorted(start, ends))).astype(np.int32)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    begins = np.concatenate(([0], ends))[text]
    columns = [pa.array(c.astype(np.int64)) for c in (start - begins, length, period)]
    runs = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(offsets), runs), left


def _portions(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in portions of about TEXT_AT_ONCE characters; a longer text comes alone."""
    lo, total = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if total and total + n > TEXT_AT_ONCE:
            yield texts.slice(lo, i - lo)
            lo, total = i, 0
        total += n
    yield texts.slice(lo)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of each text, and the text without their repeats; one row per row of ``docs``.

    Columns: the id; ``runs``, each with ``start`` and ``length`` in words
    from 0 and its smallest ``period``, by start, then period; ``collapsed``,
    the words joined by one blank, without those that lie in a run after its
    first period. A run has at least 12 words and two periods, and
    no word beside it continues the period. Words are runs without ASCII white
    space, compared exactly.

    A null or blank text has no runs and an empty ``collapsed``. Repeated rows
    are searched each for itself; a null id stays null; other columns are
    ignored; an empty table gives an empty result.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _portions(batch.column(1)):
                runs, left = _search(texts.to_pylist())
                ids = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([ids, runs, pa.array(left, pa.string())], [id_col, "runs", "collapsed"])
                at += len(texts)

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return texts.mapInArrow(search, f"`{id_col}` {texts.schema[0].dataType.simpleString()}, {RUNS}, collapsed string")
