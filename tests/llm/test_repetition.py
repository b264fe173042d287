"""Periodic runs against a search of every lag."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quiver.llm.repetition import find_runs, periodic_runs


def _every_lag(words):
    """All runs, by comparing the words with themselves at each lag; the smallest period of a stretch counts."""
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(12, 2 * q):
                runs.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def _found(words):
    return list(zip(*(c.tolist() for c in find_runs(np.array(words, np.int64)))))


_blocks = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=30), st.integers(1, 6)), max_size=6)


@settings(max_examples=300, deadline=None)
@given(_blocks, st.integers(0, 50))
def test_runs_equal_a_search_of_every_lag(blocks, again):
    words = [w for block, times in blocks for w in block * times]
    words += words[:again]
    assert _found(words) == _every_lag(words)


def test_words_of_nested_periods():
    a, b = [0], [0, 1]
    while len(b) < 1500:
        a, b = b, b + a
    assert _found(b) == _every_lag(b)


def test_long_repetitions_take_few_seeds():
    assert _found([7] * 300_000) == [(0, 300_000, 1)]
    assert _found([7] * 100_000 + [8] + [7] * 100_000) == [(0, 100_000, 1), (100_001, 100_000, 1)]


def test_texts_and_what_is_left_of_them(spark):
    phrase = "one two three four"
    texts = [
        f"start {phrase} {phrase}\n{phrase} one end",
        "a " * 12,
        "a " * 11,
        "A a " * 6,
        f"{phrase} {phrase}",
        "",
        " \t\n",
        None,
        "no break " * 12,
        "long text " * 100_000,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic_runs(docs.union(docs)).orderBy("doc_id").collect()
    got = [([tuple(r) for r in row.runs], row.collapsed) for row in rows]
    assert got[::2] == got[1::2]
    assert got[::2] == [
        ([(1, 13, 4)], f"start {phrase} end"),
        ([(0, 12, 1)], "a"),
        ([], " ".join("a" * 11)),
        ([(0, 12, 2)], "A a"),
        ([], f"{phrase} {phrase}"),
        ([], ""),
        ([], ""),
        ([], ""),
        ([(0, 12, 1)], "no break"),
        ([(0, 200_000, 2)], "long text"),
    ]
    assert periodic_runs(docs.limit(0)).collect() == []
