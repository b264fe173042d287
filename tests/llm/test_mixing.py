"""Source mixing: targets against plain Python, and what is taken against the targets."""

from __future__ import annotations

import random

import pytest

from quiver.llm import mixing


def _targets(sizes, weights, most):
    """Targets by sharing what exceeds a limit again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if sizes[s]}
    total = sum(sizes.values())
    while open_:
        rest = total - sum(most * sizes[s] for s in sizes if s not in open_)
        share = rest / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not over:
            return {s: share * weight[s] if s in open_ else float(most * sizes[s]) for s in sizes}
        open_ -= over
    return target


def _documents(rng, sources, n):
    rows = []
    for i in range(n):
        source = rng.choice(sources)
        words = rng.choice([0, 1, 5, 40, 300])
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(["w"] * words), source, "x"))
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_sources_meet_their_targets(spark, seed, monkeypatch):
    monkeypatch.setattr(mixing, "STEP_BITS", (2, 4, 12, 30)[seed])
    rng = random.Random(seed)
    sources = ["web", "Web", "ä", "z", "😀", "", None, "books"][: 3 + 2 * seed]
    rows = _documents(rng, sources + ["big"] * 4, 400)
    rows += [(1000, "one long text " * 5000, "rare", "x"), (1001, None, "nothing", "x"), (None, "no id", "big", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.mix_sources(docs).collect()
    source_of, size_of, taken = {r[0]: r[2] for r in rows}, {}, {}
    for r in rows:
        size_of[r[2]] = size_of.get(r[2], 0) + len((r[1] or "").split())
    expected = _targets(size_of, (5, 2, 1), 3)
    assert len(got) == len(rows)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == size_of[source]
        assert r.target == pytest.approx(expected[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] = taken.get(source, 0) + r.taken
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 0.5 + 1e-6
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_larger_budgets_take_all_that_smaller_ones_take(spark):
    rows = [(i, "w " * 10, "a" if i % 2 else "b") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    small = {r.doc_id: r.taken for r in mixing.mix_sources(docs, weights=(1, 4)).collect()}
    large = {r.doc_id: r.taken for r in mixing.mix_sources(docs, weights=(2, 3)).collect()}
    assert all(large[i] >= small[i] for i in range(0, 1000) if i % 2)


def test_repeated_rows_share_and_no_rows_give_none(spark):
    rows = [(1, "w " * 10, "a")] * 30 + [(2, "w " * 100, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, weights=(1, 3), max_repeats=3).collect()
    assert {r.taken for r in got if r.doc_id == 1} == {3} and [r.taken for r in got if r.doc_id == 2] == [300]
    assert mixing.mix_sources(docs.limit(0)).collect() == []
