"""Token alignment against a plain reading of the two libraries' encodings."""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quiver.llm import alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog's back.",
    "The quick brown fox jumps over the lazy dog's back.",
    "  two  blanks, a\ttab\nand a line\r\n\n  end  ",
    "Größe naïve 振动采集 🙂 x² ½ don't 12345678",
    "a <|endoftext|> b </s> <0x41> c",  # made-up text that spells special tokens
    "a ▁b c",  # the piece vocabulary reads this character as a blank, so its tokens give other bytes
    "a　b \x1c c\x85 d",
    " ",
    "",
    None,
    "word " * 3000 + "x" * 3000,
]


def _expected(texts):
    """Groups and links by walking over both encodings of each whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    with open(os.path.join(folder, alignment.BYTE_LEVEL), encoding="utf-8") as f:
        shown = {i: t for t, i in json.load(f)["model"]["vocab"].items()}
    byte_of = alignment._byte_of()

    def a_bytes(i):
        return bytes(byte_of[c] for c in shown[i])

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    results = []
    for text in texts:
        whole = " " + (text or "")
        ids = [a.encode(whole, add_special_tokens=False).ids, b.encode(text or "")]
        raw = [[a_bytes(i) for i in ids[0]], [b_bytes(i) for i in ids[1]]]
        if not text or not b"".join(raw[0]) == b"".join(raw[1]) == whole.encode():
            results.append((0, 0, 0, 0, "", Counter()))
            continue
        ends = [np.cumsum([len(t) for t in r]).tolist() for r in raw]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, links = [], Counter()
        for lo, hi in zip([0, *cuts], cuts):
            a_ids, b_ids = ([i for i, end in zip(ids[k], ends[k]) if lo < end <= hi] for k in (0, 1))
            groups.append(",".join(map(str, a_ids)) + "|" + ",".join(map(str, b_ids)))
            links.update((x, y) for x in a_ids for y in b_ids)
        results.append((len(ids[0]), len(ids[1]), len(cuts), sum(links.values()), ";".join(groups), links))
    return results


@pytest.mark.parametrize("frequent_links", [0, 5, 1 << 17])
def test_alignment_and_corpus_counts(spark, frequent_links):
    docs = spark.createDataFrame(
        [(i, t, "x", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, links string, _row long"
    )
    aligned = alignment.align_texts(docs, alignment.read_vocabularies())
    expected = _expected(TEXTS)
    got = {r.doc_id: r for r in aligned.collect()}
    for i, (n_a, n_b, n_groups, n_links, groups, links) in enumerate(expected):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, n_groups, n_links, groups)
        assert {(x.a, x.b): x.n for x in r.links} == dict(links)

    count = Counter(pair for *_, links in expected for pair in links)
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    rated = {r.doc_id: r for r in alignment.rate_links(aligned, frequent_links).collect()}
    assert len(rated) == len(TEXTS)
    for i, (*_, links) in enumerate(expected):
        assert rated[i].count_sum == sum(n * count[pair] for pair, n in links.items())
        assert rated[i].n_best == sum(n for pair, n in links.items() if count[pair] == highest[pair[0]])


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, "same words"), (1, "same words"), (1, "same words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rated = alignment.rate_links(alignment.align_texts(docs, alignment.read_vocabularies())).collect()
    assert [r.count_sum for r in rated] == [3 * r.n_links for r in rated] and len(rated) == 3
    none = alignment.rate_links(alignment.align_texts(docs.limit(0), alignment.read_vocabularies()))
    assert none.collect() == []


def test_remembered_units_do_not_change_results(monkeypatch):
    vocabularies = alignment.read_vocabularies()
    once = alignment.Aligner(vocabularies).align(TEXTS).to_pylist()
    monkeypatch.setattr(alignment, "UNITS_KEPT", 5)
    small = alignment.Aligner(vocabularies)
    assert [small.align([t]).to_pylist()[0] for t in TEXTS] == once


def test_sparse_product():
    rng = np.random.default_rng(3)
    left, right = rng.integers(0, 3, (7, 5)), rng.integers(0, 3, (5, 9))

    def sparse(m):
        rows, columns = np.nonzero(m)
        starts = np.searchsorted(rows, np.arange(m.shape[0] + 1))
        return alignment.Sparse(starts, columns, m[rows, columns], m.shape[1])

    product = alignment.multiply(sparse(left), alignment.transpose(alignment.transpose(sparse(right))))
    dense = np.zeros((7, 9), np.int64)
    dense[product.rows, product.columns] = product.counts
    assert (dense == left @ right).all()
