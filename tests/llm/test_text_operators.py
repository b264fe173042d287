"""Text operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from quiver.llm import backoff, packing, quality, simhash, substrings, suffix_sort, word_bpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, row int, ids int, kept int"


def words(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


VOCABULARY = [a + b for a in ("ka", "lo", "mi", "né", "Ru", "so") for b in ("ta", "vel", "x,", "wen", "y", "zü.", "")]


def rows():
    """Made-up texts: nulls, blanks, copies, near copies, quotes, one long repetitive text; no real data."""
    rng = random.Random(7)
    base, quote = words(rng, 150), words(rng, 60)
    changed = base.split(" ")
    changed[75] = "other"
    texts = [None, "", "  \t\n ", "one", base, base, " ".join(changed), words(rng, 40) + " " + quote, quote + " " + words(rng, 70)]
    texts += ["\n".join(words(rng, 12) for _ in range(8)) for _ in range(6)]
    texts += ["same line here\n" * 30, "a" * 900, "ab " * 3000]
    out = [(i, t, "h" if i % 3 else None, "x", i, 0, 1) for i, t in enumerate(texts)]
    return [*out, out[7]]  # one row twice


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return word_bpe.read_vocabulary()


def test_quality_counts(docs):
    expected = Counter()
    for doc, text, *_ in rows():
        found = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        failed = len(found) < 20 or 100 * len(repeated) > 30 * len(found)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        expected[doc, len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = Counter(tuple(r)[:7] for r in quality.judge_documents(docs).collect())
    assert got == expected


def test_quality_rejects_documents_made_of_boilerplate_but_not_copies(spark):
    rng = random.Random(3)
    menu = words(rng, 30)
    texts = [menu + "\n" + words(rng, 40) for _ in range(20)] + [menu + "\n" + words(rng, 10)]
    copied = "\n".join(words(rng, 12) for _ in range(5))
    texts += [copied] * 20
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert [r.doc_id for r in quality.judge_documents(docs).where("not kept").collect()] == [20]


def test_quality_finds_long_boilerplate_and_boilerplate_on_copied_pages(spark):
    rng = random.Random(4)
    # made-up pages: two notices longer than any other line, and a menu on pages of which one is copied often
    notices = words(rng, 40) + "\n" + words(rng, 35)
    menu = words(rng, 6)
    texts = [(notices + "\n" + words(rng, 20), "a", 75) for _ in range(15)]
    pages = [menu + "\n" + words(rng, 30) for _ in range(20)]
    texts += [(page, "b", 6) for page in pages + pages[:1] * 60]
    docs = spark.createDataFrame([(i, t, h) for i, (t, h, _) in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: (r.boilerplate_words, r.kept) for r in quality.judge_documents(docs).collect()}
    assert found == {i: (n, h == "b") for i, (_, h, n) in enumerate(texts)}


def test_boilerplate_lines_leave_the_corpus(spark):
    rng = random.Random(5)
    # made-up pages with a menu, a blank line and a notice that differs in its number only
    bodies = [words(rng, 30) + "\n\n" + words(rng, 5) for _ in range(15)]
    texts = [f"Home  News\n{body}\nPage {i % 10} of 9" for i, body in enumerate(bodies)] + ["too short", None, bodies[0]]
    rows = [(i if i else None, t, "en", "h", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns
    expected = {(i if i else None, b, "en", "h", len(b)) for i, b in [*enumerate(bodies), (17, bodies[0])]}
    assert {tuple(r) for r in kept.collect()} == expected


def test_suffixes_are_sorted_and_repeats_found():
    rng = random.Random(1)
    text = bytes(rng.choice(b"ab") for _ in range(800)) * 2 + b"a" * 300
    for limit in (5, 40, 200):
        order, repeated = suffix_sort.sort_suffixes(text, np.arange(len(text) - limit + 1), limit)
        found = [text[i : i + limit] for i in order.tolist()]
        times = Counter(found)
        assert found == sorted(found)
        assert repeated.tolist() == [times[f] > 1 for f in found]


@pytest.mark.parametrize("segments_per_anchor", [1000, 1])
def test_repeated_substrings(docs, monkeypatch, segments_per_anchor):
    monkeypatch.setattr(substrings, "SEGMENTS_PER_ANCHOR", segments_per_anchor)
    texts = [(doc, (text or "").encode()) for doc, text, *_ in rows()]
    times = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = Counter()
    for doc, t in texts:
        gone = {i + k for i in range(len(t) - 199) if times[t[i : i + 200]] > 1 for k in range(200)}
        expected[doc, len(t), len(gone), bytes(b for i, b in enumerate(t) if i not in gone)] += 1
    got = substrings.remove_repeats(docs).collect()
    assert Counter((r.id, r.n_bytes, sum(x.length for x in r.removed), bytes(r.kept)) for r in got) == expected


def test_parts_of_segments_meet_where_windows_are_equal():
    rng = random.Random(4)
    quoted = bytes(rng.choice(b"abcdefgh ") for _ in range(330))
    seen, parts = {}, 0
    for _ in range(30):  # the same passage in 30 surroundings
        text = memoryview(bytes(rng.choice(b"abcdefgh ") for _ in range(150)) + quoted + bytes(rng.choice(b"abcdefgh ") for _ in range(150)))
        for _, starts, counts in substrings.segments(bytes(text)):
            for start, n in zip(starts.tolist(), counts.tolist(), strict=True):
                found = list(substrings._parts(text, start, n, 200))
                assert [i for *_, lo, m in found for i in range(lo, lo + m)] == list(range(start, start + n))
                parts += len(found)
                for core, before, after, lo, m in found:
                    for i in range(m):
                        key = (core, before[i:], after[: len(after) - m + 1 + i])
                        seen.setdefault(bytes(text[lo + i : lo + i + 200]), set()).add(key)
    assert all(len(keys) == 1 for keys in seen.values())
    assert len({key for keys in seen.values() for key in keys}) == len(seen)
    assert parts < 30 * 431 / 8


def test_simhash_components(docs):
    prints, smallest = {}, {}
    for doc, text, *_ in rows():
        found = (text or "").encode().lower().split()
        grams = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    for group in _groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2):
        smallest |= dict.fromkeys(group, min(group))
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, 3, 2).collect()}
    assert {d: r.fingerprint % (1 << 64) for d, r in found.items()} == prints
    assert {d: r.component_id for d, r in found.items()} == smallest


def test_near_fingerprints_are_linked_like_by_brute_force(spark):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(15):
            prints.add(p := p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
            prints.add(p ^ 7 << rng.randrange(60))
    prints = sorted(prints)
    expected = {frozenset(g) for g in _groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)}
    table = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "id long, fingerprint long")
    links = {tuple(sorted(r)) for r in simhash.near_links(table, 2).collect()}
    assert {frozenset(g) for g in _groups(len(prints), lambda i, j: (min(i, j), max(i, j)) in links)} == expected


def _groups(n, linked):
    left, groups = set(range(n)), []
    while left:
        waiting = [left.pop()]
        group = set(waiting)
        while waiting:
            i = waiting.pop()
            near = {j for j in left if linked(i, j)}
            left -= near
            group |= near
            waiting += near
        groups.append(group)
    return groups


def test_encoding_equals_the_tokenizers_library(docs, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    encoded = word_bpe.decode_ids(word_bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    expected = Counter()
    for doc, text, *_ in rows():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encoded) == expected


def test_encoding_of_odd_characters(vocabulary):
    library, own = Tokenizer.from_str(vocabulary), word_bpe.WordBpe(vocabulary)
    rng = random.Random(3)
    texts = ["a<|endoftext|>b", "İ ΣΑΣ", "x\u00a0y\u0085z", "e\u0301 ﬁ ²³½ªß", "日本語 ١٢", "don't I'LL", "🙂\u200d\u200b"]
    texts += ["".join(chr(rng.choice((rng.randint(1, 255), rng.randint(256, 0x2FFF)))) for _ in range(9)) for _ in range(400)]
    for text, ids in zip(texts, own.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_encoder_keeps_a_plain_word_once(vocabulary):
    own = word_bpe.WordBpe(vocabulary)
    list(own.encode([b"plain words, Plain words and don't"]))
    assert not own.pieces.keys() & own.words.keys()
    assert {b"plain", b"words", b"and"} <= own.pieces.keys()


def test_packing_places_every_id_once(docs, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    pieces = packing.pack_documents(docs, vocabulary, group_documents=5).collect()
    sequences, of = defaultdict(list), defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
        of[r.doc_id].append(r)
    for parts in sequences.values():
        ends = [sum(p) for p in sorted(parts)]
        assert [p[0] for p in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048
    times = Counter(doc for doc, *_ in rows())
    for doc, text, *_ in rows():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert sum(r.length for r in of[doc]) == times[doc] * ids.size
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length]) and r.doc_tokens == ids.size for r in of[doc])


def test_first_fit_decreasing():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 300):
        sizes = rng.integers(1, 100, n)
        room: list[int] = []
        expected = [0] * n
        for i in np.argsort(-sizes, kind="stable"):
            fits = [b for b, left in enumerate(room) if left >= sizes[i]]
            if not fits:
                fits = [len(room)]
                room.append(100)
            expected[i] = fits[0]
            room[fits[0]] -= sizes[i]
        assert packing.first_fit_decreasing(sizes, 100)[0].tolist() == expected


def test_backoff_scores(docs):
    texts = [(text or "").encode().lower().split() for _, text, *_ in rows()]
    single = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip(t, t[1:], strict=False))
    expected = defaultdict(list)
    for (doc, *_), t in zip(rows(), texts, strict=True):
        own, own_pairs, score = Counter(t), Counter(zip(t, t[1:], strict=False)), 0.0
        for before, w in zip([None, *t], t, strict=False):
            known = pairs[before, w] - own_pairs[before, w]
            if known > 0:
                score += np.log(known / (single[before] - own[before]))
            else:
                share = max(single[w] - own[w], 0.5) / (sum(single.values()) - len(t))
                score += np.log(share * (1 if before is None else 0.4))
        expected[doc].append(score)
    for frequent in (200_000, 3):
        backoff.FREQUENT_PAIRS = frequent
        for r in backoff.score_documents(docs).collect():
            assert r.log_score == pytest.approx(expected[r.doc_id][0], rel=1e-5, abs=1e-5)
    backoff.FREQUENT_PAIRS = 200_000


def test_backoff_tells_all_words_apart(spark):
    texts = [" ".join(f"{name}{i}" for i in range(4000)) for name in "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = 4000 * np.log(0.5 / 4000) + 3999 * np.log(0.4)
    assert [r.log_score for r in backoff.score_documents(docs).collect()] == pytest.approx([expected] * 2, rel=1e-9)


def test_backoff_scores_do_not_depend_on_which_words_are_frequent(docs, monkeypatch):
    scores = []
    for frequent in (1 << 20, 5, 0):
        monkeypatch.setattr(backoff, "FREQUENT_WORDS", frequent)
        scores.append(sorted((r.doc_id, r.n_words, round(r.log_score, 3)) for r in backoff.score_documents(docs).collect()))
    assert scores[0] == scores[1] == scores[2]


def test_backoff_splits_many_texts_at_once():
    texts = [None, "", " \t\n", "A b\x1cc \x0b\x0cÄé x  a ", "  B q", "q  ", "\0 a\0", "a"]
    expected = [(text or "").encode().lower().split() for text in texts]
    hashes, places = backoff._word_hashes(pa.array(texts, pa.string()))
    assert places.tolist() == [i for i, words in enumerate(expected) for _ in words]
    hash_of = dict(zip((w for words in expected for w in words), hashes.tolist(), strict=True))
    assert len(set(hash_of.values())) == len(hash_of)
    assert [hash_of[w] for words in expected for w in words] == hashes.tolist()


def test_backoff_scores_do_not_depend_on_how_texts_are_cut_into_batches(docs, monkeypatch):
    scores = []
    for frequent, n_bytes in ((1 << 20, 1 << 20), (1 << 20, 1), (5, 300)):
        monkeypatch.setattr(backoff, "FREQUENT_WORDS", frequent)
        monkeypatch.setattr(backoff, "SLICE_BYTES", n_bytes)
        scores.append(sorted((r.doc_id, r.n_words, round(r.log_score, 3)) for r in backoff.score_documents(docs).collect()))
    assert scores[0] == scores[1] == scores[2]


def _similar_quotes(quotes):
    """Brute force: for each quote, whether another one is as similar as a shared passage must be."""
    sets = [{tuple(q[i : i + 5]) for i in range(len(q) - 4)} for q in quotes]
    return [any(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
