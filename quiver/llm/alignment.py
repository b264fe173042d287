"""Align the tokens of two tokenizers through sparse token-byte matrices.

Two tokenizers cut the same text at different places. Row i of a token-byte
matrix has a one in the column of each byte that token i covers. For such
matrices A and B, the product A Bᵀ links every token of one cut to the tokens
of the other that it overlaps. A token that overlaps nothing its predecessor
overlaps begins a new group: there, both cuts end at the same byte. With G and
H the token-group matrices, the product G Hᵀ links all tokens that share a
group.

No token crosses a single blank between two words, so texts are cut there and
each distinct unit is encoded and aligned once; the results of a text are put
together from those of its units.

How often two ids are linked over the whole corpus is counted relationally.
Counts of the most frequent links, a bounded number, are broadcast to the
documents; the others are joined.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quiver.llm.stored import stored

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: Distinct units, and bytes of them, that a worker remembers before it starts anew; bounds its memory.
UNITS_KEPT = 300_000
UNIT_BYTES_KEPT = 8 << 20
#: Characters of text aligned at a time.
TEXT_AT_ONCE = 1 << 20
#: Links whose counts are broadcast: 16 bytes each.
FREQUENT_LINKS = 1 << 17
#: A blank between two words.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a: int, b: int, n: int>>"
)


class Vocabularies(NamedTuple):
    """The contents of a byte-level BPE file (A) and of a SentencePiece model (B)."""

    byte_level: str
    pieces: bytes


def read_vocabularies(folder: str | None = None) -> Vocabularies:
    """Both vocabulary files of ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as a, open(os.path.join(folder, PIECES), "rb") as b:
        return Vocabularies(a.read(), b.read())


class Sparse(NamedTuple):
    """A matrix in compressed rows: row i holds ``counts`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    width: int

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(self.starts.size - 1), np.diff(self.starts))


def incidence(columns_per_row: np.ndarray) -> Sparse:
    """Ones, each row covering the next ``columns_per_row`` columns, as tokens cover bytes."""
    starts = np.concatenate(([0], np.cumsum(columns_per_row)))
    return Sparse(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64), int(starts[-1]))


def transpose(m: Sparse) -> Sparse:
    in_order = (m.columns[1:] >= m.columns[:-1]).all()
    order = slice(None) if in_order else np.argsort(m.columns, kind="stable")
    starts = np.concatenate(([0], np.cumsum(np.bincount(m.columns, minlength=m.width))))
    return Sparse(starts, m.rows[order], m.counts[order], m.starts.size - 1)


def multiply(left: Sparse, right: Sparse) -> Sparse:
    """Gustavson's product: row i is the sum of the rows of ``right`` that row i of ``left`` selects."""
    sizes = np.diff(right.starts)[left.columns]
    ends = np.cumsum(sizes)
    entry = np.repeat(right.starts[left.columns] - (ends - sizes), sizes) + np.arange(ends[-1] if ends.size else 0)
    cell = np.repeat(left.rows, sizes) * right.width + right.columns[entry]
    counts = np.repeat(left.counts, sizes) * right.counts[entry]
    if (cell[1:] < cell[:-1]).any():  # products of tokens in text order need no sorting
        order = np.argsort(cell, kind="stable")
        cell, counts = cell[order], counts[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, cell.size), bool), cell[1:] != cell[:-1])))
    row, column = np.divmod(cell[first], max(1, right.width))
    total = np.add.reduceat(counts, first) if first.size else counts
    return Sparse(np.searchsorted(row, np.arange(left.starts.size)), column, total, right.width)


def shared_groups(a_bytes: np.ndarray, b_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, Sparse]:
    """Group of each A token, group of each B token, and the links between tokens that share one.

    The arguments are the byte lengths of two sequences of tokens (none of
    length 0) that cover the same bytes.
    """
    overlap = multiply(incidence(a_bytes), transpose(incidence(b_bytes)))
    first, last = overlap.columns[overlap.starts[:-1]], overlap.columns[overlap.starts[1:] - 1]
    a_group = np.concatenate(([0], np.cumsum(first[1:] > last[:-1]))) if first.size else first
    b_group = np.zeros(b_bytes.size, np.int64)
    b_group[overlap.columns] = a_group[overlap.rows]
    n = int(a_group[-1]) + 1 if a_group.size else 0
    members = [Sparse(np.arange(g.size + 1), g, np.ones(g.size, np.int64), n) for g in (a_group, b_group)]
    return a_group, b_group, multiply(members[0], transpose(members[1]))


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts, and remembers the units it has met."""

    def __init__(self, vocabularies: Vocabularies):
        self.a = Tokenizer.from_str(vocabularies.byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=vocabularies.pieces)
        byte_of = _byte_of()
        shown = {i: t for t, i in json.loads(vocabularies.byte_level)["model"]["vocab"].items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = [bytes(map(byte_of.__getitem__, shown.get(i, ""))) for i in range(max(shown) + 1)]
        self.b_bytes = [
            bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.lengths = [np.fromiter(map(len, tokens), np.int64, len(tokens)) for tokens in (self.a_bytes, self.b_bytes)]
        #: every id as text with what may follow it in the list of groups: first those of A, then those of B
        self.shown = [f"{i}{mark}" for n, marks in ((len(self.a_bytes), ",|"), (len(pieces), ",;\n")) for mark in marks for i in range(n)]
        # a piece with a blank after a word would tie neighbouring units together
        self.cuts = not any(re.search("[^▁]▁", p) for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size = 0
        self.groups: list[str] = []
        #: per unit: tokens of A and B, groups, links, and whether both cover its bytes
        self.numbers = np.zeros((0, 5), np.int64)
        #: unit u has the links ``links[starts[u]:starts[u + 1]]``, each as ``a << 32 | b``
        self.starts = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)

    def _encode(self, units: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of A and of B over all units, how many of them each unit has, and which units both cover exactly."""
        whole = [" " + u for u in units]
        encoded = [
            [e.ids for e in self.a.encode_batch(whole, add_special_tokens=False)],
            self.b.encode(units, num_threads=1),
        ]
        ids = [np.fromiter(chain.from_iterable(e), np.int64) for e in encoded]
        sizes = [np.fromiter(map(len, e), np.int64, len(units)) for e in encoded]
        raw = [w.encode("utf-8", "surrogatepass") for w in whole]
        n_bytes = np.fromiter(map(len, raw), np.int64, len(units))
        unit = [np.repeat(np.arange(len(units)), n) for n in sizes]
        fits = np.ones(len(units), bool)
        for i in range(2):
            fits &= np.bincount(unit[i], self.lengths[i][ids[i]], len(units)) == n_bytes
        # among units covered to the right length, compare the bytes
        expected = np.frombuffer(b"".join(r for r, ok in zip(raw, fits.tolist(), strict=True) if ok), np.uint8)
        owner = np.repeat(np.flatnonzero(fits), n_bytes[fits])
        known = fits.copy()
        for i, tokens in enumerate((self.a_bytes, self.b_bytes)):
            covered = b"".join(map(tokens.__getitem__, ids[i][known[unit[i]]].tolist()))
            fits[owner[np.frombuffer(covered, np.uint8) != expected]] = False
        for i in range(2):
            ids[i], sizes[i] = ids[i][fits[unit[i]]], sizes[i] * fits
        return ids, sizes, fits

    def learn(self, units: list[str]) -> None:
        """Encode and align new units, all in one pair of matrices."""
        (a, b), (n_a, n_b), fits = self._encode(units)
        a_group, b_group, shared = shared_groups(self.lengths[0][a], self.lengths[1][b])
        ends = np.cumsum(n_a)
        groups_before = np.concatenate((a_group, [a_group[-1] + 1 if a_group.size else 0]))
        n_groups = groups_before[ends] - groups_before[ends - n_a]
        links_to = shared.starts[ends]
        n_links = links_to - shared.starts[ends - n_a]
        texts = iter(self._texts(a, b, a_group, b_group, np.cumsum(n_b)[fits]))
        self.groups += [next(texts) if ok else "" for ok in fits.tolist()]
        self.numbers = np.concatenate((self.numbers, np.stack((n_a, n_b, n_groups, n_links, fits), axis=1)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + links_to))
        self.links = np.concatenate((self.links, a[shared.rows] << 32 | b[shared.columns]))
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units)), strict=True))
        self.size += sum(map(len, units))

    def _texts(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, ends: np.ndarray) -> list[str]:
        """The groups of each unit as ``a1,a2|b1;a3|b2``; ``ends`` counts the B tokens up to each unit's end."""
        if not a.size:
            return []
        a_closes = np.concatenate((a_group[1:] != a_group[:-1], [True]))
        b_closes = np.concatenate((b_group[1:] != b_group[:-1], [True])).astype(np.int64)
        b_closes[ends - 1] = 2
        n_a, n_b = len(self.a_bytes), len(self.b_bytes)
        shown = np.empty(a.size + b.size, np.int64)
        # a token comes after all of its own kind before it, and all of the other kind in earlier groups
        shown[np.arange(a.size) + np.searchsorted(b_group, a_group)] = a + n_a * a_closes
        shown[np.arange(b.size) + np.searchsorted(a_group, b_group, "right")] = 2 * n_a + b + n_b * b_closes
        return "".join(map(self.shown.__getitem__, shown.tolist())).split("\n")[:-1]

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """The counts, groups and distinct links of each text; see :func:`align_texts`."""
        split = [(_BETWEEN_WORDS.split(t) if self.cuts else [t]) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if self.known and (len(self.known) + len(new) > UNITS_KEPT or self.size + sum(map(len, new)) > UNIT_BYTES_KEPT):
            self.forget()
            new = set().union(*split)
        if new:
            self.learn(list(new))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        units = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        text = np.repeat(np.arange(len(texts)), sizes)
        whole = np.bincount(text, self.numbers[units, 4] == 0, len(texts)) == 0
        totals = [np.bincount(text, self.numbers[units, k], len(texts)).astype(np.int64) * whole for k in range(4)]
        shown, at = [], 0
        for ok, n in zip(whole.tolist(), sizes.tolist(), strict=True):
            shown.append(";".join(map(self.groups.__getitem__, units[at : at + n].tolist())) if ok else "")
            at += n
        # distinct units of each text first, then the links of those
        cell, times = np.unique((text * len(self.groups) + units)[whole[text]], return_counts=True)
        text, units = np.divmod(cell, max(1, len(self.groups)))
        sizes = self.starts[units + 1] - self.starts[units]
        ends = np.cumsum(sizes)
        entry = np.repeat(self.starts[units] - (ends - sizes), sizes) + np.arange(ends[-1] if ends.size else 0)
        pairs, pair = np.unique(self.links[entry], return_inverse=True)
        cells, at = np.unique(np.repeat(text, sizes) * max(1, pairs.size) + pair, return_inverse=True)
        text, pair = np.divmod(cells, max(1, pairs.size))
        n = np.bincount(at, np.repeat(times, sizes), cells.size).astype(np.int32)
        a, b = (pairs[pair] >> 32).astype(np.int32), (pairs[pair] & 0xFFFFFFFF).astype(np.int32)
        links = pa.StructArray.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n"])
        offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        columns = [*map(pa.array, totals), pa.array(shown, pa.string()), pa.ListArray.from_arrays(pa.array(offsets), links)]
        return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def _shared_aligner(spark: SparkSession, vocabularies: Vocabularies) -> Callable[[], Aligner]:
    """A function for tasks that gives their worker's aligner, built once per worker."""
    kept = spark.sparkContext.broadcast({"vocabularies": vocabularies})

    def aligner() -> Aligner:
        if "aligner" not in kept.value:
            kept.value["aligner"] = Aligner(kept.value["vocabularies"])
        return kept.value["aligner"]

    return aligner


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about TEXT_AT_ONCE characters; a longer text comes alone."""
    lo, total = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if total and total + n > TEXT_AT_ONCE:
            yield lo, i
            lo, total = i, 0
        total += n
    if lo < len(texts):
        yield lo, len(texts)


def align_texts(docs: DataFrame, vocabularies: Vocabularies, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies lie over each text; one row per row of ``docs``.

    Columns: the id; ``n_a``, ``n_b`` (tokens), ``n_groups`` and ``n_links``
    (token pairs that share a group); ``groups``, such as
    ``a1,a2|b1;a3|b2,b3`` with the ids of both vocabularies in order; and
    ``links``, each distinct pair of linked ids with its number ``n`` in the text.

    Both encode a blank followed by the text. Texts that are null or empty, or
    whose tokens do not give back these bytes, have no tokens: zeros, an empty
    string and no links. Repeated rows are aligned each for itself; a null id
    stays null; other columns are ignored.
    """
    aligner = _shared_aligner(docs.sparkSession, vocabularies)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in _portions(batch.column(1)):
                found = aligner().align(batch.column(1).slice(lo, hi - lo).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), *found.flatten()], [id_col, *(f.name for f in found.type)]
                )

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return texts.mapInArrow(align, f"`{id_col}` {texts.schema[0].dataType.simpleString()}, {ALIGNED}")


def rate_links(aligned: DataFrame, frequent_links: int = FREQUENT_LINKS) -> DataFrame:
    """``aligned`` (of :func:`align_texts`) with its links compared to those of the whole corpus.

    A link's count is the number of rows that hold it. ``n_best`` counts the
    links of a text whose count is the highest of their A id, ties included,
    and ``count_sum`` adds the counts up, both with repeats. ``links`` is left
    out. An empty table gives an empty result.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("count")), "link-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))  # at most one row per id of the vocabulary
    rated = stored(
        counts.join(F.broadcast(highest), "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")),
        "rated-links",
    )
    frequent = stored(rated.orderBy(F.desc("count"), "a", "b").limit(frequent_links), "frequent-links")
    near = links.join(F.broadcast(frequent), ["a", "b"], "left")
    rest = rated.join(F.broadcast(frequent.select("a", "b")), ["a", "b"], "left_anti")
    far = near.where("count is null").select("_row", "a", "b", "n").join(rest, ["a", "b"])
    sums = [
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    ]
    parts = [found.groupBy("_row").agg(*sums) for found in (near.where("count is not null"), far)]
    totals = parts[0].union(parts[1]).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    joined = rows.drop("links").join(totals, "_row", "left").drop("_row")
    return joined.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")})
