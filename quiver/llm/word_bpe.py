"""Encode and decode text with a word-level BPE vocabulary, sharing work between words.

Most of a corpus repeats words seen before, and new words mostly begin like
others. Texts are cut at ASCII white space, which no token crosses, and each
distinct piece is encoded once. The pieces' words go into a trie, which is
walked depth first. For every prefix the walk keeps one state, the last token
of the prefix's encoding: the encoding of a prefix is that token after the
encoding of what precedes it. A shared prefix is thus encoded once, and a
word's tokens are read off by following the states back from its end.

A token can follow another if BPE, applied to the characters of both, gives
just these two; a sequence in which all neighbours fit is the encoding. Which
tokens can end at a character comes from an automaton over the vocabulary, and
whether two fit follows from the merges that made them.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with word ends.
Normalising and splitting of pieces outside Latin-1 is left to that library.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Bytes of pieces and words remembered by a worker before it starts anew; bounds its memory.
#: An entry takes about 150 bytes more than its text.
BYTES_KEPT = 64 << 20
ENTRY_BYTES = 150
#: Token pairs whose fit is remembered.
PAIRS_KEPT = 300_000
#: Bytes of text split at a time; learning takes about 40 times as much memory.
TEXT_AT_ONCE = 1 << 21
#: Texts whose ids are handed on at a time.
TEXTS_AT_ONCE = 256
#: The end of a word, as one byte that no word contains.
END = b" "
BYTES = [bytes([b]) for b in range(256)]
_SIMPLE = re.compile(r"[!-~\u00a1-\u00ff]+")
_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff]+|[0-9\u00b2\u00b3\u00b9\u00bc-\u00be]"
    r"|[^a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff0-9\u00b2\u00b3\u00b9\u00bc-\u00be]+"
)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


@cache
def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


class State:
    """What a text ends with, of all that begins a token."""

    __slots__ = ("after", "ends", "text")

    def __init__(self, text: bytes, ends: tuple[tuple[int, int], ...]):
        self.text = text
        #: length and id of the tokens at the end, longest first
        self.ends = ends
        self.after: dict[int, State] = {}


class WordBpe:
    """Encoder for one vocabulary; remembers the pieces and token pairs it has met."""

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        suffix = spec["model"]["end_of_word_suffix"]
        byte_of = _byte_of()

        def raw(token: str) -> bytes:
            ends = token.endswith(suffix)
            return bytes(byte_of[c] for c in (token[: -len(suffix)] if ends else token)) + END * ends

        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.ranks = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            self.ranks.setdefault(tuple(map(raw, pair)), rank)
        self.beginnings = {t[:n] for t in self.ids for n in range(1, len(t) + 1)}
        self.start = State(b"", ())
        self.states = {b"": self.start}
        self.merged_last: dict[int, tuple[int, int, int] | None] = {}
        self.fits_known: dict[int, bool] = {}
        #: ids of pieces; a word of ASCII letters is a piece as well and stands only here
        self.pieces: dict[bytes, bytes] = {}
        #: ids of all other words
        self.words: dict[bytes, bytes] = {}
        self.bytes_kept = 0

    def last_merge(self, token: int) -> tuple[int, int, int] | None:
        """Rank, left and right part of the merge that completes a token; rank -1 for a single character.

        None if BPE never gives the token.
        """
        if token not in self.merged_last:
            word = self.tokens[token]
            parts = [word[i : i + 1] for i in range(len(word))]
            if word.endswith(END) and len(word) > 1:
                parts[-2:] = [word[-2:]]
            found = (-1, token, token)
            while len(parts) > 1:
                ranks = [self.ranks.get(p, 1 << 30) for p in zip(parts, parts[1:], strict=False)]
                at = min(range(len(ranks)), key=ranks.__getitem__)
                if ranks[at] == 1 << 30:
                    found = None
                    break
                found = (ranks[at], self.ids[parts[at]], self.ids[parts[at + 1]])
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.merged_last[token] = found
        return self.merged_last[token]

    def fits(self, left: int, right: int) -> bool:
        """If two neighbouring tokens stay whole and apart.

        Their merges are undone from the last one back. Whenever the parts that
        touch could have been merged earlier than what was just undone, BPE
        would have done that instead. Equal merges happen from left to right.
        """
        a, b = self.last_merge(left), self.last_merge(right)
        if a is None or b is None:
            return False
        limit = 1 << 30
        while True:
            if self.ranks.get((self.tokens[left], self.tokens[right]), 1 << 30) < limit:
                return False
            if a[0] == b[0] == -1:
                return True
            if a[0] > b[0]:
                limit, left = a[0], a[2]
                a = self.last_merge(left)
            else:
                limit, right = b[0] + 1, b[1]
                b = self.last_merge(right)

    def follow(self, state: State, byte: int) -> State:
        """The state after one more byte: the longest end of the text that begins a token."""
        text = state.text + BYTES[byte]
        while text not in self.beginnings:
            text = text[1:]
        if text not in self.states:
            ends = tuple((len(text) - i, self.ids[text[i:]]) for i in range(len(text)) if text[i:] in self.ids)
            self.states[text] = State(text, ends)
        state.after[byte] = self.states[text]
        return self.states[text]

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Token ids of distinct words, by one walk over the trie of their bytes.

        Sorted words are the trie's branches in depth-first order: a word
        shares with the one before it the path from the root to where they
        part. The states along the current path are kept.
        """
        found: dict[bytes, bytes] = {}
        known, top = self.fits_known, len(self.ids) + len(self.special)
        if len(known) > PAIRS_KEPT:
            known.clear()
        longest = 2 + max(map(len, words), default=0)
        # for each prefix: what it ends with, its last token, and that token's length
        states, lasts, lengths = [self.start] * longest, [-1] * longest, [0] * longest
        path = b""
        for word in sorted(w + END for w in words):
            depth, shared = 0, min(len(path), len(word))
            while depth < shared and path[depth] == word[depth]:
                depth += 1
            path, state = word, states[depth]
            for byte in word[depth:]:
                state = state.after.get(byte) or self.follow(state, byte)
                depth += 1
                # the longest token at the end that fits the one before it
                for length, token in state.ends:
                    before = lasts[depth - length]
                    fits = known.get(before * top + token)
                    if fits is None:
                        fits = self.last_merge(token) is not None if before < 0 else self.fits(before, token)
                        known[before * top + token] = fits
                    if fits:
                        break
                states[depth], lasts[depth], lengths[depth] = state, token, length
            tokens = []
            while depth:
                tokens.append(lasts[depth])
                depth -= lengths[depth]
            found[word[:-1]] = struct.pack(f"<{len(tokens)}I", *reversed(tokens))
        return found

    def split(self, piece: str) -> list[bytes | int]:
        """The words of a piece without ASCII white space, and the ids of special tokens."""
        if _SIMPLE.fullmatch(piece) and "<|" not in piece:
            return [w.encode() for w in _WORDS.findall(piece.lower())]
        out: list[bytes | int] = []
        byte_of = _byte_of()
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                shown = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                out += [bytes(byte_of[c] for c in word) for word, _ in shown]
        return out

    def learn(self, pieces: list[bytes]) -> None:
        """Encode distinct new pieces and remember their ids, as little-endian 32-bit numbers."""
        # a piece of ASCII letters is one word
        plain = {p: p.lower() for p in pieces if p.isalpha()}
        split = {p: self.split(p.decode("utf-8", "replace")) for p in pieces if p not in plain}
        words = {w for parts in split.values() for w in parts if isinstance(w, bytes)}.union(plain.values())
        new = [w for w in words if w not in (self.pieces if w.isalpha() else self.words)]
        for word, ids in self.encode_words(new).items():
            (self.pieces if word.isalpha() else self.words)[word] = ids
        for piece, word in plain.items():
            if piece != word:
                self.pieces[piece] = self.pieces[word]
        for piece, parts in split.items():
            self.pieces[piece] = b"".join(
                [w.to_bytes(4, "little") if isinstance(w, int) else (self.pieces if w.isalpha() else self.words)[w] for w in parts]
            )
        more = [*new, *split, *(p for p, word in plain.items() if p != word)]
        self.bytes_kept += sum(map(len, more)) + ENTRY_BYTES * len(more)

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text, as little-endian 32-bit numbers.

        Texts are taken together up to TEXT_AT_ONCE bytes, so that their new
        words share a trie. Only so many are held split at a time.
        """
        lo = 0
        while lo < len(texts):
            hi, size = lo, 0
            while hi < len(texts) and (hi == lo or size + len(texts[hi]) <= TEXT_AT_ONCE):
                size += len(texts[hi])
                hi += 1
            split = [t.split() for t in texts[lo:hi]]
            known = self.pieces
            if self.bytes_kept > BYTES_KEPT:
                known.clear()
                self.words.clear()
                self.bytes_kept = 0
            self.learn([p for p in set().union(*split) if p not in known])
            for pieces in split:
                yield b"".join(map(known.__getitem__, pieces))
            lo = hi


def shared_encoder(spark: SparkSession, vocabulary: str) -> Callable[[], WordBpe]:
    """A function for tasks that gives their worker's encoder.

    A worker keeps its copy of a broadcast value between tasks, so each
    worker builds one encoder and later tasks profit from the words it knows.
    """
    kept = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def encoder() -> WordBpe:
        if "encoder" not in kept.value:
            kept.value["encoder"] = WordBpe(kept.value["vocabulary"])
        return kept.value["encoder"]

    return encoder


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` per row: the token ids of each text, special tokens in the text included.

    A null or blank text has no ids. Repeated rows are encoded each for
    itself; a null id stays null; other columns are ignored.
    """

    encoder = shared_encoder(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder()
        for batch in (b.slice(lo, TEXTS_AT_ONCE) for b in batches for lo in range(0, b.num_rows, TEXTS_AT_ONCE)):
            ids = list(bpe.encode([t.as_py() or b"" for t in batch.column(1)]))
            offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], [id_col, "ids"]
            )

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").cast("binary").alias("text"))
    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the text ``decoded`` of its ids, special tokens included.

    The vocabulary names no decoder, so tokens appear as they are listed in it, joined by
    blanks. Null ids give an empty text.
    """
    library = Tokenizer.from_str(vocabulary)
    listed = "\n".join(library.id_to_token(i) for i in range(library.get_vocab_size()))  # no token holds a line feed
    shown = F.split(F.lit(listed), "\n")
    decoded = F.array_join(F.transform(ids_col, lambda i: F.get(shown, i)), " ")
    return encoded.withColumn("decoded", F.coalesce(decoded, F.lit("")))
