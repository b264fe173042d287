"""Remove byte strings that occur more than once in a corpus, by sorted suffixes.

A byte goes if a string of ``min_bytes`` bytes that covers it also starts
anywhere else, in the same text or another. Sorting the suffixes of all texts
would show this, since equal strings become neighbours; but suffixes at every
byte are many times the corpus. The work is split so that suffixes which can
match meet, and few are sorted:

1. Each window of ``min_bytes`` bytes has an anchor: the position of the
   smallest hash among its short byte strings. Equal windows have equal
   anchors at equal offsets, wherever they lie. Neighbouring windows mostly
   share theirs; such a run of windows is a segment, about one per 85 bytes.
2. Segments are counted by anchor and content. A segment with copies repeats
   whole, and costs one row however many copies there are. A segment alone
   under its anchor has no match.
3. For anchors with several different segments, the suffixes at their windows
   are sorted deep-shallow (:mod:`quiver.llm.suffix_sort`), many anchors at a
   time; strings that repeat come out as ties.
4. Anchors with very many different segments (a passage that many texts quote,
   each in its own surroundings) would fill one task. There, neighbouring
   windows at the same distance from the anchor form parts. All windows of a
   part have most of their bytes in common, its core. Parts are counted by
   core, which spreads over all tasks, and only where parts with the same core
   differ are windows told apart, by the few bytes beside the core.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quiver.llm.stored import stored
from quiver.llm.suffix_sort import sort_suffixes

MIN_BYTES = 200
#: Length of the byte strings that anchors are chosen from.
ANCHOR_BYTES = 32
#: Windows handled at a time within a text; bounds memory for very long ones.
WINDOWS_AT_ONCE = 1 << 20
#: Different segments under one anchor that one task sorts; beyond, parts of them are counted.
SEGMENTS_PER_ANCHOR = 1000
#: Windows in a part.
PART_WINDOWS = 16
#: Bytes of segments sorted at a time; sorting takes about 50 times as much memory.
SORT_BYTES = 1 << 18
#: The bits of an anchor's hash that tell its position instead.
_PLACE = np.uint64((1 << 24) - 1)
_MIX = np.random.default_rng(200).integers(1 << 62, 1 << 63, 8, np.uint64) | np.uint64(1)


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes at each position; ``length`` is a power of two."""
    h = (data.astype(np.uint64) + np.uint64(1)) * _MIX[0]
    for i in range(length.bit_length() - 1):
        h = h[: -(1 << i)] * _MIX[i + 1] + h[1 << i :]
        h ^= h >> np.uint64(29)
    return h * _MIX[0]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima inside blocks of that width."""
    n = values.size - width + 1
    blocks = -(-values.size // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: values.size] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).reshape(-1)
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def segments(data: bytes, min_bytes: int = MIN_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, first window and number of windows of each segment of a text."""
    last = len(data) - min_bytes
    for lo in range(0, last + 1, WINDOWS_AT_ONCE):
        n = min(WINDOWS_AT_ONCE, last + 1 - lo)
        hashes = _hashes(np.frombuffer(data, np.uint8, n + min_bytes - 1, lo), ANCHOR_BYTES)
        # the position in the low bits makes the leftmost of equal hashes the least
        placed = (hashes & ~_PLACE) | np.arange(hashes.size, dtype=np.uint64)
        anchors = (_sliding_least(placed, min_bytes - ANCHOR_BYTES + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        yield hashes[anchors[first]].view(np.int64), first + lo, np.diff(first, append=n)


def _segment_table(docs: DataFrame, min_bytes: int) -> DataFrame:
    """``(anchor, content, id, start, windows)`` of every segment; ``content`` is a hash of its bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                raw = text.as_buffer()
                if raw is None or raw.size < min_bytes:
                    continue
                data = raw.to_pybytes()
                view, digest = memoryview(data), xxhash.xxh3_64_intdigest
                for anchors, starts, windows in segments(data, min_bytes):
                    ends = (starts + windows + (min_bytes - 1)).tolist()
                    content = np.fromiter(
                        (digest(view[s:e]) for s, e in zip(starts.tolist(), ends, strict=True)), np.uint64, starts.size
                    )
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchors),
                            pa.array(content.view(np.int64)),
                            pa.repeat(doc, starts.size),
                            pa.array(starts),
                            pa.array(windows),
                        ],
                        ["anchor", "content", "id", "start", "windows"],
                    )

    return docs.mapInArrow(cut, "anchor long, content long, id long, start long, windows long")


def _from_texts(
    docs: DataFrame, chosen: DataFrame, cut: Callable[[pa.RecordBatch, memoryview], pa.RecordBatch], schema: str
) -> DataFrame:
    """What ``cut`` makes of the rows of ``chosen(anchor, copies, id, start, windows)`` of each text, and the text."""

    def of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                yield cut(pa.RecordBatch.from_struct_array(wanted.values), memoryview(text.as_buffer()))

    per_text = chosen.groupBy("id").agg(F.collect_list(F.struct("anchor", "copies", "id", "start", "windows")).alias("wanted"))
    # all columns stay, so that this shuffle of the texts also serves their last join
    return docs.join(per_text, "id").mapInArrow(of_each, schema)


def _segment_texts(docs: DataFrame, chosen: DataFrame, min_bytes: int) -> DataFrame:
    """``chosen(anchor, copies, id, start, windows)`` with the bytes of each segment."""

    def cut(rows: pa.RecordBatch, view: memoryview) -> pa.RecordBatch:
        pieces = [view[s : s + n + min_bytes - 1] for s, n in zip(rows["start"].to_pylist(), rows["windows"].to_pylist(), strict=True)]
        return rows.append_column("piece", pa.array(pieces, pa.binary()))

    return _from_texts(docs, chosen, cut, "anchor long, copies long, id long, start long, windows long, piece binary")


def _sorted_repeats(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Windows that repeat among the segments of an anchor, found by sorting their suffixes."""

    def sort(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        text = b"".join(table["piece"].to_pylist())
        windows = table["windows"].to_numpy()
        ends = np.cumsum(windows + min_bytes - 1)
        segment = np.repeat(np.arange(windows.size), windows)
        within = np.arange(segment.size) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = (ends - windows - min_bytes + 1)[segment] + within
        order, repeated = sort_suffixes(text, starts, min_bytes)
        found = np.searchsorted(starts, np.sort(order[repeated]))
        found = found[table["copies"].to_numpy()[segment[found]] == 1]  # the others repeat whole
        # neighbouring windows of one segment become one range
        first = np.flatnonzero(np.diff(found, prepend=-2) != 1)
        first = np.union1d(first, np.flatnonzero(np.diff(segment[found], prepend=-1) != 0))
        head = found[first]
        return pa.RecordBatch.from_arrays(
            [
                table["id"].combine_chunks().take(pa.array(segment[head])),
                pa.array(table["start"].to_numpy()[segment[head]] + within[head]),
                pa.array(np.diff(first, append=found.size)),
            ],
            ["id", "start", "windows"],
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            cuts = np.flatnonzero(np.diff(anchors)) + 1
            lo = 0
            if waiting and batch.num_rows and waiting[-1]["anchor"][-1].as_py() != anchors[0]:
                cuts = np.concatenate(([0], cuts))
            for cut in cuts.tolist():
                waiting.append(batch.slice(lo, cut - lo))
                size += waiting[-1]["piece"].nbytes
                lo = cut
                if size >= SORT_BYTES:
                    yield sort(waiting)
                    waiting, size = [], 0
            if batch.num_rows > lo:
                waiting.append(batch.slice(lo))
                size += waiting[-1]["piece"].nbytes
        if waiting:
            yield sort(waiting)

    return (
        pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(find, "id long, start long, windows long")
    )


def _parts(data: memoryview, start: int, windows: int, min_bytes: int) -> Iterator[tuple[bytes, bytes, bytes, int, int]]:
    """Core, bytes before it, bytes after it, first window and number of windows of each part of a segment.

    Parts end at fixed distances from the anchor, so that equal windows lie in parts with equal cores.
    """
    first = _hashes(np.frombuffer(data, np.uint8, min_bytes, start), ANCHOR_BYTES)
    anchor = start + int(np.argmin(first & ~_PLACE))
    end = start + windows
    while start < end:
        last = anchor - (anchor - start) // PART_WINDOWS * PART_WINDOWS
        core, stop = data[last : last - PART_WINDOWS + 1 + min_bytes], min(last + 1, end)
        after = data[last - PART_WINDOWS + 1 + min_bytes : stop - 1 + min_bytes]
        yield xxhash.xxh3_128_digest(core), bytes(data[start:last]), bytes(after), start, stop - start
        start = stop


def _counted_repeats(docs: DataFrame, chosen: DataFrame, min_bytes: int) -> DataFrame:
    """Windows that repeat among the segments of an anchor, found by counting parts of them."""
    names = ["core", "before", "after", "id", "start", "windows"]

    def cut(rows: pa.RecordBatch, view: memoryview) -> pa.RecordBatch:
        found = [
            (core, before, after, doc, start, windows)
            for doc, first, n in zip(*(rows[c].to_pylist() for c in ("id", "start", "windows")), strict=True)
            for core, before, after, start, windows in _parts(view, first, n, min_bytes)
        ]
        kinds = [pa.binary()] * 3 + [pa.int64()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    parts = _from_texts(docs, chosen, cut, "core binary, before binary, after binary, id long, start long, windows long")
    # parts that are all alike repeat whole; of others, each window is looked at
    parts = _shared(parts, "core", F.xxhash64("before", "after", "windows"))
    at = F.explode(F.when(F.col("mixed"), F.sequence(F.lit(0), F.col("windows").cast("int") - 1)).otherwise(F.array(F.lit(0))))
    windows = parts.withColumn("at", at).select(
        "id",
        (F.col("start") + F.col("at")).alias("start"),
        F.when(F.col("mixed"), 1).otherwise(F.col("windows")).cast("long").alias("windows"),
        "mixed",
        "core",
        F.expr("substring(before, at + 1)").alias("before"),
        F.expr("substring(after, 1, length(after) - windows + 1 + at)").alias("after"),
    )
    alike = F.count("*").over(Window.partitionBy("core", "before", "after"))
    return windows.withColumn("alike", alike).where("not mixed or alike > 1").select("id", "start", "windows")


def _shared(rows: DataFrame, key: str, content: Column) -> DataFrame:
    """The rows whose ``key`` others have too, and whether their ``content`` is ``mixed``; each row moves once."""
    same = Window.partitionBy(key)
    counted = rows.withColumn("_content", content).withColumns(
        {"_n": F.count("*").over(same), "mixed": F.min("_content").over(same) != F.max("_content").over(same)}
    )
    return counted.where("_n > 1").drop("_n", "_content")


def repeated_windows(docs: DataFrame, named: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Ranges ``(id, start, windows)`` of byte positions at which a repeated string of ``min_bytes`` starts.

    ``docs`` has ``id`` (long) and ``text`` (binary) and may have more columns; ``named`` are its rows with an id.
    """
    # most anchors occur once; what follows works on the rest
    shared = stored(_shared(_segment_table(docs, min_bytes), "anchor", F.col("content")), "shared-segments")
    alike, mixed = shared.where("not mixed"), shared.where("mixed")
    content = mixed.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max(F.struct("id", "start", "windows")).alias("at")
    )
    copied = mixed.join(content.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
    whole = alike.select("id", "start", "windows").union(copied.select("id", "start", "windows"))
    variants = content.groupBy("anchor").agg(F.count("*").alias("variants"))
    chosen = content.join(variants, "anchor").select("anchor", "variants", "copies", "at.*")
    few = F.col("variants") <= SEGMENTS_PER_ANCHOR
    return whole.union(
        _sorted_repeats(_segment_texts(named, chosen.where(few), min_bytes), min_bytes)
    ).union(_counted_repeats(named, chosen.where(~few), min_bytes))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Per row of ``docs``: its ``id``, ``n_bytes``, the ``removed`` runs, the ``kept`` bytes, and ``row``, the input row without its text.

    ``removed`` lists the maximal runs as ``(start, length)`` in byte
    positions; ``kept`` is the rest of the text in UTF-8, joined. A run may
    begin or end inside a character, of which ``whole_characters`` drops the rest. Every copy of a repeated string goes, the first included. A
    null text counts as empty; texts below ``min_bytes`` bytes stay as they
    are. Repeated rows are copies of each other. Rows without an id stay as
    they are, but count as places where a string occurs. An id must not stand
    for different texts. An empty table gives an empty result.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
                data = text.as_py()
                runs: list[list[int]] = []
                spans = sorted((r["start"], r["start"] + r["windows"] + min_bytes - 1) for r in ranges.as_py() or ())
                for start, end in spans:
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                edges = [0, *(x for run in runs for x in run), len(data)]
                sizes.append(len(data))
                removed.append([{"start": s, "length": e - s} for s, e in runs])
                rest = [data[s:e] for s, e in zip(edges[::2], edges[1::2], strict=True)]
                if whole_characters and runs:
                    rest = [part.decode("utf-8", "ignore").encode() for part in rest]
                kept.append(b"".join(rest))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    batch["row"],
                    pa.array(sizes, pa.int64()),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                ["id", "row", "n_bytes", "removed", "kept"],
            )

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"),
    )
    # the same filter everywhere lets all joins read one shuffle of the texts
    named = texts.where("id is not null")
    unnamed = texts.where("id is null").withColumn("ranges", F.lit(None).cast("array<struct<start:long,windows:long>>"))
    ranges = repeated_windows(texts, named, min_bytes).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("ranges"))
    counts = StructType.fromDDL("n_bytes long, removed array<struct<start:long,length:long>>, kept binary")
    output = StructType([texts.schema["id"], texts.schema["row"], *counts])
    return named.join(ranges, "id", "left").unionByName(unnamed).mapInArrow(cut, output)
