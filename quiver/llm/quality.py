"""Document quality rules: counts inside a text, and lines that a host repeats across documents.

A line such as a menu, a licence note or a cookie notice says nothing about
the page that carries it. Lines are normalised (ASCII white space collapsed,
lower case, digits as 0) and hashed together with their host, and the distinct documents holding each are
counted. Lines above the limit are boilerplate; a document that loses too
many of its words with them is rejected.

Copies of a document repeat all of its lines without any being boilerplate.
So documents are told apart by a hash of all their lines, and however many
copies there are of one, they count once. Documents that differ in any line
count each, also where they are versions of one text.

Everything is built from DataFrame functions. The texts are read once to judge
them, and once more to cut lines out; what is stored, shuffled and joined in
between is a few numbers per line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.llm.stored import stored

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A line in more distinct documents of one host than this is boilerplate.
MAX_LINE_DOCUMENTS = 10
#: A document that keeps less than this share of its words is depleted.
MIN_WORDS_LEFT = 0.5

SYMBOLS = "#*$%&|<>"
#: ASCII white space but the line feed, mapped to a blank before splitting.
_OTHER_SPACE = "\t\x0b\x0c\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _repeated_words(words: Column) -> Column:
    """Words lying in a window of WINDOW_WORDS words that occurs at least twice in the text."""
    n = F.size(words)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = F.when(
        n >= WINDOW_WORDS,
        _let(
            hashes,
            lambda h: F.transform(
                F.sequence(F.lit(1), F.size(h) - (WINDOW_WORDS - 1)),
                lambda i: F.xxhash64(F.slice(h, i, WINDOW_WORDS)),
            ),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def twice(ordered: Column) -> Column:
        """Positions of the windows whose hash equals a neighbour's in hash order, ascending."""
        same = lambda e, j: F.get(ordered, j)["hash"] == e["hash"]
        found = F.filter(
            ordered,
            lambda e, i: F.coalesce(same(e, i - 1), F.lit(False)) | F.coalesce(same(e, i + 1), F.lit(False)),
        )
        return F.array_sort(F.transform(found, lambda e: e["at"]))

    def covered(at: Column) -> Column:
        """Each window covers its words up to the next repeated window."""
        steps = F.transform(
            at, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, s: total + s)

    return _let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            _let(
                _let(
                    F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
                    twice,
                ),
                covered,
            )
        ),
    )


def _lines(text: Column, host: Column) -> Column:
    """Per line of a text that has words: its key with the host, its words, and its place from 0."""
    plain = F.translate(F.lower(text), "123456789", "000000000")
    hashed = F.transform(
        F.split(plain, "\n"),
        lambda line, i: _let(
            _words(line), lambda w: F.struct(F.xxhash64(host, w).alias("key"), F.size(w).alias("words"), i.alias("at"))
        ),
    )
    return F.filter(hashed, lambda line: line["words"] > 0)


def _digest(text: Column, host: Column) -> Column:
    """Names a text of a host; rows that agree in it get the same verdict."""
    return F.xxhash64(host.cast("string"), F.coalesce(text, F.lit("")))


def _without_lines(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places``, an array of positions from 0."""
    return _let(
        F.split(text, "\n"),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places), lambda i: F.get(lines, i)), "\n"
        ),
    )


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts inside each text, and its lines as hashes.

    Words are runs without ASCII white space; a null text has none. Returns
    the id with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``lines`` and ``digest``, a hash of host and text, one
    row per input row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(
        F.col(id_col).alias("id"),
        F.col(host_col).cast("string").alias("host"),
        F.translate(text, _OTHER_SPACE, " " * len(_OTHER_SPACE)).alias("spaced"),
        text.alias("text"),
    )
    raw_lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, " " + _OTHER_SPACE, "") != "")
    words = _words(F.translate("spaced", "\n", " "))
    return source.select(
        F.col("id").alias(id_col),
        _let(
            words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("repeated"))
        ).alias("counted"),
        F.length(F.translate("spaced", " \n", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(raw_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _lines(F.col("spaced"), F.col("host")).alias("lines"),
        _digest(F.col("text"), F.col("host")).alias("digest"),
    ).select(
        id_col,
        F.col("counted.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("counted.repeated").alias("n_repeat_words"),
        "lines",
        "digest",
    )


def boilerplate_lines(lines: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """Keys of the lines in more than ``max_documents`` documents with different content.

    ``lines`` has ``key`` and ``content``, a hash of the whole document. Both
    steps combine before the shuffle, so copies cost one row per task and line,
    and a line in a third of all documents is counted in many tasks.
    """
    return (
        lines.select("key", "content")
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > max_documents)
        .select("key")
    )


def _judged(docs: DataFrame, id_col: str, text_col: str, host_col: str, max_line_documents: int) -> DataFrame:
    """The columns of :func:`judge_documents`, ``digest``, and ``places`` of the boilerplate lines, null without any."""
    measured = stored(
        measure_texts(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id()), "text-measures"
    )
    content = F.xxhash64(F.col("lines")["key"]).alias("content")
    lines = measured.select("row", content, F.explode("lines").alias("line")).select("row", "content", "line.*")
    removed = (
        lines.join(boilerplate_lines(lines, max_line_documents), "key", "left_semi")
        .groupBy("row")
        .agg(F.sum("words").alias("boilerplate_words"), F.collect_list("at").alias("places"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    left = F.col("n_words") - F.col("boilerplate_words")
    return (
        measured.drop("lines")
        .join(removed, "row", "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0).cast("long")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= MIN_WORDS_LEFT * F.col("n_words")))
    )


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_line_documents: int = MAX_LINE_DOCUMENTS,
) -> DataFrame:
    """Judge every row of ``docs`` by its own counts and by the lines its host repeats.

    Returns the id, the counts of :func:`measure_texts`, ``base_failed`` (too
    few words, or too many in repeated windows), ``boilerplate_words`` and
    ``kept``. A null text counts as empty and fails. A null host is a host of
    its own. Repeated rows are judged each for itself; other columns are
    ignored; an empty table gives an empty result.
    """
    return _judged(docs, id_col, text_col, host_col, max_line_documents).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "boilerplate_words",
    )


def clean_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_line_documents: int = MAX_LINE_DOCUMENTS,
) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, their texts without the boilerplate lines.

    Verdicts come back to the texts by a hash of host and text, so only those
    that reject or change a text are sent, once for all copies of it. Rows
    without an id are judged like others.
    """
    changes = (
        _judged(docs, id_col, text_col, host_col, max_line_documents)
        .where(~F.col("kept") | F.col("places").isNotNull())
        .groupBy("digest")
        .agg(F.first("kept").alias("kept"), F.first("places").alias("places"))
    )
    text = F.col("doc")[text_col]
    cleaned = F.when(F.col("places").isNull(), text).otherwise(_without_lines(text, F.col("places")))
    return (
        docs.select(F.struct(*docs.columns).alias("doc"), _digest(F.col(text_col), F.col(host_col)).alias("digest"))
        .join(changes, "digest", "left")
        .where(F.coalesce("kept", F.lit(True)))
        .select(*((cleaned if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns))
    )
