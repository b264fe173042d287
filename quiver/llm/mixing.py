"""Mix sources to target weights by a hash threshold for each source.

Every document has a fixed hash, uniform whatever its source. A source with a
budget of b words takes the documents with hashes below a threshold, so a
larger budget takes all that a smaller one does, and more. The threshold comes
from histograms: words are summed by source and by the leading bits of the
hash, the running sum of a source's buckets shows in which one its budget
ends, and only documents of that bucket are counted again, by the next bits.
Documents are never sorted; a filter on source and hash takes the mix.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.stored import stored
from quiver.operators.ranking import number_within

#: Bits of a document's hash, and bits by which one histogram refines the last.
HASH_BITS = 60
STEP_BITS = 12
#: Sources up to this number are ranked in one window.
SMALL_SOURCES = 100_000

_SPACE = "\t\n\x0b\x0c\r"


def count_words(text: Column) -> Column:
    """Runs without ASCII white space in a text; 0 for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), _SPACE, " " * len(_SPACE))
    return F.size(F.array_remove(F.split(plain, " "), "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``sizes(source, source_size)`` with the ``target`` of each source, in words.

    Sources in code-point order, null last, get ``weights`` in turn and share
    the total size by them. A target stops at ``max_repeats`` times its
    source's size; what exceeds that is shared among the other sources by
    weight, until no target is above its limit.
    """
    order = [F.col("source").isNull(), F.col("source")]
    ranked = number_within(sizes, [], order, "_rank", small_rows=SMALL_SOURCES)
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    weighed = stored(
        ranked.select("source", "source_size", turn.alias("weight"), (max_repeats * F.col("source_size")).alias("limit")),
        "source-weights",
    )
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, below = 0.0, None
    while True:
        # words per unit of weight, once the sources at their limits are served
        full = F.col("limit") <= share * F.col("weight")
        open_weight, open_sources, served = weighed.agg(
            F.sum(F.when(~full, F.col("weight"))), F.count(F.when(~full, 1)), F.sum(F.when(full, F.col("limit")))
        ).first()
        if not open_sources or open_sources == below:
            break
        below = open_sources
        share = (total - (served or 0)) / open_weight
    target = F.least(F.col("limit").cast("double"), F.lit(share) * F.col("weight"))
    return weighed.select("source", "source_size", target.alias("target"))


def _boundary(histogram: DataFrame) -> DataFrame:
    """The bucket of each source in which its budget ends, with what is left of the budget there."""
    up_to = Window.partitionBy("source").orderBy("bucket")
    running = histogram.withColumn("_after", F.sum("size").over(up_to))
    return running.where("_after > budget and _after - size <= budget").select(
        "source", "bucket", (F.col("budget") - F.col("_after") + F.col("size")).alias("budget"), "size", "documents"
    )


def _add_up(documents: DataFrame, bits: int) -> DataFrame:
    """Words and documents by source and by the first ``bits`` bits of the hash."""
    bucket = F.shiftright("hash", HASH_BITS - bits)
    return documents.groupBy("source", bucket.alias("bucket")).agg(
        F.sum("size").alias("size"), F.count("*").alias("documents")
    )


def _same_source(left: str, right: str) -> Column:
    return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document a mix of all sources takes; one row per row of ``docs``.

    Columns: the id, ``size`` (words), ``source_size``, ``target`` (see
    :func:`source_targets`) and ``taken``. A source whose target is k times
    its size and a rest gives each document k times, and those below its
    threshold once more. Where the rest ends inside a document, only that
    many of its first words are taken, so a source meets its target to the word.

    The choice depends on the id and text alone: the same rows give the same
    mix in any order. Rows that repeat id, text and source share a hash; if
    the rest ends among them, each gives an equal share, rounded. Null is a
    source of its own; null and blank texts have size 0 and give nothing; other
    columns are ignored; an empty table gives an empty result.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS)
    documents = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"), hashed.alias("hash")
        ),
        "sized-documents",
    )
    histogram = stored(_add_up(documents, STEP_BITS), "words-by-hash")
    sizes = histogram.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        source_targets(sizes, weights, max_repeats)
        .withColumn("times", whole)
        .withColumn("budget", F.round("target").cast("long") - F.col("times") * F.col("source_size")),
        "source-targets",
    )

    bits, inside = STEP_BITS, documents
    budgets = targets.select("source", "budget")
    while True:
        counted = histogram.alias("h").join(budgets.alias("b"), _same_source("h", "b")).select("h.*", "b.budget")
        ends = stored(_boundary(counted), "boundary-buckets")
        if bits == HASH_BITS or not ends.where("documents > 1").head(1):
            break
        at = F.shiftright("d.hash", HASH_BITS - bits) == F.col("e.bucket")
        inside = stored(inside.alias("d").join(ends.alias("e"), _same_source("d", "e") & at).select("d.*"), "boundary-documents")
        bits += STEP_BITS
        histogram, budgets = _add_up(inside, bits), ends.select("source", "budget")

    limits = stored(
        targets.alias("t").join(ends.alias("e"), _same_source("t", "e"), "left").select(
            "t.source", "t.source_size", "t.target", "t.times",
            F.col("e.bucket").alias("threshold"), F.col("e.budget").alias("left"), F.col("e.size").alias("shared_by"),
        ),
        "source-thresholds",
    )
    bucket = F.shiftright("d.hash", HASH_BITS - bits)
    once_more = F.when(bucket < F.col("l.threshold"), F.col("d.size")).when(
        bucket == F.col("l.threshold"), F.round(F.col("d.size").cast("double") * F.col("l.left") / F.col("l.shared_by")).cast("long")
    )
    taken = F.col("l.times") * F.col("d.size") + F.coalesce(once_more, F.lit(0))
    return documents.alias("d").join(limits.alias("l"), _same_source("d", "l")).select(
        F.col("d.id").alias(id_col), "d.size", "l.source_size", "l.target", taken.cast("long").alias("taken")
    )
