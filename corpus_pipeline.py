"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the table that the
next one works on; ``run`` writes each result as Parquet in the shared folder
and reads it back. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.packing import pack_documents
from quiver.llm.quality import clean_documents
from quiver.llm.simhash import near_duplicates
from quiver.llm.stored import stored
from quiver.llm.substrings import remove_repeats
from quiver.llm.word_bpe import read_vocabulary
from quiver.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats; ``n_chars`` follows the new text."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; of repeated rows, one."""
    others = near_duplicates(docs, shingle_words=3, max_bits=2).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_repeated_substrings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that occur twice; those with nothing else go.

    Characters that a cut splits are dropped, and ``n_chars`` follows the new text.
    """
    found = remove_repeats(docs, whole_characters=True).where((F.size("removed") == 0) | (F.length("kept") > 0))
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(new[c].alias(c) if c in new else F.col(f"row.{c}").alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of a document in training sequences of 2048 tokens."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated substrings", drop_repeated_substrings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
