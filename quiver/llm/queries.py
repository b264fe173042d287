"""The operators of this package applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables, and returns
one row per document, piece or match, with digests where texts would be long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm import (
    alignment,
    backoff,
    mixing,
    packing,
    quality,
    simhash,
    substrings,
    url_rules,
    vector_tree,
    word_bpe,
)
from quiver.sources.tables import read_table


#: Hosts and paths that the page filter blocks or lets through.
PAGE_RULES = (
    url_rules.Rule("block", "net"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the host and path rules block or allow, and by which rule."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), PAGE_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), word_bpe.read_vocabulary())


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur twice."""
    found = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like all others, by a stupid-backoff model of them."""
    return backoff.score_documents(read_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by fingerprints of three-word shingles that differ in at most two bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text decoded from them."""
    vocabulary = word_bpe.read_vocabulary()
    encoded = word_bpe.encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return word_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest found of every twentieth vector, among all others."""
    found = vector_tree.nearest_neighbours(read_table(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie over each document, and how usual their links are."""
    aligned = alignment.align_texts(read_table(spark, data_dir, "documents"), alignment.read_vocabularies())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
