"""Prepares a corpus for training: selects, cleans, deduplicates and packs it.

Each stage takes the documents that the one before has left and returns those
that it keeps, with the same columns; the last one adds each document's batch.
Documents without a text pass through, except that near copies include each other:
of all documents without words, one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm import bpe, lines, packing, passages, quality, queries, simhash
from pricecraft.llm.workspace import Workspace


def select_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are toxic or poor by their predicted grade go. Without any
    document rated good, nobody can tell, and all stay."""
    model = quality.train(docs, queries.grades(queries.table(spark, folder, "labels")), "doc_id", "text", "grade")
    return quality.select_graded(docs, "text", model, queries.GOOD).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that an earlier document has go; every document stays."""
    return lines.remove_repeated_lines(docs, "doc_id", "text")


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return simhash.keep_one_of_each_group(docs, "doc_id", "text", max_distance=3, shingle_words=3)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document has go; every document stays."""
    return passages.remove_repeated_passages(docs, "doc_id", "text").select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document gets a training batch of texts with about as many tokens. Adds
    ``n_tokens``, ``bucket``, ``padded_length``, ``batch`` and ``place``; columns of
    these names are replaced."""
    docs = docs.drop("n_tokens")
    encoded = bpe.with_token_ids(docs.select(F.struct(*docs.columns).alias("doc"), "text"), "text", queries.vocabulary())
    sized = encoded.select("doc.*", F.size("ids").alias("n_tokens"))
    # stored, so that the texts are encoded once only
    return packing.pack(Workspace(spark, "lengths").store(sized), "doc_id", "n_tokens")


STAGES = [
    ("quality classifier", select_good),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_copies),
    ("substring dedup", remove_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each stored before the next."""
    docs = queries.table(spark, folder, "documents")
    work = Workspace(spark, "corpus")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, folder))
    return docs
