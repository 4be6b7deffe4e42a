"""The corpus jobs: each reads whole tables of a folder and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm import (
    bpe,
    decontamination,
    importance,
    lines,
    neighbours,
    packing,
    passages,
    quality,
    sharding,
    simhash,
)
from pricecraft.llm.workspace import Workspace

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
GOOD = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(tokenizers: str | None = None) -> dict[bytes, int]:
    """The ranks of the vocabulary that texts are encoded by. ``tokenizers`` is the
    folder of vocabulary files, by default TOKENIZER_DIR."""
    return bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))


def grades(labels: DataFrame) -> DataFrame:
    """Ratings as grades: 0 for toxic documents, 1 for poor ones, 2 for good ones."""
    return labels.select("doc_id", F.expr("case when toxic = 1 then 0 when quality = 0 then 1 when quality = 1 then 2 end").alias("grade"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size; equal texts stay together."""
    docs = table(spark, folder, "documents")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(data) + F.lit(1)).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.xxhash64(data).alias("same_text"),
    )
    placed = sharding.minimax_shards(rows, "doc_id", "size", "same_text", shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are most likely good, with their expected grade."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, grades(table(spark, folder, "labels")), "doc_id", "text", "grade")
    return quality.select_graded(docs, "text", model, GOOD).select("doc_id", "lang", "source", "expected_grade", "probability")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of each vector whose id is divisible by 50."""
    return neighbours.nearest(table(spark, folder, "embeddings"), "vec_id", "embedding", "vec_id % 50 = 0", k=5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its SimHash fingerprint and its group of near copies."""
    groups = simhash.near_groups(table(spark, folder, "documents"), "doc_id", "text", max_distance=3, shingle_words=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each without the lines that an earlier one has."""
    return lines.remove_repeated_lines(table(spark, folder, "documents"), "doc_id", "text")


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    ranks = vocabulary(tokenizers)
    encoded = bpe.with_token_ids(table(spark, folder, "documents").select("doc_id", "text"), "text", ranks)
    decoded = bpe.with_decoded_bytes(encoded.select("doc_id", "ids"), "ids", ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's training batch for a model that reads bytes: each is a token."""
    rows = table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_tokens"))
    # stored, so that the texts are read once only
    return packing.pack(Workspace(spark, "lengths").store(rows), "doc_id", "n_tokens")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one has, and what went."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs, "doc_id", "text")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark by its words, and the tenth drawn by it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ranked = importance.draw_like_target(docs, table(spark, folder, "benchmark"), "doc_id", "text", "text", longest=1)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def documents_with_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    marked = decontamination.mark_benchmark_text(docs, "text", table(spark, folder, "benchmark"), "item_id", "text")
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
