"""Drawing documents that resemble a target text collection, by hashed features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecraft.llm.words import words_of
from pricecraft.llm.workspace import Workspace, other_columns, restored

HEAD_TERMS = 20_000  # frequent words and pairs that every task knows
COUNTED_TERMS = 400_000  # terms that a task counts at once


class WordStates(dict):
    """The CRC of each frequent word; others are worked out and not remembered."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


@dataclass
class Head:
    """Frequent words with their CRC, and frequent pairs of words with their bucket.

    The CRC of a pair goes on from that of its first word, so the words of a pair are
    never joined. Which terms are in the head changes the speed only, not the buckets.
    """

    states: WordStates
    pairs: dict[tuple[bytes, bytes], int]
    buckets: int

    def features(self, words: list[bytes], longest: int) -> np.ndarray:
        """The bucket of every word and, if ``longest`` is 2, of every pair of
        neighbours."""
        states = list(map(self.states.__getitem__, words))
        singles = np.array(states, dtype=np.int64) % self.buckets
        if longest < 2:
            return singles.astype(np.uint16)
        known = self.pairs.get
        pairs = [
            bucket if (bucket := known(pair)) is not None else crc32(b" " + pair[1], state) % self.buckets
            for pair, state in zip(pairwise(words), states, strict=False)
        ]
        return np.concatenate([singles, np.array(pairs, dtype=np.int64)]).astype(np.uint16)


def text_bytes(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def frequent_terms(docs: DataFrame, text: str, longest: int, buckets: int) -> Head:
    """The head of the vocabulary, from counts over all documents.

    A task that meets too many terms forgets the rare ones, so its memory is bounded."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for data in batch["text"]:
                words = words_of(data)
                seen.update(words)
                if longest > 1:
                    seen.update(map(b" ".join, pairwise(words)))
                if len(seen) > COUNTED_TERMS:
                    seen = Counter(dict(seen.most_common(COUNTED_TERMS // 2)))
        top = seen.most_common(HEAD_TERMS)
        yield pd.DataFrame({"term": [t for t, _ in top], "n": [n for _, n in top]})

    counts = docs.select(text_bytes(text).alias("text")).mapInPandas(count, "term binary, n long")
    top = counts.groupBy("term").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "term").limit(HEAD_TERMS).collect()
    terms = [bytes(r["term"]).split(b" ") for r in top]
    states = WordStates({t[0]: crc32(t[0]) for t in terms if len(t) == 1})
    return Head(states, {(a, b): crc32(b" " + b, crc32(a)) % buckets for a, b in (t for t in terms if len(t) == 2)}, buckets)


def with_features(docs: DataFrame, text: str, head: Broadcast[Head], longest: int) -> DataFrame:
    """Add ``found``: the number of words and the packed buckets of all features."""

    @F.pandas_udf("struct<n_words: long, buckets: binary>")
    def features(texts: pd.Series) -> pd.DataFrame:
        known, rows = head.value, []
        for words in map(words_of, texts):
            rows.append((len(words), known.features(words, longest).tobytes()))
        return pd.DataFrame(rows, columns=["n_words", "buckets"])

    return docs.withColumn("found", features(text_bytes(text)))


def bucket_totals(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds. Only these sums reach the driver."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                total += np.bincount(np.frombuffer(packed, dtype=np.uint16), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    sums = featured.select("found.buckets").mapInPandas(add, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, dtype=np.int64)
    for r in sums.collect():
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much a feature of each bucket speaks for the target, in thousandths of
    the logarithm. Every bucket counts one more than it holds."""
    size = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array(
        [floor(1000 * log((int(t) + 1) * all_corpus / ((int(s) + 1) * all_target))) for s, t in zip(corpus, target, strict=True)],
        dtype=np.int64,
    )


def noise(id_column: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id and ``seed``. Adding it to
    log weights and taking the highest sums draws by weight without replacement."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(even))).cast("long")


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    id_column: str,
    text: str,
    target_text: str,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` percent of the documents, by how much they resemble ``target``.

    Features are all words and, with ``longest`` 2, all pairs of neighbours, repeats
    included. Each falls into one of ``buckets`` (65,536 at most) by its CRC. Counts over
    all documents and all of ``target`` give each bucket its gain; a document's ``weight``
    is the sum of its features' gains, ``score`` adds noise. Of the documents with at
    least ``least_words`` words, those of highest score are drawn, ties by smaller id.

    Every document stays, with its columns except the text, and ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1 in the order drawn, null where not drawn); columns of
    these names are replaced. Null texts have no words and weight 0. Documents without an
    id share their noise. Repeated rows are drawn separately. Use ``drawn`` for the texts.
    """
    if longest not in (1, 2) or not 0 < buckets <= 1 << 16:
        raise ValueError("features are words or pairs, in 65,536 buckets at most")
    spark: SparkSession = docs.sparkSession
    work = Workspace(spark, "importance")
    head = spark.sparkContext.broadcast(frequent_terms(docs, text, longest, buckets))
    rows = docs.select(other_columns(docs, id_column, text).alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    featured = work.store(with_features(rows, "text", head, longest).drop("text"))
    wanted = with_features(target.select(F.col(target_text).alias("text")), "text", head, longest)
    gains = bucket_gains(bucket_totals(featured, buckets), bucket_totals(wanted, buckets))

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(p, dtype=np.uint16)].sum()) for p in packed], dtype="int64")

    scored = featured.select(
        "row",
        "id",
        (F.col("found.n_words") >= least_words).alias("eligible"),
        (F.octet_length("found.buckets") / 2).cast("long").alias("n_features"),
        weight("found.buckets").alias("weight"),
    )
    scored = scored.withColumn("score", F.col("weight") + noise(F.col("id"), seed))
    placed = in_order(scored, [F.desc("eligible"), F.desc("score"), F.asc("id")], "place", work)
    draws = placed.where("eligible").count() * percent // 100
    work.drop(featured)
    added = ("n_features", "weight", "score", "rank")
    columns = [c for c in docs.columns if c not in added and c != text]
    rank = F.when(F.col("eligible") & (F.col("place") <= draws), F.col("place"))
    return placed.select(*restored(placed, columns, "row", **{id_column: "id"}), "n_features", "weight", "score", rank.alias("rank"))


def in_order(rows: DataFrame, order: list[Column], number: str, work: Workspace) -> DataFrame:
    """Number all rows from 1 in the given order. Rows are dealt out by ranges of the
    order, each range is numbered by itself, and the sizes of those before are added."""
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())  # spreads rows that are equal otherwise
    ranges = work.store(tied.repartitionByRange(*order, F.asc("_tie")).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over the ranges only
    starts = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_range").orderBy(*order, F.asc("_tie"))
    numbered = ranges.withColumn("_inside", F.row_number().over(inside)).join(starts, "_range")
    return numbered.withColumn(number, F.col("_start") + F.col("_inside")).drop("_range", "_tie", "_start", "_inside")


def drawn(docs: DataFrame, ranked: DataFrame, id_column: str) -> DataFrame:
    """The drawn documents themselves, with their rank. Ids must tell documents apart."""
    return docs.join(ranked.where("rank is not null").select(id_column, "rank"), id_column)
