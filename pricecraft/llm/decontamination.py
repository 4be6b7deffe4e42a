"""Finding benchmark passages in documents by a multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.words import words_of
from pricecraft.llm.workspace import Workspace, other_columns, restored

BLOCK = 2  # words that the shift tables look at
FOUND = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"


class PatternTables:
    """What is needed to find word sequences of one length.

    ``shifts`` tells for a block of words how far the search may move on without
    passing over the end of a pattern; blocks that no pattern has allow the longest
    move. Where a pattern may end, its last half selects the bucket, and its first
    half the pattern in it.
    """

    def __init__(self, length: int):
        self.length = length
        self.block = min(BLOCK, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = {}

    def add(self, pattern: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shifts[block] = min(self.length - end, self.shifts.get(block, self.longest_shift))
        half = self.length // 2
        self.buckets.setdefault(pattern[half:], {}).setdefault(pattern[:half], []).append(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, list]]:
        """First word, end and items of each place where a pattern stands."""
        length, block, half = self.length, self.block, self.length // 2
        shifts, longest, buckets = self.shifts, self.longest_shift, self.buckets
        end, last = length, len(words)
        while end <= last:
            shift = shifts.get(tuple(words[end - block : end]), longest)
            if shift:
                end += shift
                continue
            start = end - length
            bucket = buckets.get(tuple(words[start + half : end]))
            items = bucket.get(tuple(words[start : start + half])) if bucket else None
            if items:
                yield start, end, items
            end += 1


def pattern_tables(patterns: Iterable[tuple[bytes, str | None]]) -> list[PatternTables]:
    """Tables for each length among ``patterns``, which are space-joined words with
    the item that has them. Short patterns so never slow down the search for long ones."""
    by_length: dict[int, PatternTables] = {}
    for text, item in patterns:
        words = tuple(text.split(b" "))
        by_length.setdefault(len(words), PatternTables(len(words))).add(words, item)
    return list(by_length.values())


def search(text: bytes, tables: list[PatternTables]) -> dict:
    """The number of words of ``text``, the spans of words that lie in a pattern, and
    the items whose patterns occur."""
    words = words_of(text)
    places, matched = [], {}
    for table in tables:
        for start, end, items in table.occurrences(words):
            places.append((start, end))
            matched[id(items)] = items
    spans: list[dict[str, int]] = []
    for start, end in sorted(places):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    found = set().union(*matched.values()) - {None}
    return {"n_words": len(words), "spans": spans, "items": list(found)}


def item_windows(items: DataFrame, item_id: str, item_text: str, window_words: int) -> DataFrame:
    """Each ``item`` with each of its ``window``s: runs of ``window_words`` words, or
    all words where there are fewer."""

    @F.pandas_udf("array<binary>")
    def windows(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = words_of(text)
            starts = range(max(1, len(words) - window_words + 1)) if words else ()
            out.append(list({b" ".join(words[i : i + window_words]) for i in starts}))
        return pd.Series(out)

    whole = F.coalesce(F.col(item_text), F.lit("")).cast("binary")
    return items.select(F.col(item_id).cast("string").alias("item"), F.explode(windows(whole)).alias("window")).distinct()


def searched(text: Column, tables: Broadcast[list[PatternTables]]) -> Column:
    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([search(t, tables.value) for t in texts], columns=["n_words", "spans", "items"])

    return found(text)


def mark_benchmark_text(
    docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str, window_words: int = 10, at_once: int = 500_000
) -> DataFrame:
    """Find the passages of ``items`` in ``docs``.

    A passage is any run of ``window_words`` words of an item, or the whole item where
    it has fewer. Case of A-Z, punctuation and white space don't matter. The search
    looks at the last words of a possible passage only and mostly moves on by nearly its
    length. Every text is searched whole, for ``at_once`` passages at a time; where the
    items hold more, the documents are searched again for the others, so memory stays
    bounded whatever the number of items.

    Every document stays, with its columns and ``n_words``, ``spans`` (array of ``start``
    and ``end``: the numbers of the words that lie in a passage), ``n_hit`` (how many words
    those are) and ``items`` (ids of the items found, sorted as strings); columns of these
    names are replaced. Null and empty texts have no words. Items without words are never
    found. Those without an id mark words, but are not listed. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "benchmark")
    windows = work.store(item_windows(items, item_id, item_text, window_words))
    parts = max(1, -(-windows.count() // at_once))
    state = docs.select(
        other_columns(docs, text).alias("_row"), F.col(text).alias("_text"), F.lit(None).cast(FOUND).alias("_found")
    )
    for part in range(parts):
        # at most about ``at_once`` short rows
        chosen = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(parts)) == part).collect()
        tables = spark.sparkContext.broadcast(pattern_tables((bytes(r["window"]), r["item"]) for r in chosen))
        again = searched(F.coalesce("_text", F.lit("")).cast("binary"), tables)
        state = state.select("_row", "_text", "_found", again.alias("_more")).select(
            "_row",
            "_text",
            F.struct(
                F.col("_more.n_words").alias("n_words"),
                F.concat(F.coalesce("_found.spans", F.array()), "_more.spans").alias("spans"),
                F.array_union(F.coalesce("_found.items", F.array()), "_more.items").alias("items"),
            ).alias("_found"),
        )
        if part + 1 < parts:
            state = work.store(state)
    added = ("n_words", "spans", "n_hit", "items")
    columns = [c for c in docs.columns if c not in added]
    return state.select(
        *restored(state, columns, "_row", **{text: "_text"}),
        F.col("_found.n_words").alias("n_words"),
        F.array_sort("_found.spans").alias("spans"),
        covered(F.array_sort("_found.spans")).alias("n_hit"),
        F.array_sort("_found.items").alias("items"),
    )


def covered(spans: Column) -> Column:
    """How many words sorted spans cover; those of several searches may overlap."""
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        end = F.greatest(seen["end"], span["end"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], span["start"])).alias("n"))

    return F.aggregate(spans, none, add, lambda seen: seen["n"])
