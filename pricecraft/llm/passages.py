"""Removing passages that repeat across documents."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.workspace import Workspace, other_columns, restored

# A unit ends with its line, or within a line after a sentence.
UNIT = re.compile(r"[^\n]+?(?:[.!?](?=\s)|[。！？｡]|(?=\n)|\Z)")
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


SOLID_WORDS = 5  # a shorter sentence recurs by chance, also beside another short one


def units(text: str) -> list[tuple[int, int, list[str]]]:
    """Start, end and normalised words of each unit that has words."""
    found = ((m.start(), m.end(), m[0].lower().split()) for m in UNIT.finditer(text))
    return [u for u in found if u[2]]


def word_count(words: list[str]) -> int:
    """The number of words, where each character of a script without spaces is one."""
    return len(words) if all(map(str.isascii, words)) else sum(max(1, len(UNSPACED.findall(w))) for w in words)


def groups(text: str, pieces: list[tuple[int, int, list[str]]], sizes: list[int], least_words: int, line_words: int) -> tuple[set, list]:
    """Units that are compared together, as pairs of the first and the last one.

    First, the whole lines and paragraphs of ``line_words`` that hold less than ``least_words``. Second, in order, all groups of several units: those among the
    first, and each short unit with the fewest before or after it that make it solid.
    Where less than ``SOLID_WORDS`` are asked for, that many make a unit solid.
    """
    solid = min(SOLID_WORDS, least_words)
    if not pieces:
        return set(), []
    before = [0, *accumulate(sizes)]
    breaks = [2, *(text.count("\n", a[1], b[0]) for a, b in pairwise(pieces)), 2]
    whole = set()
    for level in (1, 2):  # a line break, a blank line
        edges = [i for i, n in enumerate(breaks) if n >= level]
        whole |= {(a, b - 1) for a, b in pairwise(edges) if line_words <= before[b] - before[a] < least_words}
    several = {g for g in whole if g[0] < g[1]}
    for i, size in enumerate(sizes):
        if size < solid:
            if before[i] + solid <= before[-1]:
                several.add((i, bisect_left(before, before[i] + solid) - 1))
            if before[i + 1] >= solid:
                several.add((bisect_right(before, before[i + 1] - solid) - 1, i))
    return whole, sorted(several)


def digests(text: str, least_words: int, line_words: int) -> np.ndarray:
    """A digest of each unit, then of each group of several units."""
    pieces = units(text)
    lines = [" ".join(u[2]) for u in pieces]
    _, several = groups(text, pieces, [word_count(u[2]) for u in pieces], least_words, line_words)
    joined = ("\n".join(lines[a : b + 1]) for a, b in several)
    return np.array([xxhash.xxh64_intdigest(x) for x in chain(lines, joined)], dtype=np.uint64).view(np.int64)


def repeated_runs(text: str, repeated: np.ndarray, least_words: int, line_words: int) -> list[tuple[int, int]]:
    """Spans of the repeated passages, where ``repeated`` numbers the digests that
    occur earlier."""
    pieces = units(text)
    sizes = [word_count(u[2]) for u in pieces]
    whole, several = groups(text, pieces, sizes, least_words, line_words)
    again = sorted(int(i) for i in repeated if i < len(pieces))
    together = {several[i - len(pieces)] for i in repeated if i >= len(pieces)}
    counted = {i for i in again if sizes[i] >= min(SOLID_WORDS, least_words)}.union(*(range(a, b + 1) for a, b in together))
    alone = whole & (together | {(i, i) for i in again})
    gone = set().union(*(range(a, b + 1) for a, b in alone))
    for run in adjacent(again):
        if sum(sizes[i] for i in run if i in counted) >= least_words:
            gone.update(run)
    return [(pieces[run[0]][0], pieces[run[-1]][1]) for run in adjacent(sorted(gone.intersection(again)))]


def adjacent(numbers: list[int]) -> list[list[int]]:
    """Sorted numbers, cut wherever one is missing."""
    return [[n for _, n in run] for _, run in groupby(enumerate(numbers), lambda x: x[1] - x[0])]


def remove_repeated_passages(docs: DataFrame, id_column: str, text: str, least_words: int = 8, line_words: int = 3) -> DataFrame:
    """Cut out passages that an earlier document, or the same one, already has.

    Every whole line or paragraph goes that an earlier one repeats, from ``line_words``
    on. So do repeated sentences within lines, if those that stand together hold
    ``least_words``. Shorter ones recur by chance; sentences of a few words count where
    they repeat together with those beside them. With both at 1, every repeated sentence
    goes. The earliest occurrence, by id and position, stays.

    Units are compared by the digest of their words in lower case. In scripts without
    spaces each character counts as a word. A shared passage that starts or ends within
    a sentence keeps that sentence.

    Every document stays, with its columns and what is left of its text. ``removed``
    (array of ``start`` and ``end``) gives the spans that went, in characters of the
    original text; a column of this name is replaced. Null texts stay null with no
    spans. Rows that are equal in id and text count as one document and stay repeated.
    """
    work = Workspace(docs.sparkSession, "passages")

    @F.pandas_udf("array<long>")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([digests(t, least_words, line_words) for t in batch])

    whole = F.coalesce(F.col(text), F.lit(""))
    hashed = work.store(docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), hashes(whole).alias("digests")))
    occurrences = hashed.select("id", "text_hash", F.posexplode("digests").alias("unit", "digest"))
    place = F.struct("id", "text_hash", "unit")
    first = occurrences.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = work.store(first.where("first <> last").drop("last"))
    repeats = work.store(
        occurrences.join(first, "digest")
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("unit").alias("_units"))
        .withColumnsRenamed({"id": "_id", "text_hash": "_hash"})
    )
    work.drop(hashed, first)

    @F.pandas_udf("struct<text: string, removed: array<struct<start: int, end: int>>>")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for t, numbers in zip(texts, repeated, strict=True):
            runs = repeated_runs(t, numbers, least_words, line_words) if numbers is not None and len(numbers) else []
            edges = [0, *(x for run in runs for x in run), len(t)]
            kept.append("".join(t[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in runs])
        return pd.DataFrame({"text": kept, "removed": removed})

    columns = [c for c in docs.columns if c != "removed"]
    carried = docs.select(other_columns(docs, id_column, text).alias("_row"), F.col(id_column).alias("_own"), F.col(text).alias("_text"))
    same = F.col("_own").eqNullSafe(F.col("_id")) & (F.xxhash64("_text") == F.col("_hash"))
    joined = carried.join(repeats, same, "left")
    done = joined.select("_row", "_own", "_text", cut(F.coalesce("_text", F.lit("")), "_units").alias("_cut"))
    done = done.withColumn("_left", F.when(F.col("_text").isNotNull(), F.col("_cut.text")))
    return done.select(*restored(done, columns, "_row", **{id_column: "_own", text: "_left"}), F.col("_cut.removed").alias("removed"))
