"""Removing repeated lines, also those that differ in one word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.llm.workspace import Workspace, other_columns, restored

HASH_BITS = 40  # sums of such hashes stay exact for lines of eight million words
EDGES = " \t\r"  # not part of a line where they stand around it


def split_lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """One row for each line: its document (``id`` and ``text_hash``), its number
    from 0, and the line in lower case without white space around it."""
    lines = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line", "x")
    )
    return lines.withColumn("x", F.lower(F.trim("x", F.lit(EDGES))))


def word_count(line: str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def half_keys(words: str) -> list[Column]:
    """Hashes of the first and the last half of a line.

    Of two lines that differ by one word, one half is the same. As one line may be
    a word longer, halves are also cut as if this line had a word less.
    """
    half, less = F.expr(f"{words} div 2"), F.expr(f"({words} - 1) div 2")
    first = F.xxhash64(F.lit(1), F.call_function("substring_index", "x", F.lit(" "), half))
    other = F.when(
        F.col(words) % 2 == 0, F.xxhash64(F.lit(1), F.call_function("substring_index", "x", F.lit(" "), less))
    ).otherwise(F.xxhash64(F.lit(2), F.call_function("substring_index", "x", F.lit(" "), less - F.col(words) + 1)))
    last = F.xxhash64(F.lit(2), F.call_function("substring_index", "x", F.lit(" "), half - F.col(words)))
    return [first, other, last]


def one_word_apart(a: str, b: str) -> Column:
    """Whether the edit distance of two word arrays is 1 at most."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    end = F.greatest(F.size(a), F.size(b)) + 1
    rest_a = F.slice(a, differs + F.when(F.size(a) >= F.size(b), 1).otherwise(0), end)
    rest_b = F.slice(b, differs + F.when(F.size(b) >= F.size(a), 1).otherwise(0), end)
    return (F.abs(F.size(a) - F.size(b)) <= 1) & F.when(differs == 0, True).otherwise(rest_a == rest_b)


def deletion_variants(lines: DataFrame, words_per_edit: int) -> DataFrame:
    """The hashed keys of each line and of all that deleting one word makes of it. Lines
    of fewer than ``words_per_edit`` words can only be the shorter of two, so nothing is
    deleted from them.

    ``lines`` has ``own`` (place and hash of a line) and ``words``. A key is a sum of
    hashes of each word with its position, so all variants of a line come from running
    sums, in one pass over its words. ``gap`` is the deleted position, -1 for none.
    """
    words = lines.select("own", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    parts = []
    for lane in (1, 2):
        for name, place in ((f"before{lane}", F.col("place")), (f"after{lane}", F.col("place") - 1)):
            parts.append(F.shiftrightunsigned(F.xxhash64("word", place, F.lit(lane)), 64 - HASH_BITS).alias(name))
    words = words.select("own", "n", "place", *parts)
    line = Window.partitionBy("own")
    so_far = line.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)

    def gap_sum(lane: int) -> Column:
        before, after = f"before{lane}", f"after{lane}"
        return F.sum(before).over(so_far) - F.col(before) + F.sum(after).over(line) - F.sum(after).over(so_far)

    gaps = words.where(F.col("n") >= words_per_edit).select(
        "own", F.col("place").alias("gap"), F.xxhash64(F.col("n") - 1, gap_sum(1), gap_sum(2)).alias("key")
    )
    whole = words.groupBy("own", "n").agg(F.sum("before1").alias("a"), F.sum("before2").alias("b"))
    return gaps.unionByName(whole.select("own", F.lit(-1).alias("gap"), F.xxhash64("n", "a", "b").alias("key")))


def earlier_neighbours(lines: DataFrame, words_per_edit: int, work: Workspace) -> DataFrame:
    """Pairs (``own``, ``partner``) of a line and an earlier one a word away at most,
    where the longer holds at least ``words_per_edit`` words.

    Lines that agree after a deletion at one position are all a word apart, so each
    is held against the earliest of them only, never against all.
    """
    variants = work.store(deletion_variants(lines, words_per_edit))
    gaps, whole = variants.where("gap >= 0"), variants.where("gap < 0").drop("gap")
    first = work.store(gaps.groupBy("key", "gap").agg(F.min("own").alias("partner"), F.count("*").alias("n")))
    replaced = gaps.join(first.where("n > 1").drop("n"), ["key", "gap"]).select("own", "partner")
    longer = gaps.join(whole.withColumnRenamed("own", "partner"), "key").select("own", "partner")
    shorter = whole.join(first.groupBy("key").agg(F.min("partner").alias("partner")), "key").select("own", "partner")
    pairs = replaced.unionByName(longer).unionByName(shorter).where("partner < own").distinct()
    partners = lines.select(F.col("own").alias("partner"), F.col("words").alias("partner_words"))
    checked = pairs.join(lines, "own").join(partners, "partner").where(one_word_apart("words", "partner_words"))
    found = work.store(checked.select("own", "partner"))
    work.drop(variants, first)
    return found


def remove_repeated_lines(docs: DataFrame, id_column: str, text: str, words_per_edit: int = 10) -> DataFrame:
    """Remove every line that repeats an earlier one, in any document.

    Lines are compared in lower case, without white space around them. Two lines also
    count as the same if one word is replaced, added or left out, provided that the
    longer one holds at least ``words_per_edit`` words; 1 allows that at any length. The
    earlier one, by id and line number, stays. Lines without text always stay.

    Every document stays, with its columns; its text keeps the other lines in order,
    and may end up empty. Null texts stay null. Rows that are equal in id and text
    count as one document and stay repeated. Documents without an id come first.
    """
    work = Workspace(docs.sparkSession, "lines")
    lines = split_lines(docs, id_column, text).where("x <> ''")
    place = F.struct("id", "text_hash", "line")
    keyed = lines.select(place.alias("place"), F.xxhash64("x").alias("hash"), "x", word_count("x").alias("n"))
    long_line = F.col("n") >= words_per_edit - 1
    halves = [F.when(long_line, k).alias(f"half{i}") for i, k in enumerate(half_keys("n"))]
    distinct = work.store(
        keyed.select("place", "hash", *halves)
        .groupBy("hash")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"), *[F.max(f"half{i}").alias(f"half{i}") for i in range(3)])
    )
    by_half = distinct.where("half0 is not null").select(
        "hash", "first", F.explode(F.array_distinct(F.array("half0", "half1", "half2"))).alias("half")
    )
    shared = work.store(by_half.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"))
    alike = work.store(by_half.join(shared, "half", "left_semi").select("first", "hash").distinct())
    firsts = alike.select(F.col("first.id").alias("first_id"), "first.text_hash", "first.line", "hash")
    texts = lines.join(firsts, ["text_hash", "line"]).where(F.col("id").eqNullSafe(F.col("first_id")))
    own = F.struct("id", "text_hash", "line", "hash")
    compared = work.store(texts.select(own.alias("own"), F.split("x", " ").alias("words")).dropDuplicates(["own"]))
    near = earlier_neighbours(compared, words_per_edit, work)
    gone = distinct.join(near.select(F.col("own.hash").alias("hash"), F.lit(True).alias("near")).distinct(), "hash", "left")
    gone = work.store(gone.where("near or first <> last").select("hash", "first", F.coalesce("near", F.lit(False)).alias("near")))
    work.drop(distinct, shared, alike, compared, near)
    repeated = (
        keyed.select("place", "hash")
        .join(gone, "hash")
        .where("near or place <> first")
        .groupBy("place.id", "place.text_hash")
        .agg(F.sort_array(F.collect_set("place.line")).alias("gone"))
    )
    return without_lines(docs, repeated, id_column, text)


def without_lines(docs: DataFrame, repeated: DataFrame, id_column: str, text: str) -> DataFrame:
    """``docs`` without the line numbers that ``repeated`` lists in ``gone``."""
    rows = docs.select(other_columns(docs, id_column, text).alias("row"), F.col(id_column).alias("own"), F.col(text).alias("text"))
    same = F.col("own").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash"))
    marked = rows.join(repeated, same, "left")
    # walks the lines and the sorted numbers side by side: each number is looked at once
    kept = F.expr(
        """array_join(zip_with(
            split(text, '\\n'),
            flatten(zip_with(
                array_insert(gone, 1, -1), array_append(gone, size(split(text, '\\n'))),
                (low, high) -> array_append(array_repeat(false, high - low - 1), true))),
            (x, gone) -> if(gone, null, x)), '\\n')"""
    )
    changed = marked.select("row", "own", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("left"))
    return changed.select(*restored(changed, docs.columns, "row", **{id_column: "own", text: "left"}))
