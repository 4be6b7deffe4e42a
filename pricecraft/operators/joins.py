"""Joins that need more than a plain equality: conditions such as containment
or a pattern match, keys that hold a large share of all rows, and the latest
value as of a day.

Spark runs a join on a pattern as a nested loop over one broadcast side. The
right side, such as a list of patterns, is that one while it is small. Beyond
that the row counts decide, so a list that outgrows the other side isn't copied
to every executor. Containment has an index and needs no nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FREQUENT_KEYS = 200  # any key with more than 1/200 of all rows is among these
SPREAD_OVER = 32  # tasks that share the rows of one frequent key


def containing_join(texts: DataFrame, text: str, parts: DataFrame, part: str) -> DataFrame:
    """Rows of ``texts`` with each row of ``parts`` whose ``part`` stands in ``text``.

    Both meet on an index of text pieces: the first three characters of each part, or
    all where it has fewer, and all runs of one to three characters of a text. Only pairs
    that share a piece are compared. The index holds hashes instead of texts, so long
    ones aren't multiplied. Null and empty parts stand in no text.
    """
    hashed = texts.withColumn("__text", F.xxhash64(text))
    runs = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.substring(F.col(text), i, F.lit(n)))
    pieces = F.array_distinct(F.flatten(F.array(*[runs(n) for n in (1, 2, 3)])))
    index = hashed.select("__text", F.explode(pieces).alias("__piece"))
    listed = parts.where(F.length(part) > 0)
    likely = index.join(listed.withColumn("__piece", F.substring(part, 1, 3)), "__piece").drop("__piece").distinct()
    return hashed.join(likely, "__text").where(F.col(text).contains(F.col(part))).drop("__text")


def condition_anti_join(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``left`` that match no row of ``right`` under ``condition``.

    With the right side small it is broadcast and the anti join runs
    directly. Otherwise the matching rows of ``left`` are found with
    ``left`` broadcast, and a null-safe equi anti join on all of ``left``'s
    columns removes them; that second join shuffles by key as usual.
    """
    if is_broadcast_size(right) or right.count() <= left.count():
        return left.join(F.broadcast(right), condition, "left_anti")
    cols = left.columns
    hits = F.broadcast(left).join(right, condition, "inner").select(*cols).distinct()
    renamed = hits.select(*[F.col(c).alias(f"__hit_{c}") for c in cols])
    same = [left[c].eqNullSafe(renamed[f"__hit_{c}"]) for c in cols]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    return left.join(renamed, cond, "left_anti")


def is_broadcast_size(df: DataFrame) -> bool:
    """Whether Spark's own size estimate of ``df`` is under the session's
    broadcast threshold, so that a join sends it to every task."""
    session = df.sparkSession._jsparkSession.sessionState()
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= session.conf().autoBroadcastJoinThreshold()


def spread_join(left: DataFrame, right: DataFrame, key: str, spread_by: Sequence[str], counted: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``key``, where a few keys may hold a large share of ``left``.

    A small ``right`` goes to every task and ``left`` stays where it is. Else the
    rows of the most frequent keys of ``counted`` (which holds the column ``key``) are
    dealt over many tasks by the hash of ``spread_by``, and the rows of ``right`` with
    these keys are copied to each of them. ``how`` is 'inner' or 'left'.
    """
    if is_broadcast_size(right):
        return left.join(right, key, how)
    frequent = (
        counted.where(F.col(key).isNotNull()).groupBy(key).count().orderBy(F.desc("count"), key).limit(FREQUENT_KEYS).select(key, F.lit(True).alias("__hot"))
    )
    frequent = F.broadcast(frequent)  # at most FREQUENT_KEYS rows
    alone = F.col("__hot").isNull() & F.col(key).isNotNull()
    dealt = left.join(frequent, key, "left").withColumn(
        "__share", F.when(alone, F.lit(0)).otherwise(F.pmod(F.hash(*spread_by), F.lit(SPREAD_OVER)))
    )
    shares = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(SPREAD_OVER - 1))).otherwise(F.array(F.lit(0)))
    copied = right.join(frequent, key, "left").withColumn("__share", F.explode(shares))
    return dealt.drop("__hot").join(copied.drop("__hot"), [key, "__share"], how).drop("__share")


def latest_as_of(rows: DataFrame, values: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Each of ``rows`` with the latest ``value`` of its keys that is not dated
    after its ``day``; null where there is none.

    ``values`` holds the keys, ``day`` and ``value``, once per key and day. Both are
    sorted together once per key, so the number of values per key plays no part.
    """
    both = values.select(*keys, day, value, F.lit(False).alias("__row")).unionByName(
        rows.withColumn("__row", F.lit(True)), allowMissingColumns=True
    )
    until = Window.partitionBy(*keys).orderBy(day, "__row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(value, F.last(value, ignorenulls=True).over(until)).where("__row").select(*rows.columns, value)
