"""Ordered picks per key.

``first_by`` and ``last_by`` run as ``min_by``/``max_by`` aggregations:
partial aggregation combines the rows of a hot key before the shuffle instead
of sorting them all in one task. Orderings that mix directions on text use a
``row_number`` window instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unpack(df: DataFrame, keys: Sequence[str], rest: Sequence[str]) -> DataFrame:
    return df.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], nulls_last: bool = True) -> DataFrame:
    """One row per key: the first by ``order`` ascending.

    Ties beyond ``order`` go to the smallest remaining columns, so the pick is
    deterministic.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    fields = []
    for i, o in enumerate(list(order) + rest):
        col = _c(o)
        fields.append((col.isNull() if nulls_last else col.isNotNull()).alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    rank = F.struct(*fields)
    out = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), rank).alias("__row"))
    return _unpack(out, keys, rest).select(*cols)


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], nulls_first: bool = True) -> DataFrame:
    """One row per key: the last by ``order`` ascending (the greatest).

    With ``nulls_first`` a null sorts before every value, so it wins only when
    nothing else is there. Ties go to the greatest remaining columns.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    fields = []
    for i, o in enumerate(list(order) + rest):
        col = _c(o)
        fields.append((col.isNotNull() if nulls_first else col.isNull()).alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    rank = F.struct(*fields)
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), rank).alias("__row"))
    return _unpack(out, keys, rest).select(*cols)


def keep_last_row(df: DataFrame, keys: Sequence[str], row_col: str = "row_no") -> DataFrame:
    """Per key, the sheet row with the greatest row number."""
    return last_by(df, keys, [row_col])


def keep_first_row(df: DataFrame, keys: Sequence[str], row_col: str = "row_no") -> DataFrame:
    """Per key, the sheet row with the smallest row number."""
    return first_by(df, keys, [row_col])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group, ranked 1..k.

    A group such as a country can hold most of the rows, so with ``salt_col``
    the ranking runs in two rounds: first within ``buckets`` sub-groups split
    by a hash of ``salt_col`` (each keeps its own top k), then over the at most
    ``buckets * k`` survivors of each group. No task ranks more than one
    sub-group or the survivors of one group.
    """
    if salt_col is not None:
        salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets)))
        w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
        df = salted.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1", "__salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
