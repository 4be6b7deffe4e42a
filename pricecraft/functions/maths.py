"""Null- and zero-aware arithmetic.

ANSI mode makes ``x / 0`` fail, and ``try_divide`` cannot tell 0/0 from x/0,
which several ratios must tell apart, so the zero cases are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Two decimals, halves to even on the binary value (as numpy rounds)."""
    return F.rint(_c(c) * 100.0) / 100.0


def round_to(c: str | Column, places: int) -> Column:
    scale = float(10**places)
    return F.rint(_c(c) * scale) / scale


def ratio_zero_is_zero(num: str | Column, den: str | Column) -> Column:
    """num / den with 0/0 = 0, x/0 = +-infinity and null when a side is null."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(n == 0, F.lit(0.0)).when(n > 0, F.lit(INF)).otherwise(F.lit(-INF)))
        .otherwise(n / d)
    )


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den, 0 when den is 0, null when a side is null."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(n.isNull() | d.isNull(), F.lit(None).cast("double")).when(d == 0, F.lit(0.0)).otherwise(n / d)


def ratio_inf_on_zero(num: str | Column, den: str | Column) -> Column:
    """num / den; a zero den gives +infinity, a null den gives null."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d.isNull(), F.lit(None).cast("double")).when(d == 0, F.lit(INF)).otherwise(n / d)


def nan_to_null(c: str | Column) -> Column:
    col = _c(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def is_finite(c: str | Column) -> Column:
    col = _c(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(INF))
