"""Column helpers for the raw text keys of the retail tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space (spaces, tabs, line breaks). Spark's trim
# only removes spaces.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """The text with leading and trailing white space removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def norm(c: Column | str) -> Column:
    """Lower-cased and stripped: how brand and style keys are compared."""
    return F.lower(strip_ws(c))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, with empty results as null."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def to_number(c: Column | str) -> Column:
    """Text read as a double; text that is not a number gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return _try_double(strip_ws(col))


def _try_double(col: Column) -> Column:
    # try_cast keeps ANSI mode from failing on text such as 'n/a'; NaN and
    # infinity spellings are not prices, so they count as not a number too.
    d = col.try_cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def to_whole_number(c: Column | str) -> Column:
    """Text read as an integer when it is a whole number, else null."""
    d = to_number(c)
    return F.when(d == F.floor(d), d.cast("long").cast("int"))


def decimal_comma_number(c: Column | str) -> Column:
    """A number written with a decimal comma ('279,5')."""
    col = F.col(c) if isinstance(c, str) else c
    return to_number(F.regexp_replace(col, ",", "."))
