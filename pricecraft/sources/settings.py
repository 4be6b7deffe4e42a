"""Settings spreadsheets stored as cells.

Each sheet arrives as (sheet, row_no, column_name, cell) text cells. Reading
strips white space and turns blanks into nulls; ``sheet_rows`` turns one
sheet back into one row per sheet row with one column per requested header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.functions.text import blank_to_null


def read_settings_sheet(cells: DataFrame) -> DataFrame:
    """Cleaned cells: stripped text, blanks as null, case kept.

    One row per input cell; a sheet without any non-null value is absent.
    """
    clean = cells.select("sheet", "row_no", "column_name", blank_to_null("cell").alias("cell_value"))
    # The names of sheets holding a value: one row per sheet, combined
    # map-side, so the semi join's broadcast side is as small as the list of
    # sheet names.
    live = clean.where(F.col("cell_value").isNotNull()).select("sheet").distinct()
    return clean.join(F.broadcast(live), "sheet", "left_semi").select("sheet", "row_no", "column_name", "cell_value")


def sheet_long(clean: DataFrame, sheet: str) -> DataFrame:
    """The cleaned cells of one sheet."""
    return clean.where(F.col("sheet") == sheet).select("row_no", "column_name", "cell_value")


def sheet_rows(clean: DataFrame, sheet: str, columns: Sequence[str]) -> DataFrame:
    """One row per sheet row of ``sheet`` with the requested columns.

    A column that the sheet lacks comes back as null. Settings sheets are
    small, so the per-row grouping is cheap; it still runs distributed.
    """
    long = sheet_long(clean, sheet)
    aggs = [F.max(F.when(F.col("column_name") == c, F.col("cell_value"))).alias(c) for c in columns]
    return long.groupBy("row_no").agg(*aggs)


def sheets_like(clean: DataFrame, suffix: str) -> DataFrame:
    """Cells of every sheet named ``<prefix><suffix>``, with the prefix."""
    return clean.where(F.col("sheet").endswith(suffix)).withColumn(
        "sheet_prefix", F.expr(f"substring(sheet, 1, length(sheet) - {len(suffix)})")
    )


def multi_sheet_rows(clean: DataFrame, suffix: str, columns: Sequence[str]) -> DataFrame:
    """Rows of all sheets named ``<prefix><suffix>``, with ``sheet_prefix``."""
    long = sheets_like(clean, suffix)
    aggs = [F.max(F.when(F.col("column_name") == c, F.col("cell_value"))).alias(c) for c in columns]
    return long.groupBy("sheet_prefix", "row_no").agg(*aggs)


def list_columns(clean: DataFrame, sheet: str) -> DataFrame:
    """A sheet whose columns are independent lists, as (list_name, row_no, value)."""
    return (
        sheet_long(clean, sheet)
        .where(F.col("cell_value").isNotNull())
        .select(F.col("column_name").alias("list_name"), "row_no", F.col("cell_value").alias("value"))
    )
