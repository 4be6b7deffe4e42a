"""Price history: the daily results that feed the next pricing run.

The store is Parquet (or JSON lines) partitioned by ``run_date``; writing a
day replaces only that day (dynamic partition overwrite), so a rerun of a day
is idempotent. Reads are partition-pruned date windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecraft.config import RunConfig
from pricecraft.functions import last_by, nan_to_null
from pricecraft.session import path_exists

HISTORY_COLUMNS = [
    "run_date",
    "country_code",
    "style",
    "run_ts",
    "sell_power_week",
    "price_original_currency",
    "last_changed_days_ago",
]
HISTORY_SCHEMA = (
    "run_date date, country_code string, style string, run_ts timestamp, sell_power_week double, "
    "price_original_currency double, last_changed_days_ago int"
)
READ_COLUMNS = ["run_date", "country_code", "style", "sell_power_week", "last_changed_days_ago"]


def merge_history_rows(rows: DataFrame) -> DataFrame:
    """One row per (run_date, country, style): the latest run of the day;
    equal run times go to the greatest sell power, then price (nulls lose)."""
    r = rows.select(
        F.to_date("run_ts").alias("run_date"),
        "country_code",
        "style",
        "run_ts",
        nan_to_null("sell_power_week").alias("sell_power_week"),
        nan_to_null("price_original_currency").alias("price_original_currency"),
        F.col("last_changed_days_ago").cast("int").alias("last_changed_days_ago"),
    )
    return last_by(r, ["run_date", "country_code", "style"], ["run_ts", "sell_power_week", "price_original_currency"])


def write_history(rows: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Write merged rows by run day; days not in ``rows`` stay untouched."""
    spark = rows.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    writer = rows.select(*HISTORY_COLUMNS).write.mode("overwrite").partitionBy("run_date")
    if fmt == "json":
        writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(root)
    else:
        writer.parquet(root)


def history_window(rows: DataFrame, cfg: RunConfig) -> DataFrame:
    """Rows of the days [D - lookback, D - 1] with the columns pricing reads."""
    start = cfg.days_before(cfg.history_lookback_days)
    end = cfg.days_before(1)
    return rows.where(F.col("run_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
        "run_date", "country_code", "style", nan_to_null("sell_power_week").alias("sell_power_week"), "last_changed_days_ago"
    )


def _empty(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    schema = StructType.fromDDL(HISTORY_SCHEMA)
    return spark.createDataFrame([], schema).select(*columns)


def read_history(
    spark: SparkSession,
    root: str,
    start: dt.date,
    end: dt.date,
    columns: Sequence[str] = READ_COLUMNS,
    where: str | None = None,
    fmt: str = "parquet",
    missing_ok: bool = True,
) -> DataFrame:
    """Days [start, end] of a history store, the row filter applied before
    the projection; unknown requested columns are ignored. A store without
    any data gives an empty table when ``missing_ok``."""
    if not path_exists(spark, root):
        if missing_ok:
            return _empty(spark, [c for c in columns if c in HISTORY_COLUMNS])
        raise FileNotFoundError(f"no history under {root}")
    schema = StructType.fromDDL(HISTORY_SCHEMA)
    reader = spark.read.schema(schema)
    df = (
        reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(root)
        if fmt == "json"
        else reader.parquet(root)
    )
    df = df.where(F.col("run_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if where:
        df = df.where(where)
    keep = [c for c in columns if c in df.columns]
    return df.select(*keep)


def history_rows_from_decisions(decisions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The history rows a pricing run leaves for the next one."""
    return decisions.select(
        F.lit(run_ts.date()).cast("date").alias("run_date"),
        "country_code",
        "style",
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
        F.col("sell_power_week").cast("double").alias("sell_power_week"),
        F.col("price_original_currency").cast("double").alias("price_original_currency"),
        F.col("last_changed_days_ago").cast("int").alias("last_changed_days_ago"),
    )


def restore_list_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """List columns stored as text back to arrays.

    Each column in ``types`` (column -> array DDL) is parsed as JSON, single
    quotes and True and False allowed; text that does not parse keeps its value in
    ``<column>_raw`` and gives a null array.
    """
    out = df
    for col, ddl in types.items():
        text = F.lower(col) if "boolean" in ddl.lower() else F.col(col)
        parsed = F.from_json(text, ddl, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
        out = out.withColumn(f"{col}_raw", F.when(parsed.isNull() & F.col(col).isNotNull(), F.col(col))).withColumn(
            col, parsed
        )
    return out
