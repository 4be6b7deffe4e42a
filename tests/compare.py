"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "articles style_master order_headers order_items fx_daily stock_balances ad_stats price_list "
    "scraped_offers catalog_snapshot price_history settings_cells purchase_costs manual_price_files history_list_text"
).split()


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def compare(df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    cols, rows = duck_rows(folder, sql)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        return [f"columns missing in Spark result: {missing}"]
    left = Counter(spark_rows(df, cols))
    right = Counter(tuple(_norm(v) for v in r) for r in rows)
    if left == right:
        return []
    only_spark = list((left - right).elements())[:5]
    only_sql = list((right - left).elements())[:5]
    return [
        f"rows spark={sum(left.values())} sql={sum(right.values())}",
        f"only in spark: {only_spark}",
        f"only in sql: {only_sql}",
    ]
