"""Backfill: rerun repricing day by day over a past date range.

Each day reads the history window the previous days wrote, so the days run
in date order; each day's decisions are stored (which also cuts the lineage
of that day's plan) before the next day starts. Orders and ads are read and
summed once for all days. Intermediates that do not depend on the run date
(settings, catalog, hierarchy, SKU map and the like) are built on the first
day and reused by the later ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.plans.inputs import JobInputs, PeriodFacts
from pricecraft.plans.pricing import reprice_run
from pricecraft.session import apply_job_conf
from pricecraft.sources import history as hist
from pricecraft.sources.tables import Tables

BACKFILL_COLUMNS = [
    "run_date",
    "style",
    "country_code",
    "category",
    "strategy",
    "recom_change",
    "nodes_path",
    "price",
    "recom_price",
    "sell_power_week",
    "last_day_sell_power_week",
    "last_changed_days_ago",
]


def backfill(spark: SparkSession, folder: str, start: dt.date, end: dt.date, root: str, base: RunConfig | None = None) -> DataFrame:
    """Reprice every run date in [start, end] under ``root`` and return all
    days' decisions. The store is seeded with the given history first."""
    apply_job_conf(spark)
    base = base or RunConfig()
    store = f"{root}/history"
    hist.write_history(hist.merge_history_rows(Tables(spark, folder).price_history), store)
    facts = PeriodFacts(spark, folder, base.with_run_date(start), base.with_run_date(end))
    day = start
    previous = None
    while day <= end:
        cfg = base.with_run_date(day)
        window = hist.read_history(spark, store, cfg.days_before(cfg.history_lookback_days), cfg.days_before(1))
        inp = JobInputs(spark, folder, cfg, history=window, given=facts.given(cfg))
        if previous is not None:
            inp.reuse(previous)
        reprice_run(inp, root, write_history=True, write_feed=False)
        previous = inp
        day += dt.timedelta(days=1)
    decisions = spark.read.parquet(f"{root}/audit/decisions")
    return decisions.where(F.col("run_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(*BACKFILL_COLUMNS)
