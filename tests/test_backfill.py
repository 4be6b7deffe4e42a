"""Runs on consecutive days build on each other's history."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.plans.backfill import backfill
from pricecraft.plans.inputs import JobInputs, PeriodFacts


def test_the_second_day_reads_what_the_first_wrote(spark, data_root):
    days = dt.date(2026, 11, 29), dt.date(2026, 11, 30)
    rows = backfill(spark, f"{data_root}/sf0.001", *days, tempfile.mkdtemp(prefix="backfill-")).cache()
    known = F.col("sell_power_week").isNotNull() & ~F.isnan("sell_power_week")
    first = rows.where((F.col("run_date") == days[0]) & known).select("style", "country_code", F.col("sell_power_week").alias("wrote"))
    second = rows.where(F.col("run_date") == days[1]).select("style", "country_code", F.col("last_day_sell_power_week").alias("read"))
    both = first.join(second, ["style", "country_code"])
    assert both.count() > 0
    assert both.where(~F.col("read").eqNullSafe(F.col("wrote"))).count() == 0


def test_a_day_gets_the_same_sales_and_ads_from_the_whole_period(spark, data_root):
    base = RunConfig()
    first, last = (base.with_run_date(day) for day in (dt.date(2026, 11, 27), dt.date(2026, 11, 30)))
    folder = f"{data_root}/sf0.001"
    facts = PeriodFacts(spark, folder, first, last)
    for cfg in (first, last):
        own, given = JobInputs(spark, folder, cfg), facts.given(cfg)
        for name in ("recent_sales", "ads_rows"):
            rows = getattr(own, name)
            assert rows.count() > 0 and rows.exceptAll(given[name]).count() == given[name].exceptAll(rows).count() == 0
