"""Advertising demand: click-through rates, the previous day's response, the
recent-against-earlier trend per style and per group rule, and the demand
signal each grid row uses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.functions import is_finite, ratio_or_zero, ratio_zero_is_zero, round_to
from pricecraft.operators.policy import rule_patterns, style_patterns

KEY = ["country_code", "brand", "style"]


def _d(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def ads_ctr(daily: DataFrame) -> DataFrame:
    """Impressions raised to at least the clicks; ctr = clicks / impressions
    with 0/0 = 0, null when a side is null."""
    imp = F.greatest(F.col("impressions"), F.col("clicks"))
    out = daily.withColumn("impressions", imp)
    ctr = F.when(F.col("clicks").isNull() | F.col("impressions").isNull(), F.lit(None).cast("double")).otherwise(
        ratio_or_zero(F.col("clicks"), F.col("impressions"))
    )
    return out.withColumn("ctr", ctr).select("ad_date", "country_code", "brand", "style", "impressions", "clicks", "ctr")


def ads_previous_day(ctr_rows: DataFrame, cfg: RunConfig) -> DataFrame:
    """Clicks, CTR and impressions of D-1 per (country, style), over brands."""
    day = ctr_rows.where(F.col("ad_date") == _d(cfg.days_before(1)))
    agg = day.groupBy("country_code", "style").agg(
        F.sum("clicks").alias("ads_clicks"), F.sum("impressions").alias("ads_impressions")
    )
    return agg.select(
        "country_code",
        "style",
        "ads_clicks",
        ratio_or_zero(F.col("ads_clicks"), F.col("ads_impressions")).alias("ads_ctr"),
        "ads_impressions",
    )


def ads_trend(ctr_rows: DataFrame, cfg: RunConfig, mode: str = "daily_pairs") -> DataFrame:
    """Recent ([D-7, T]) against earlier ([D-14, D-7]) ad response per key.

    ``daily_pairs``: a recent daily row is compared with an earlier daily row
    of the same key; pairs with an infinite or null ratio are dropped and the
    pair with the greatest recent date, then earlier date, wins. The earlier
    rows of a key are at most eight (one per day of the period), so they are
    gathered per key into a bounded array and each recent row looks for its
    best partner there; no pair is emitted as a row.

    ``period_totals``: the sums of the two periods are compared instead.
    """
    d = cfg.run_date
    recent = ctr_rows.where(F.col("ad_date").between(_d(d - dt.timedelta(days=7)), _d(cfg.wall_date)))
    earlier = ctr_rows.where(F.col("ad_date").between(_d(d - dt.timedelta(days=14)), _d(d - dt.timedelta(days=7))))
    if mode == "period_totals":
        r = recent.groupBy(*KEY).agg(F.sum("clicks").alias("rc"), F.sum("impressions").alias("ri"))
        e = earlier.groupBy(*KEY).agg(F.sum("clicks").alias("ec"), F.sum("impressions").alias("ei"))
        j = r.join(e, KEY, "inner")
        out = j.select(
            *KEY,
            ratio_zero_is_zero("rc", "ec").alias("clicks_ratio"),
            ratio_zero_is_zero("ri", "ei").alias("impressions_ratio"),
            ratio_zero_is_zero(ratio_or_zero("rc", "ri"), ratio_or_zero("ec", "ei")).alias("ctr_ratio"),
        )
        return out.where(is_finite("clicks_ratio") & is_finite("impressions_ratio") & is_finite("ctr_ratio"))

    e_arr = earlier.groupBy(*KEY).agg(
        F.collect_list(F.struct(F.col("ad_date").alias("d"), F.col("clicks").alias("c"), F.col("impressions").alias("i"), F.col("ctr").alias("t"))).alias("__e")
    )
    pairs = recent.join(e_arr, KEY, "inner")

    def rat(num: Column, den: Column) -> Column:
        return ratio_zero_is_zero(num, den)

    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) != F.lit(float("inf")))

    scored = F.transform(
        F.col("__e"),
        lambda e: F.struct(
            e["d"].alias("d"),
            rat(F.col("clicks"), e["c"]).alias("clicks_ratio"),
            rat(F.col("impressions"), e["i"]).alias("impressions_ratio"),
            rat(F.col("ctr"), e["t"]).alias("ctr_ratio"),
        ),
    )
    valid = F.filter(
        scored,
        lambda p: finite(p["clicks_ratio"]) & finite(p["impressions_ratio"]) & finite(p["ctr_ratio"]),
    )
    best = F.array_max(F.transform(valid, lambda p: F.struct(p["d"].alias("d"), p.alias("p"))))
    with_best = pairs.select(*KEY, F.col("ad_date").alias("recent_date"), best["p"].alias("__p")).where(
        F.col("__p").isNotNull()
    )
    picked = with_best.groupBy(*KEY).agg(F.max_by("__p", F.col("recent_date")).alias("__p"))
    return picked.select(
        *KEY,
        F.col("__p.clicks_ratio").alias("clicks_ratio"),
        F.col("__p.impressions_ratio").alias("impressions_ratio"),
        F.col("__p.ctr_ratio").alias("ctr_ratio"),
    )


def group_ads_trend(trend: DataFrame, hierarchy: DataFrame, rules: DataFrame) -> DataFrame:
    """Mean ratios per (rule, country) over every trend row whose style the
    rule matches, each rounded to 9 decimals.

    Wildcard matching is an equi-join: each style expands to the 16 ways of
    replacing its levels by 'All', and a rule matches exactly one of them.
    """
    matches = style_patterns(hierarchy).join(rule_patterns(rules), ["p0", "p1", "p2", "p3"], "inner").select(
        "style", "rule_id"
    )
    joined = trend.join(matches, "style", "inner")
    agg = joined.groupBy("rule_id", "country_code").agg(
        F.avg("clicks_ratio").alias("clicks_ratio"),
        F.avg("impressions_ratio").alias("impressions_ratio"),
        F.avg("ctr_ratio").alias("ctr_ratio"),
    )
    return agg.select(
        "rule_id",
        "country_code",
        *[round_to(F.col(c), 9).alias(c) for c in ("clicks_ratio", "impressions_ratio", "ctr_ratio")],
    )


def total_demand(grid: DataFrame, trend: DataFrame, group_trend: DataFrame, matched: DataFrame) -> DataFrame:
    """Demand per grid row: the mean of the available impression and CTR
    ratios of the style's rule, else of the style itself."""
    style_trend = (
        trend.groupBy("style", "country_code")
        .agg(F.max_by(F.struct("impressions_ratio", "ctr_ratio"), F.col("brand")).alias("__s"))
    )
    g = grid.join(matched.select("style", "rule_id"), "style", "left")
    g = g.join(
        group_trend.select("rule_id", "country_code", F.struct("impressions_ratio", "ctr_ratio").alias("__g")),
        ["rule_id", "country_code"],
        "left",
    ).join(style_trend, ["style", "country_code"], "left")
    src = F.when(F.col("rule_id").isNotNull(), F.col("__g")).otherwise(F.col("__s"))
    imp = src["impressions_ratio"]
    ctr = src["ctr_ratio"]
    n = imp.isNotNull().cast("int") + ctr.isNotNull().cast("int")
    total = F.when(n == 0, F.lit(None).cast("double")).otherwise(
        (F.coalesce(imp, F.lit(0.0)) + F.coalesce(ctr, F.lit(0.0))) / n
    )
    return g.select(
        *[c for c in grid.columns],
        imp.alias("impressions_demand"),
        ctr.alias("ctr_demand"),
        total.alias("total_demand"),
    )
