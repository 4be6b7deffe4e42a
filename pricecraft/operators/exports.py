"""Exports and reports built from the decisions: publishable prices, the EUR
review table, localised prices, the rollout filter, the shop feed, the
dashboard and the review reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.functions import round2
from pricecraft.operators.rules import NOT_ENOUGH_DATA

FEED_END = dt.datetime(2100, 1, 1)
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:00:00"


def publishable_prices(decisions: DataFrame) -> DataFrame:
    """Decisions safe to publish: enough data, switched on, changed, and a new
    price within [0.1 B, B]."""
    new, base = F.col("recom_price"), F.col("base_price")
    return decisions.where(
        new.isNotNull()
        & base.isNotNull()
        & (F.col("recom_change") != NOT_ENOUGH_DATA)
        & (F.col("master_switch") == 1)
        & ~new.eqNullSafe(F.col("price"))
        & (base > 0)
        & new.between(base * 0.1, base)
    )


def ending_95(x) -> F.Column:
    return F.floor(x) + 0.95


def price_review(publishable: DataFrame) -> DataFrame:
    """The seven-column EUR review table; new prices end in .95."""
    return publishable.select(
        "country_code", "brand", "product_name", "style", "base_price", "price", ending_95(F.col("recom_price")).alias("recom_price")
    )


def localize_prices(publishable: DataFrame, countries: tuple[tuple[str, str], ...], rates: DataFrame) -> DataFrame:
    """Prices in CHF or GBP for those countries, else EUR, ending in .95.

    A missing CHF or GBP rate is an error: the EUR amount would be a wrong price."""
    spark = publishable.sparkSession
    cc = spark.createDataFrame(
        [(c, ccy if ccy in ("CHF", "GBP") else "EUR") for c, ccy in countries], "country_code string, currency string"
    )
    r = rates.select("currency", "rate")
    out = publishable.join(F.broadcast(cc), "country_code", "left").withColumn(
        "currency", F.coalesce("currency", F.lit("EUR"))
    ).join(F.broadcast(r), "currency", "left")
    missing = F.raise_error(F.concat(F.lit("no exchange rate for "), F.col("currency"))).cast("double")
    rate = F.coalesce(F.col("rate"), F.when(F.col("currency") == "EUR", F.lit(1.0)).otherwise(missing))
    local = ending_95(F.col("recom_price") * rate)
    return out.withColumn("recom_price_local_currency", local).drop("rate")


def rollout_filter(prices: DataFrame, brands: tuple[str, ...] | None, min_discount: float = 0.05) -> DataFrame:
    """Allow-listed brands (all when None) whose new EUR price is more than
    ``min_discount`` below base."""
    out = prices.where(F.col("base_price") - F.col("recom_price") > F.col("base_price") * F.lit(min_discount))
    if brands is not None:
        out = out.where(F.col("brand").isin(list(brands)))
    return out


def price_feed(localized: DataFrame, materials: DataFrame, now: dt.datetime, shop_code: str) -> DataFrame:
    """One feed row per SKU of each published (brand, style)."""
    m = materials.where(F.col("material_number") != "Not Defined").select("brand", "style", "material_number")
    out = localized.join(m, ["brand", "style"], "inner")
    start = now.replace(minute=0, second=0, microsecond=0)
    country = F.when(F.col("country_code") == "GB", F.lit("UK")).otherwise(F.col("country_code"))
    return out.select(
        "material_number",
        F.col("recom_price_local_currency").cast("double").alias("recom_price_local_currency"),
        F.lit("DISCOUNT").alias("export_status"),
        F.date_format(F.lit(start).cast("timestamp"), FEED_TIME_FORMAT).alias("export_from_date"),
        F.date_format(F.lit(FEED_END).cast("timestamp"), FEED_TIME_FORMAT).alias("export_to_date"),
        F.concat(F.lit(f"{shop_code}-"), country).alias("export_country_code"),
        "currency",
    )


DASHBOARD_ROUNDED = (
    "base_price",
    "price",
    "recom_price",
    "ads_ctr",
    "ads_impressions",
)


def pricing_dashboard(decisions: DataFrame, daily_sales: DataFrame, run_date: dt.date, aggregate: bool = True) -> DataFrame:
    """Rounded decision columns with the units sold on the run date.

    With ``aggregate`` the run date's sales are summed per (style, country)
    first, so each decision appears once; otherwise each row of ``daily_sales``,
    such as a single order line, repeats it.
    """
    day = daily_sales.where(F.col("order_date") == F.lit(run_date).cast("date"))
    if aggregate:
        day = day.groupBy("style", "country_code").agg(F.sum("quantity").alias("sold_items_day"))
    else:
        day = day.select("style", "country_code", F.col("quantity").alias("sold_items_day"))
    d = decisions.drop("sold_items_day").join(day, ["style", "country_code"], "left")
    return d.select(
        F.col("date").cast("date").alias("date"),
        "country_code",
        "brand",
        "product_name",
        "style",
        *[round2(F.col(c)).alias(c) for c in DASHBOARD_ROUNDED],
        "category",
        "item_category",
        "item_group0",
        "item_group1",
        "item_group2",
        F.coalesce("sold_items_day", F.lit(0)).cast("long").alias("sold_items_day"),
    )


def decision_mix(decisions: DataFrame) -> DataFrame:
    """Row counts per (category, label) and per label."""
    return (
        decisions.groupingSets([["category", "recom_change"], ["recom_change"]], "category", "recom_change")
        .agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("level"))
        .select(
            F.when(F.col("level") == 0, F.lit("category_label")).otherwise(F.lit("label")).alias("grouping"),
            "category",
            "recom_change",
            "rows",
        )
    )


CORRIDOR_COLUMNS = (
    "country_code",
    "brand",
    "style",
    "category",
    "strategy",
    "recom_change",
    "nodes_path",
    "price",
    "base_price",
    "recom_price",
    "lowest_allowed_price",
    "highest_allowed_price",
    "min_discount",
    "max_discount",
    "sell_power_week",
    "last_day_sell_power_week",
    "total_demand",
    "sold_items_7_days",
)


def price_corridor(decisions: DataFrame) -> DataFrame:
    """Allowed price range beside each decision and its drivers; segment
    'ST' for the sell-through regime and 'OTHER' for the rest."""
    seg = F.when(F.col("category") == "ST", F.lit("ST")).otherwise(F.lit("OTHER"))
    return decisions.select(seg.alias("segment"), *CORRIDOR_COLUMNS)


def top_seller_sample(decisions: DataFrame, k: int = 100) -> DataFrame:
    """Decisions of the k styles with most two-week sales (summed over the
    country rows), keeping priced, switched-on rows with enough data."""
    per_style = decisions.groupBy("style").agg(F.sum("sold_items_14_days").alias("__s14"))
    top = per_style.orderBy(F.col("__s14").desc(), F.col("style").asc()).limit(k).select("style")
    keep = decisions.where(
        F.col("price").isNotNull() & (F.col("master_switch") == 1) & (F.col("recom_change") != NOT_ENOUGH_DATA)
    )
    return keep.join(F.broadcast(top), "style", "left_semi")


def feed_audit(feed: DataFrame) -> DataFrame:
    """Rows per (SKU, country) and rows per status of a price feed."""
    per_sku = feed.groupBy("material_number", "export_country_code").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("sku_country").alias("check"),
        F.col("material_number").alias("key"),
        F.col("export_country_code").alias("country"),
        "rows",
    )
    per_status = feed.groupBy("export_status").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("status").alias("check"), F.col("export_status").alias("key"), F.lit(None).cast("string").alias("country"), "rows"
    )
    return per_sku.unionByName(per_status)
