"""Sales windows, demand momentum, season, sell power, stock ratios and the
values read back from earlier pricing runs.

Everything starts from daily totals per (day, country, style): the order
lines are aggregated once, and every window is a conditional sum over those
totals. ``sold(n)`` counts lines with ``order_date >= D - min(n, span)``,
where ``span`` is the number of days between the first and the last pricing
line; there is no upper date bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecraft.config import RunConfig
from pricecraft.functions import last_by, ratio_inf_on_zero, ratio_or_zero, round2

ALL = "ALL"


def _d(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def pricing_daily_sales(daily: DataFrame, catalog_styles: DataFrame, cfg: RunConfig) -> DataFrame:
    """Daily totals of the pricing lines: days in [D-190, T] of catalog styles."""
    start = cfg.days_before(cfg.order_lookback_days)
    return daily.where(F.col("order_date").between(_d(start), _d(cfg.wall_date))).join(
        catalog_styles.select("style").distinct(), "style", "left_semi"
    )


class NoPricingLines(ValueError):
    """The pricing window holds no order lines."""


def sales_span(pricing_daily: DataFrame) -> Column:
    """Days between the first and last pricing line, as a literal (one value
    from a map-side combined min/max); fails clearly without pricing lines."""
    span = pricing_daily.select(F.datediff(F.max("order_date"), F.min("order_date")).alias("span")).first()[0]
    if span is None:
        raise NoPricingLines("no order lines of catalog styles in the pricing window")
    return F.lit(int(span))


def _age(cfg: RunConfig) -> Column:
    # Days from the line's date back to D; lines of T count as age 0.
    return F.greatest(F.datediff(_d(cfg.run_date), F.col("order_date")), F.lit(0))


def sold_within(n: Column | int, span: Column, cfg: RunConfig) -> Column:
    """Condition: the line lies in the window of ``sold(n)``."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    window = F.least(n_col, span)
    return F.col("order_date") >= F.date_sub(_d(cfg.run_date), window.cast("int"))


def _sum_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("quantity"))), F.lit(0)).cast("long")


def sold_in_windows(pricing_daily: DataFrame, catalog_styles: DataFrame, span: Column, cfg: RunConfig) -> DataFrame:
    """sold(0), sold(7), sold(14) and sold(span) over all countries per
    catalog style; a style without lines gives 0."""
    per_style = pricing_daily.groupBy("style").agg(
        _sum_if(sold_within(0, span, cfg)).alias("sold_day"),
        _sum_if(sold_within(7, span, cfg)).alias("sold_7"),
        _sum_if(sold_within(14, span, cfg)).alias("sold_14"),
        _sum_if(sold_within(span, span, cfg)).alias("sold_total"),
    )
    styles = catalog_styles.select("style").distinct()
    return styles.join(per_style, "style", "left").select(
        "style",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sold_day", "sold_7", "sold_14", "sold_total")],
    )


def sold_per_country(pricing_daily: DataFrame, span: Column, cfg: RunConfig) -> DataFrame:
    """sold(0) and sold(7) per (style, country) and per (style, 'ALL')."""
    aggs = [
        _sum_if(sold_within(0, span, cfg)).alias("sold_day"),
        _sum_if(sold_within(7, span, cfg)).alias("sold_7"),
    ]
    by_country = pricing_daily.groupBy("style", "country_code").agg(*aggs)
    overall = pricing_daily.groupBy("style").agg(*aggs).withColumn("country_code", F.lit(ALL))
    return by_country.unionByName(overall)


def sales_lookback_cube(pricing_daily: DataFrame, span: Column, cfg: RunConfig) -> DataFrame:
    """sold(n) for every n in 0..span per (style, country) and (style, 'ALL').

    Daily totals are turned into totals per age (days before D, 0 at the
    earliest); a key's rows start at its smallest age. Only the ages with sales
    are sorted and summed up; each sum then holds until the next such age.
    """
    aged = pricing_daily.withColumn("age", _age(cfg)).where(F.col("age") <= span)
    by_country = aged.groupBy("style", "country_code", "age").agg(F.sum("quantity").alias("q"))
    overall = by_country.groupBy("style", "age").agg(F.sum("q").alias("q")).withColumn("country_code", F.lit(ALL))
    per_age = by_country.unionByName(overall.select(*by_country.columns))
    w = Window.partitionBy("style", "country_code").orderBy("age")
    running = per_age.select(
        "style",
        "country_code",
        F.coalesce(F.sum("q").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).cast("long").alias("quantity"),
        F.sequence(F.col("age"), F.coalesce(F.lead("age").over(w) - 1, span.cast("int"))).alias("ages"),
    )
    return running.select("style", "country_code", F.explode("ages").alias("days"), "quantity")


def momentum(cur: Column, prev: Column) -> Column:
    """cur / prev, or max(cur, 0) when prev is 0."""
    return F.when(prev == 0, F.greatest(cur, F.lit(0)).cast("double")).otherwise(cur.cast("double") / prev.cast("double"))


def product_demand(pricing_daily: DataFrame, catalog: DataFrame, span: Column, cfg: RunConfig) -> DataFrame:
    """Week-over-week momentum per product over its styles and all countries."""
    products = catalog.select("product_name", "style").distinct()
    per_style = pricing_daily.groupBy("style").agg(
        _sum_if(sold_within(7, span, cfg)).alias("s7"), _sum_if(sold_within(14, span, cfg)).alias("s14")
    )
    per_product = (
        products.join(per_style, "style", "left")
        .groupBy("product_name")
        .agg(F.coalesce(F.sum("s7"), F.lit(0)).alias("cur"), F.coalesce(F.sum("s14"), F.lit(0)).alias("s14"))
    )
    return per_product.select(
        "product_name",
        F.col("cur").cast("long").alias("cur"),
        (F.col("s14") - F.col("cur")).cast("long").alias("prev"),
    ).withColumn("demand", momentum(F.col("cur"), F.col("prev")))


def style_demand(pricing_daily: DataFrame, catalog_styles: DataFrame, switches: DataFrame, span: Column, cfg: RunConfig) -> DataFrame:
    """Momentum per style over the countries where the style is auto-priced."""
    on = switches.where(F.col("auto_pricing") == 1).select("style", "country_code")
    lines = pricing_daily.join(on, ["style", "country_code"], "left_semi")
    per_style = lines.groupBy("style").agg(
        _sum_if(sold_within(7, span, cfg)).alias("cur"), _sum_if(sold_within(14, span, cfg)).alias("s14")
    )
    styles = catalog_styles.select("style").distinct()
    out = styles.join(per_style, "style", "left").select(
        "style",
        F.coalesce("cur", F.lit(0)).cast("long").alias("cur"),
        (F.coalesce("s14", F.lit(0)) - F.coalesce("cur", F.lit(0))).cast("long").alias("prev"),
    )
    return out.withColumn("demand", momentum(F.col("cur"), F.col("prev")))


def first_sale_date(pricing_daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Earliest pricing line per catalog product."""
    first_per_style = pricing_daily.groupBy("style").agg(F.min("order_date").alias("first_sale"))
    return (
        catalog.select("product_name", "style")
        .distinct()
        .join(first_per_style, "style", "inner")
        .groupBy("product_name")
        .agg(F.min("first_sale").alias("first_sale"))
    )


NO_FIRST_SALE = dt.date(2000, 1, 1)


def season_window(grid: DataFrame, overrides: DataFrame, first_sales: DataFrame, cfg: RunConfig) -> DataFrame:
    """Season weeks L and days since the season started per grid row.

    ``grid`` carries style, country_code, product_name and the ladder's
    season_weeks. L is a non-zero style override, else the ladder's; days is
    D - max(first sale, D - floor(7L)). Both are null without a ladder.
    """
    ov = overrides.select("style", F.col("country").alias("country_code"), F.col("season_weeks").alias("__ov"))
    g = grid.join(ov, ["style", "country_code"], "left").join(first_sales, "product_name", "left")
    has_ladder = F.col("season_weeks").isNotNull()
    length = F.when(
        has_ladder,
        F.when(F.col("__ov").isNotNull() & (F.col("__ov") != 0), F.col("__ov")).otherwise(F.col("season_weeks").cast("double")),
    )
    d = _d(cfg.run_date)
    start = F.greatest(
        F.coalesce(F.col("first_sale"), F.lit(NO_FIRST_SALE).cast("date")),
        F.date_sub(d, F.floor(F.col("season_length") * 7).cast("int")),
    )
    return (
        g.withColumn("season_length", length)
        .withColumn("days_from_season_start", F.when(has_ladder, F.datediff(d, start)))
        .drop("__ov", "first_sale")
    )


def sell_power(
    grid: DataFrame,
    pricing_daily: DataFrame,
    settings: DataFrame,
    span: Column,
    cfg: RunConfig,
) -> DataFrame:
    """Daily and weekly sell-through and sell power per grid row.

    ``grid`` carries style, country_code, item_category, season_length,
    days_from_season_start and quantity_in_inventory. Sales are per country
    when the sell-through setting is COUNTRY, else over all countries. A zero
    denominator gives 0; no ladder or no stock row gives null.
    """
    st = settings.select("country_code", "item_category", F.col("setting").alias("ST_setting"), F.col("rate_pct").alias("ST_rate_pct"))
    g = grid.withColumn("__cat", F.coalesce(F.col("item_category"), F.lit("unknown"))).join(
        st.withColumnRenamed("item_category", "__cat"), ["country_code", "__cat"], "left"
    )
    g = g.withColumn("__scope", F.when(F.col("ST_setting") == "COUNTRY", F.col("country_code")).otherwise(F.lit(ALL)))
    # Season sales need each row's own window, so they are summed from the
    # daily totals joined on style and scope (bounded by the days of a style).
    season_keys = g.select("style", "__scope", "days_from_season_start").distinct().where(
        F.col("days_from_season_start").isNotNull()
    )
    by_country = pricing_daily.select("style", "country_code", "order_date", "quantity")
    overall = pricing_daily.groupBy("style", "order_date").agg(F.sum("quantity").alias("quantity")).withColumn(
        "country_code", F.lit(ALL)
    )
    scoped = by_country.unionByName(overall).withColumnRenamed("country_code", "__scope")
    n = F.col("days_from_season_start")
    season = (
        season_keys.join(scoped, ["style", "__scope"], "inner")
        .where((n >= 0) & sold_within(n, span, cfg))
        .groupBy("style", "__scope", "days_from_season_start")
        .agg(F.sum("quantity").alias("__season"))
    )
    windows = sold_per_country(pricing_daily, span, cfg).withColumnRenamed("country_code", "__scope")
    g = g.join(windows, ["style", "__scope"], "left").join(season, ["style", "__scope", "days_from_season_start"], "left")
    season_sales = F.coalesce(F.col("__season"), F.lit(0))
    stock = F.col("quantity_in_inventory")
    denom = season_sales + stock
    usable = F.col("season_length").isNotNull() & stock.isNotNull()

    def through(sold: Column) -> Column:
        return F.when(usable, ratio_or_zero(F.coalesce(sold, F.lit(0)), denom) * 100.0)

    g = g.withColumn("sell_through_day", through(F.col("sold_day"))).withColumn(
        "sell_through_week", through(F.col("sold_7"))
    )
    g = g.withColumn("sell_power_day", F.col("sell_through_day") * F.col("season_length")).withColumn(
        "sell_power_week", F.col("sell_through_week") * F.col("season_length")
    )
    return g.drop("__cat", "__scope", "sold_day", "sold_7", "__season")


def stock_ratios(styles: DataFrame, stock: DataFrame, earlier: DataFrame, sold7: DataFrame) -> DataFrame:
    """Stock against the earlier snapshot and weekly sales against it, per style."""
    s = stock.select("style", F.col("quantity").alias("stock"))
    e = earlier.select("style", F.col("quantity").alias("earlier_stock"))
    out = styles.select("style").distinct().join(s, "style", "left").join(e, "style", "left").join(
        sold7.select("style", "sold_7"), "style", "left"
    )
    return out.select(
        "style",
        F.col("stock").cast("long").alias("stock"),
        F.col("earlier_stock").cast("long").alias("earlier_stock"),
        ratio_inf_on_zero(F.col("stock"), F.col("earlier_stock")).alias("stock_ratio"),
        ratio_inf_on_zero(F.coalesce(F.col("sold_7"), F.lit(0)), F.col("earlier_stock")).alias("sold_ratio"),
    )


def latest_purchase_cost(costs: DataFrame) -> DataFrame:
    """Last non-null unit cost per (country, style), rounded to 2 places. Of
    several costs with the last date, the highest counts."""
    rows = costs.where(F.col("unit_cost").isNotNull())
    return rows.groupBy("country_code", "style").agg(
        round2(F.max_by("unit_cost", F.struct("cost_date", "unit_cost"))).alias("purchase_price"), F.max("cost_date").alias("cost_date")
    )


def margin_gap(grid: DataFrame, costs: DataFrame, margins: DataFrame) -> DataFrame:
    """(price - cost) / price * 100 - target margin per grid row; null when an
    input is missing or the price is 0."""
    g = grid.join(costs.select("style", "country_code", "purchase_price"), ["style", "country_code"], "left").join(
        margins.select(
            "country_code",
            F.col("target_margin").alias("expected_margin"),
            F.col("use_in_country").alias("expected_margin_use_in_country"),
        ),
        "country_code",
        "left",
    )
    price = F.col("price")
    margin = F.when(
        price.isNotNull() & (price != 0) & F.col("purchase_price").isNotNull(),
        (price - F.col("purchase_price")) / price * 100.0,
    )
    return g.withColumn("diff_to_expected_margin", margin - F.col("expected_margin"))


def previous_sell_power(history: DataFrame) -> DataFrame:
    """Last non-null weekly sell power per (country, style), 2 decimals."""
    rows = history.where(F.col("sell_power_week").isNotNull())
    return rows.groupBy("country_code", "style").agg(
        round2(F.max_by("sell_power_week", F.col("run_date"))).alias("previous_sell_power")
    )


def days_since_change(history: DataFrame, countries: tuple[str, ...]) -> DataFrame:
    """Runs since the last change per style: the value of the greatest
    (run_date, country position); other countries rank below the last."""
    pos = F.lit(-1)
    for i, cc in enumerate(countries):
        pos = F.when(F.col("country_code") == cc, F.lit(i)).otherwise(pos)
    rows = history.where(F.col("last_changed_days_ago").isNotNull()).withColumn("__pos", pos)
    picked = last_by(rows.select("style", "run_date", "__pos", "last_changed_days_ago"), ["style"], ["run_date", "__pos"])
    return picked.select("style", F.col("last_changed_days_ago").cast("int").alias("last_changed_days_ago"))
