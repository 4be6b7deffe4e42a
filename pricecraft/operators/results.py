"""What pricing achieved: margins earned, units sold around price changes, demand
against price, advertising against revenue, and our place among competitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.functions import is_finite, nan_to_null, norm, round2, round_to, strip_ws
from pricecraft.operators.joins import latest_as_of

CLOSE = 0.005  # prices less than half a cent apart are equal
NO_SPREAD = 1e-12  # a sum of squares below this counts as none


def total(c: str | Column) -> Column:
    """The sum, 0 where there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0))


def realised_margin(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Gross margin per brand and country, each sale against the purchase cost of its day.

    The cost of a sale is the latest one of its country and style that is not dated
    after it; of several on one date, the highest. A later cost so never changes the
    margin of an earlier sale. Lines are summed per day and style first, so a
    best-seller meets its costs as one row a day. Units without a known cost count in
    ``uncosted_units`` and not in revenue and cost.
    """
    known = costs.where(F.col("unit_cost").isNotNull() & ~F.isnan("unit_cost"))
    valid_from = known.groupBy("country_code", norm("style").alias("style"), F.col("cost_date").alias("order_date")).agg(
        F.max("unit_cost").alias("unit_cost")
    )
    sold = lines.where(nan_to_null("unit_price").isNotNull())
    daily = sold.groupBy("brand", "country_code", "style", "order_date").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")
    )
    costed = latest_as_of(daily, valid_from, ["country_code", "style"], "order_date", "unit_cost")
    has_cost = F.col("unit_cost").isNotNull()
    sums = costed.groupBy("brand", "country_code").agg(
        F.sum("units").alias("units"),
        total(F.when(~has_cost, F.col("units"))).alias("uncosted_units"),
        round2(total(F.when(has_cost, F.col("revenue")))).alias("revenue"),
        round_to(total(F.when(has_cost, F.col("units") * F.col("unit_cost"))), 3).alias("cost"),
    )
    margin = (F.col("revenue") - F.col("cost")) / F.col("revenue") * 100.0
    return sums.withColumn("margin_pct", F.when(F.col("revenue") != 0, margin))


def price_change_impact(history: DataFrame, daily_sales: DataFrame, cfg: RunConfig, days: int = 3) -> DataFrame:
    """Units sold in the ``days`` before each price change and in as many from it on.

    A change is a night whose local price differs from that of the last night known
    before it, however long ago. Changes and daily sales are sorted together once per
    country and style; each change then sums the days around it, so sales are shuffled
    once whatever the number of changes. Changes whose later days aren't over yet are
    left out.
    """
    night = Window.partitionBy("country_code", "style").orderBy("run_date")
    new = F.col("price_original_currency")
    priced = history.where(nan_to_null(new).isNotNull()).select("run_date", "country_code", "style", new.alias("new_price"), F.lag(new).over(night).alias("old_price"))
    changes = priced.where(F.col("old_price") != F.col("new_price")).where(F.date_add("run_date", days - 1) <= F.lit(cfg.wall_date))
    events = changes.select(F.col("run_date").alias("day"), "country_code", norm("style").alias("key"), "style", "old_price", "new_price")
    sales = daily_sales.select(F.col("order_date").alias("day"), "country_code", F.col("style").alias("key"), "quantity")
    both = events.unionByName(sales, allowMissingColumns=True).withColumn("n", F.unix_date("day"))
    by_day = Window.partitionBy("country_code", "key").orderBy("n")
    summed = both.withColumns(
        {
            "units_before": F.coalesce(F.sum("quantity").over(by_day.rangeBetween(-days, -1)), F.lit(0)),
            "units_after": F.coalesce(F.sum("quantity").over(by_day.rangeBetween(0, days - 1)), F.lit(0)),
        }
    )
    change = (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100.0
    return summed.where(F.col("new_price").isNotNull()).select(
        F.col("day").alias("change_date"),
        "country_code",
        "style",
        "old_price",
        "new_price",
        F.when(F.col("old_price") != 0, change).alias("change_pct"),
        "units_before",
        "units_after",
    )


def price_elasticity(lines: DataFrame, cfg: RunConfig) -> DataFrame:
    """How strongly weekly units react to the selling price, per brand and country.

    Each brand, style and country has a series of weeks, counted back from the end of
    the period. Log units are fitted to log prices within the series, so that dear and
    cheap styles aren't compared with each other; a brand's slope and fit come from the
    sums over all its series. A series without price changes adds nothing.
    """
    sold = lines.where((F.col("quantity") > 0) & is_finite(F.col("unit_price")) & (F.col("unit_price") > 0))
    week = F.floor(F.datediff(F.lit(cfg.wall_date), "order_date") / 7)
    series = ["brand", "style", "country_code"]
    weekly = sold.groupBy(*series, week.alias("week")).agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")
    )
    x, y = F.log(F.col("revenue") / F.col("units")), F.log("units")
    spread = weekly.groupBy(*series).agg(
        F.count("*").alias("weeks"), F.regr_sxx(y, x).alias("xx"), F.regr_syy(y, x).alias("yy"), F.regr_sxy(y, x).alias("xy")
    )
    sums = spread.groupBy("brand", "country_code").agg(
        F.sum("xx").alias("xx"), F.sum("yy").alias("yy"), F.sum("xy").alias("xy"), F.count("*").alias("series"), F.sum("weeks").alias("weeks")
    )
    xx, yy, xy = F.col("xx"), F.col("yy"), F.col("xy")
    return sums.select(
        "brand",
        "country_code",
        F.when(xx >= NO_SPREAD, F.when(yy >= NO_SPREAD, xy / xx).otherwise(0.0)).alias("elasticity"),
        F.when((xx >= NO_SPREAD) & (yy >= NO_SPREAD), xy * xy / (xx * yy)).alias("r_squared"),
        "series",
        "weeks",
    )


def ad_return(ads: DataFrame, lines: DataFrame) -> DataFrame:
    """Advertising cost beside the revenue of the same period, per country, brand and
    style. What only one side has keeps its row, with 0 for the other."""
    key = ["country_code", "brand", "style"]
    spent = ads.groupBy(*key).agg(F.sum("clicks").alias("clicks"), F.sum(nan_to_null("cost")).alias("ad_cost"))
    revenue = F.col("quantity") * nan_to_null("unit_price")
    earned = lines.groupBy(*key).agg(F.sum("quantity").alias("units"), F.sum(revenue).alias("revenue"))
    sums = spent.unionByName(earned, allowMissingColumns=True).groupBy(*key).agg(
        total("clicks").alias("clicks"),
        round2(total("ad_cost")).alias("ad_cost"),
        total("units").alias("units"),
        round2(total("revenue")).alias("revenue"),
    )
    return sums.withColumn("ad_cost_pct", F.when(F.col("revenue") > 0, F.col("ad_cost") / F.col("revenue") * 100.0))


def elements(text: str, form: str) -> Column:
    """The elements of a list written as text, or null where the text isn't a list or
    an element doesn't have the given ``form``."""
    inner = strip_ws(F.regexp_extract(text, r"(?s)^\s*\[(.*)\]\s*$", 1))
    parts = F.transform(F.split(inner, ","), strip_ws)
    found = F.when(inner == "", F.array().cast("array<string>")).when(F.forall(parts, lambda e: e.rlike(form)), parts)
    return F.when(F.col(text).rlike(r"(?s)^\s*\[.*\]\s*$"), found)


def price_position(history: DataFrame) -> DataFrame:
    """Where our prices stood against the important competitors' each night, per
    country and brand.

    ``history`` keeps the competitors' prices and stock as lists written as text. A
    row's rival is the cheapest offer in stock. Rows whose lists can't be read, or
    differ in length, are counted as ``unreadable``, those without a rival as ``alone``.
    """
    prices, stock = elements("important_prices", r"^[0-9]+(\.[0-9]+)?$"), elements("important_in_stock", "^(True|False)$")
    rows = history.where(F.col("price") > 0).where(~F.isnan("price")).withColumns({"prices": prices, "stock": stock})
    readable = F.coalesce(F.size("prices") == F.size("stock"), F.lit(False)) & F.col("prices").isNotNull() & F.col("stock").isNotNull()
    in_stock = F.zip_with("prices", "stock", lambda p, s: F.when(s == "True", p.try_cast("double")))
    rows = rows.withColumn("readable", readable).withColumn(
        "rival", F.when(F.col("readable"), F.array_min(F.filter(in_stock, lambda p: p > 0)))
    )
    price, rival = F.col("price"), F.col("rival")
    return rows.groupBy("run_date", "country_code", "brand").agg(
        F.count_if(price < rival).alias("cheaper"),
        F.count_if(price == rival).alias("equal"),
        F.count_if(price > rival).alias("dearer"),
        F.count_if(F.col("readable") & rival.isNull()).alias("alone"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.avg(price / rival * 100.0).alias("price_index"),
    )


def unapplied_prices(history: DataFrame) -> DataFrame:
    """Published prices that the shop didn't charge when the next run began.

    The next run is the next night known for the country and style, whether or not it
    published anything. ``status`` tells whether the shop then had no price, still the
    old one or another one. Prices are in local currency.
    """
    night = Window.partitionBy("country_code", "style").orderBy("run_date")
    rows = history.select(
        "run_date", "country_code", "style", "brand",
        nan_to_null("price_original_currency").alias("old_price"),
        nan_to_null("published_price").alias("published_price"),
    )
    rows = rows.withColumns({"next_date": F.lead("run_date").over(night), "next_price": F.lead("old_price").over(night)})
    same = lambda a, b: F.coalesce(F.abs(F.col(a) - F.col(b)) < CLOSE, F.lit(False))
    status = F.when(F.col("next_price").isNull(), "no_price").when(same("next_price", "old_price"), "unchanged").otherwise("other")
    late = rows.where(F.col("published_price").isNotNull() & F.col("next_date").isNotNull() & ~same("next_price", "published_price"))
    return late.withColumn("status", status)
