"""Base extracts: products, SKUs, hierarchy, stock, orders, ads, prices, offers.

Every function maps DataFrames to a DataFrame and is lazy. Brand and style
keys are normalised (lower-cased, stripped) on the way out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.functions import first_by, keep_last_row, norm, strip_ws
from pricecraft.functions.text import decimal_comma_number
from pricecraft.operators.joins import spread_join

COUNTRY_DISCOUNT_SUFFIX = "__discount"
COUNTRY_SWITCH_SUFFIX = "__auto_pricing"


def _lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def valid_articles(articles: DataFrame) -> DataFrame:
    """Articles with a name, a style and a brand."""
    return articles.where(F.col("brand").isNotNull() & F.col("style_id").isNotNull() & F.col("name").isNotNull())


def active_articles(articles: DataFrame) -> DataFrame:
    """Valid articles switched on in the shop."""
    return valid_articles(articles).where(F.col("active") == 1)


def product_name_expr(brand: Column, name: Column) -> Column:
    """The product name: the brand, a space, and the article name with every
    occurrence of the brand removed, stripped at both ends."""
    b = norm(brand)
    return F.concat(b, F.lit(" "), strip_ws(F.replace(norm(name), b, F.lit(""))))


def product_catalog(articles: DataFrame) -> DataFrame:
    """Distinct (brand, product_name, style) of active articles."""
    a = active_articles(articles)
    return a.select(
        norm("brand").alias("brand"),
        product_name_expr(F.col("brand"), F.col("name")).alias("product_name"),
        norm("style_id").alias("style"),
    ).distinct()


def material_map(articles: DataFrame) -> DataFrame:
    """Distinct (brand, style, material_number) of active articles; the SKU
    code is stripped but keeps its case."""
    a = active_articles(articles)
    return (
        a.select(
            norm("brand").alias("brand"),
            norm("style_id").alias("style"),
            strip_ws("material_number").alias("material_number"),
        )
        .where(F.col("material_number").isNotNull())
        .distinct()
    )


def style_hierarchy(style_master: DataFrame, articles: DataFrame) -> DataFrame:
    """Item category and group levels per style.

    The style master joins active articles on the raw brand and style id; when
    several hierarchy rows meet one style the first by the four levels wins.
    """
    keys = active_articles(articles).select("brand", "style_id").distinct()
    joined = style_master.join(keys, ["brand", "style_id"], "inner").select(
        norm("style_id").alias("style"), "item_category", "item_group0", "item_group1", "item_group2"
    )
    return first_by(joined, ["style"], ["item_category", "item_group0", "item_group1", "item_group2"])


def live_styles(articles: DataFrame) -> DataFrame:
    """Styles with shop stock, of any activity or validity."""
    return (
        articles.where((F.col("shop_stock") > 0) & F.col("style_id").isNotNull())
        .select(norm("style_id").alias("style"))
        .distinct()
    )


def nth_latest_balance_date(balances: DataFrame, n: int = 1) -> Column:
    """The n-th greatest distinct balance date of the whole table, as a
    literal, so the date filter reaches the scan.

    The distinct dates are few (one per stock snapshot): the job reads the
    date column, combines it map-side and brings back one value.
    """
    dates = balances.select("balance_date").distinct().orderBy(F.col("balance_date").desc()).offset(n - 1).limit(1)
    row = dates.first()
    return F.lit(None).cast("date") if row is None else F.lit(row[0]).cast("date")


def inventory_snapshot(balances: DataFrame, style_master: DataFrame, entity: int = 10, n: int = 1) -> DataFrame:
    """Stock per (brand, style) on the n-th latest balance date of one entity,
    over its counted warehouses. Keys unknown to the style master drop."""
    day = nth_latest_balance_date(balances, n)
    rows = balances.where(
        (F.col("balance_date") == day) & (F.col("entity_id") == entity) & (F.col("warehouse_excluded") == 0)
    ).select("style_key", "quantity", "balance_date")
    # Pre-aggregate per style key before joining the master.
    per_key = rows.groupBy("style_key", "balance_date").agg(F.sum("quantity").alias("quantity"))
    sm = style_master.select("style_key", norm("brand").alias("brand"), norm("style_id").alias("style"))
    return (
        per_key.join(sm, "style_key", "inner")
        .groupBy("brand", "style")
        .agg(F.sum("quantity").alias("quantity"), F.max("balance_date").alias("balance_date"))
    )


def stock_per_style(snapshot: DataFrame) -> DataFrame:
    """Stock per style (summed over brand spellings that normalise apart)."""
    return snapshot.groupBy("style").agg(F.sum("quantity").alias("quantity"))


def current_fx_rates(fx_daily: DataFrame) -> DataFrame:
    """Units of each currency per EUR from the latest daily rate; EUR is 1."""
    latest = first_by(
        fx_daily.select("currency", "rate_date", "rate_to_eur").withColumn("__neg", -F.unix_date("rate_date")),
        ["currency"],
        ["__neg"],
    )
    rates = latest.select("currency", (F.lit(1.0) / F.col("rate_to_eur")).alias("rate"), "rate_date")
    eur = rates.sparkSession.createDataFrame([("EUR", 1.0, None)], "currency string, rate double, rate_date date")
    missing_eur = eur.join(rates.select("currency"), "currency", "left_anti")
    return rates.unionByName(missing_eur)


ITEM_COLUMNS = ("order_id", "ean", "quantity", "net_amount", "line_no")


def country_of_office(office: str) -> Column:
    """The country that a sales office's name ends in; 'NA' without an office."""
    return F.when(F.col(office).isNull(), F.lit("NA")).otherwise(F.upper(F.right(strip_ws(office), F.lit(2))))


def web_shop_items(headers: DataFrame, items: DataFrame, cfg: RunConfig, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """The items of the web shop's orders of a period, with the order's date,
    country and currency. Identical rows count once.

    The headers are filtered first. Repeated rows of either table go after the join:
    Spark can then send few headers to every task, or drop other orders' items
    before they are shuffled, and one shuffle by order serves both steps.
    """
    start = start or cfg.order_history_start
    end = end or cfg.wall_date
    orders = headers.where(
        (F.col("sales_org") == cfg.sales_org)
        & (F.col("channel") == cfg.channel)
        & F.col("order_date").between(_lit_date(start), _lit_date(end))
    ).select("order_id", "order_date", country_of_office("sales_office").alias("country_code"), F.upper("currency").alias("currency"))
    return items.select(*ITEM_COLUMNS).join(orders, "order_id").dropDuplicates()


def order_lines(
    headers: DataFrame,
    items: DataFrame,
    articles: DataFrame,
    fx_daily: DataFrame,
    cfg: RunConfig,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Web-shop order lines of valid articles with EUR unit price and country.

    Identical rows count once. The lines of a best-selling EAN meet their article
    in many tasks. The daily rates are a fixed-size table and join by broadcast.
    """
    arts = valid_articles(articles).select(
        "ean", norm("brand").alias("brand"), norm("style_id").alias("style")
    )
    fx = F.broadcast(
        fx_daily.select(F.col("rate_date").alias("order_date"), "currency", "rate_to_eur").dropDuplicates(
            ["order_date", "currency"]
        )
    )
    sold = web_shop_items(headers, items, cfg, start, end)
    lines = spread_join(sold, arts, "ean", ["order_id", "line_no"], items).join(fx, ["order_date", "currency"], "left")
    rate = F.coalesce(F.col("rate_to_eur"), F.lit(1.0))
    unit_price = F.when(
        (F.col("quantity") == 0) | F.col("net_amount").isNull(), F.lit(None).cast("double")
    ).otherwise(F.col("net_amount") * rate / F.col("quantity"))
    return lines.select(
        "order_id",
        "order_date",
        "country_code",
        "ean",
        "brand",
        "style",
        "quantity",
        unit_price.alias("unit_price"),
    )


def daily_style_sales(
    headers: DataFrame,
    items: DataFrame,
    articles: DataFrame,
    cfg: RunConfig,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Units per (order_date, country_code, style), over the order lines.

    Quantities are summed per (day, country, EAN) before the article join: a
    best-selling EAN then reaches the join as one row per day and country
    instead of one row per order line.
    """
    per_ean = (
        web_shop_items(headers, items, cfg, start, end)
        .groupBy("order_date", "country_code", "ean")
        .agg(F.sum("quantity").alias("quantity"))
    )
    arts = valid_articles(articles).select("ean", norm("style_id").alias("style"))
    return (
        per_ean.join(arts, "ean", "inner")
        .groupBy("order_date", "country_code", "style")
        .agg(F.sum("quantity").alias("quantity"))
    )


def ads_daily(
    ads: DataFrame, articles: DataFrame, cfg: RunConfig, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Impressions, clicks and cost per (day, country, brand, style) of our
    own ad accounts. Rows are summed per (day, country, SKU) before the
    article join."""
    start = start or cfg.wall_date - dt.timedelta(days=3)
    end = end or cfg.wall_date
    rows = ads.where(
        F.col("ad_date").between(_lit_date(start), _lit_date(end)) & F.col("account_name").contains(cfg.shop_token)
    ).select(
        "ad_date",
        F.upper(F.right(F.col("account_name"), F.lit(2))).alias("country_code"),
        strip_ws("material_number").alias("material_number"),
        "impressions",
        "clicks",
        "cost",
    )
    per_sku = rows.groupBy("ad_date", "country_code", "material_number").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost")
    )
    arts = articles.select(
        strip_ws("material_number").alias("material_number"), norm("brand").alias("brand"), norm("style_id").alias("style")
    )
    joined = per_sku.join(arts, "material_number", "inner")
    return joined.groupBy("ad_date", "country_code", "brand", "style").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost")
    )


def current_prices(price_list: DataFrame) -> DataFrame:
    """Rows with both prices set and non-zero; style normalised, currency upper."""
    return price_list.where(
        F.col("sale_price").isNotNull()
        & F.col("list_price").isNotNull()
        & (F.col("sale_price") != 0)
        & (F.col("list_price") != 0)
    ).select(
        norm("style").alias("style"),
        "country_code",
        F.upper(strip_ws("currency")).alias("currency"),
        "sale_price",
        "list_price",
    )


def require_rates(rates: DataFrame, currencies: tuple[str, ...] = ("CHF", "GBP")) -> None:
    """Fail clearly when a needed currency has no current rate.

    The rate table is fixed-size (one row per currency), so the check reads a
    handful of rows.
    """
    present = {r["currency"] for r in rates.where(F.col("currency").isin(list(currencies))).select("currency").collect()}
    missing = sorted(set(currencies) - present)
    if missing:
        raise ValueError(f"no current exchange rate for {', '.join(missing)}; prices in it cannot be converted")


def prices_in_eur(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Current and base price in EUR per (style, country); unknown
    currencies drop; the first row by currency and prices wins."""
    joined = prices.join(F.broadcast(rates.select("currency", "rate")), "currency", "inner").select(
        "style",
        "country_code",
        "currency",
        "sale_price",
        "list_price",
        (F.col("sale_price") / F.col("rate")).alias("price"),
        (F.col("list_price") / F.col("rate")).alias("base_price"),
    )
    first = first_by(joined, ["style", "country_code"], ["currency", "sale_price", "list_price"])
    return first.select(
        "style", "country_code", "price", "base_price", F.col("sale_price").alias("price_original_currency")
    )


def manual_list_prices(sheet_rows: DataFrame) -> DataFrame:
    """Manual EUR list price per material number (decimal comma), last row wins."""
    rows = sheet_rows.select(
        strip_ws("material_number").alias("material_number"),
        decimal_comma_number("list_price_eur").alias("list_price_eur"),
        "row_no",
    ).where(F.col("material_number").isNotNull() & F.col("list_price_eur").isNotNull())
    return keep_last_row(rows, ["material_number"]).select("material_number", "list_price_eur")


def override_base_price(prices: DataFrame, manual: DataFrame, materials: DataFrame) -> DataFrame:
    """A manual EUR list price on any SKU of a style replaces the style's base
    price in every country; the smallest material number's price wins."""
    per_style = first_by(
        manual.join(materials.select("style", "material_number"), "material_number", "inner").select(
            "style", "material_number", "list_price_eur"
        ),
        ["style"],
        ["material_number"],
    ).select("style", F.col("list_price_eur").alias("__manual"))
    return prices.join(per_style, "style", "left").select(
        "style",
        "country_code",
        "price",
        F.coalesce(F.col("__manual"), F.col("base_price")).alias("base_price"),
        "price_original_currency",
    )


SCORE_COLUMNS = ("query_in_link", "name_in_link", "style_in_link", "query_in_title", "name_in_title", "style_in_title")


def competitor_offers(
    scraped: DataFrame,
    cfg: RunConfig,
    start: dt.date | None = None,
    end: dt.date | None = None,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Recent offers where some match score is above the threshold; rows with
    a null output column drop."""
    start = start or cfg.wall_date - dt.timedelta(days=cfg.offer_lookback_days)
    end = end or cfg.wall_date
    best = F.greatest(*[F.col(c) for c in SCORE_COLUMNS])
    out_cols = ["scrape_date", "country_code", "brand", "style", "currency", "price", "seller", "url"]
    rows = scraped.where(
        F.col("scrape_date").between(_lit_date(start), _lit_date(end)) & (best > F.lit(cfg.offer_match_threshold))
    ).select(
        "scrape_date",
        F.upper("country_code").alias("country_code"),
        "brand",
        "style",
        F.upper("currency").alias("currency"),
        "price",
        F.lower("seller").alias("seller"),
        F.col("link").alias("url"),
        *extra_columns,
    )
    return rows.dropna(subset=out_cols)


def latest_catalog(snapshot: DataFrame, countries: tuple[str, ...]) -> DataFrame:
    """Rows of the newest snapshot; 'None' and blank discounts become null."""
    # The newest version as a literal, so the filter reaches the scan (and
    # prunes partitions of a versioned store).
    newest = F.lit(snapshot.select(F.max("snapshot_ts")).first()[0]).cast("timestamp")
    cols = []
    for c in snapshot.columns:
        if c.endswith(COUNTRY_DISCOUNT_SUFFIX):
            v = strip_ws(c)
            cols.append(F.when((v == "") | (v == "None"), F.lit(None).cast("string")).otherwise(v).alias(c))
        else:
            cols.append(F.col(c))
    return snapshot.where(F.col("snapshot_ts") == newest).select(*cols)
