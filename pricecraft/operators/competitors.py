"""Competitor intelligence: own-shop and important-competitor flags, EUR
conversion, the latest offer per link, plausibility and per-style summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.functions import norm, round2, strip_ws
from pricecraft.functions.fuzzy import blank_non_word, partial_token_score, token_set_score
from pricecraft.operators.joins import containing_join

OFFER_COLUMNS = ["scrape_date", "country_code", "brand", "style", "currency", "price", "seller", "url"]


def flag_own_shop(offers: DataFrame, tokens: tuple[str, ...]) -> DataFrame:
    """is_own: some token is a case-sensitive substring of the link or seller."""
    cond = F.lit(False)
    for t in tokens:
        cond = cond | F.col("url").contains(t) | F.col("seller").contains(t)
    return offers.withColumn("is_own", F.coalesce(cond, F.lit(False)))


def important_sellers(offers: DataFrame, competitors: DataFrame, threshold: float) -> DataFrame:
    """(country_code, seller, is_important) for every distinct seller.

    Sellers and competitor sites are both short lists per country, so the
    distinct pairs are scored once, not once per offer. The site list is a
    settings sheet and joins by broadcast on country.
    """
    sellers = offers.select("country_code", "seller").distinct()
    pairs = sellers.join(F.broadcast(competitors), "country_code", "inner").withColumn(
        "__score", partial_token_score(F.col("site"), F.col("seller"))
    )
    hits = pairs.groupBy("country_code", "seller").agg(F.bool_or(F.col("__score") > threshold).alias("is_important"))
    return sellers.join(hits, ["country_code", "seller"], "left").select(
        "country_code", "seller", F.coalesce("is_important", F.lit(False)).alias("is_important")
    )


def flag_important_competitors(offers: DataFrame, competitors: DataFrame, threshold: float = 90.0) -> DataFrame:
    """is_important: a relevant site of the same country scores above the
    threshold against the seller."""
    flags = important_sellers(offers, competitors, threshold)
    return offers.join(flags, ["country_code", "seller"], "left").select(
        *offers.columns, F.coalesce("is_important", F.lit(False)).alias("is_important")
    )


def offers_in_eur(offers: DataFrame, countries: tuple[tuple[str, str], ...], rates: DataFrame, row_currency: bool = False) -> DataFrame:
    """EUR price of each offer by the rate of its country's currency, 2
    decimals; offers of other countries drop, a blank currency becomes the
    country's."""
    spark = offers.sparkSession
    cc = spark.createDataFrame(list(countries), "country_code string, __ccy string")
    o = offers.join(F.broadcast(cc), "country_code", "inner")
    o = o.withColumn("currency", F.when(strip_ws("currency") == "", F.col("__ccy")).otherwise(F.col("currency")))
    conv = F.col("currency") if row_currency else F.col("__ccy")
    r = F.broadcast(rates.select(F.col("currency").alias("__rc"), F.col("rate").alias("__rate")))
    o = o.join(r, conv == F.col("__rc"), "left")
    return o.select(*offers.columns, round2(F.col("price") / F.col("__rate")).alias("price_eur"))


def latest_offers(offers: DataFrame) -> DataFrame:
    """The latest offer per link: greatest date, ties by EUR price, seller and
    country ascending. Runs before any plausibility filter."""
    rank = F.struct(
        (-F.unix_date("scrape_date")).alias("d"),
        F.col("price_eur").isNotNull().alias("pn"),
        F.col("price_eur").alias("p"),
        F.col("seller").isNotNull().alias("sn"),
        F.col("seller").alias("s"),
        F.col("country_code").isNotNull().alias("cn"),
        F.col("country_code").alias("c"),
    )
    rest = [c for c in offers.columns if c != "url"]
    picked = offers.groupBy("url").agg(F.min_by(F.struct(*rest), rank).alias("__o"))
    return picked.select(*[F.col(f"__o.{c}").alias(c) if c != "url" else F.col("url") for c in offers.columns])


def with_plausible_price(offers: DataFrame, prices: DataFrame, cfg: RunConfig) -> DataFrame:
    """Offers whose EUR price is plausible against our base price B, which is added:
    0.5 B < price <= 2 B, or min < price <= max without a base price."""
    o = offers.withColumn("__style", norm("style"))
    p = prices.select(F.col("style").alias("__style"), "country_code", "base_price")
    o = o.join(p, ["__style", "country_code"], "left")
    b = F.col("base_price")
    x = F.col("price_eur")
    keep = F.when(b.isNotNull(), (x > b * 0.5) & (x <= b * 2.0)).otherwise(
        (x > F.lit(cfg.min_offer_price)) & (x <= F.lit(cfg.max_offer_price))
    )
    return o.where(keep).select(*offers.columns, "base_price")


def plausible_offers(latest: DataFrame, prices: DataFrame, cfg: RunConfig) -> DataFrame:
    """Latest offers that are not ours, at a plausible price.

    Only the latest offer itself decides whether it is ours: an older listing of
    ours on the same link does not hide a rival's."""
    rivals = flag_own_shop(latest, cfg.own_shop_tokens).where("not is_own").drop("is_own")
    return with_plausible_price(rivals, prices, cfg)


def competitor_price_trend(offers: DataFrame) -> DataFrame:
    """How the cheapest offer's EUR price moved, per style and country.

    A day's price is its least one. Days without an offer are skipped. ``change_pct``
    compares the last day with the first, so it is 0 for a single day.
    """
    daily = offers.groupBy(norm("style").alias("style"), "country_code", "scrape_date").agg(F.min("price_eur").alias("price"))
    trend = daily.groupBy("style", "country_code").agg(
        F.count("*").alias("scrape_days"),
        F.min("scrape_date").alias("first_date"),
        F.max("scrape_date").alias("last_date"),
        F.min_by("price", "scrape_date").alias("first_price"),
        F.max_by("price", "scrape_date").alias("last_price"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )
    return trend.withColumn("change_pct", (F.col("last_price") - F.col("first_price")) / F.col("first_price") * 100.0)


def scrape_coverage(watched: DataFrame, scraped: DataFrame, offers: DataFrame, plausible: DataFrame, cfg: RunConfig) -> DataFrame:
    """What scraping brought for each watched style and country.

    ``status`` is the furthest that any of its offers came: 'priced' (a plausible
    competitor price), 'rejected' (a rival's offer, but no plausible latest price),
    'own_shop' (only our own listings), 'no_match' (recent offers of other products),
    'stale' (only older ones), or 'not_scraped'. Offers belong to a style by its name
    alone, whatever their brand.
    """
    key = [norm("style").alias("style"), F.upper("country_code").alias("country_code")]
    recent = F.date_sub(F.lit(cfg.wall_date), cfg.offer_lookback_days)
    seen = scraped.where(F.col("scrape_date") <= F.lit(cfg.wall_date)).groupBy(*key).agg(F.max("scrape_date").alias("last_scraped"))
    matched = flag_own_shop(offers, cfg.own_shop_tokens).groupBy(*key).agg(F.bool_and("is_own").alias("all_ours"))
    priced = plausible.groupBy(*key).agg(F.count_distinct("seller").alias("sellers"), F.min("price_eur").alias("lowest_price"))
    out = watched.join(seen, ["style", "country_code"], "left").join(matched, ["style", "country_code"], "left").join(priced, ["style", "country_code"], "left")
    status = (
        F.when(F.col("sellers").isNotNull(), "priced")
        .when(~F.col("all_ours"), "rejected")
        .when(F.col("all_ours"), "own_shop")
        .when(F.col("last_scraped") >= recent, "no_match")
        .when(F.col("last_scraped").isNotNull(), "stale")
        .otherwise("not_scraped")
    )
    return out.select(*watched.columns, status.alias("status"), F.coalesce("sellers", F.lit(0)).alias("sellers"), "lowest_price", "last_scraped")


def offers_with_product(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Offers on catalog styles, with the product name; styles are compared in
    lower case without outer spaces."""
    names = catalog.select(norm("style").alias("style"), "product_name").distinct()
    return offers.withColumn("style", norm("style")).join(names, "style")


def competitor_summary(offers: DataFrame, key: str = "style", stock_signals: bool = True) -> DataFrame:
    """Counts and aligned lists per (key, country): all offers and important
    offers, ordered by link.

    ``offers`` carries url, seller, price_eur, is_important and optionally
    in_stock and change_day. The per-group list is bounded by the links
    scraped for one style in one country.
    """
    has_stock = "in_stock" in offers.columns and stock_signals
    has_change = "change_day" in offers.columns and stock_signals
    o = offers.withColumn("__key", norm(key) if key == "style" else F.col(key))
    entry = F.struct(
        F.col("url").alias("url"),
        F.col("seller").alias("seller"),
        F.col("price_eur").alias("price"),
        (F.coalesce(F.col("in_stock"), F.lit(1)) if has_stock else F.lit(1)).cast("int").alias("in_stock"),
        (F.coalesce(F.col("change_day"), F.lit(0.0)) if has_change else F.lit(0.0)).cast("double").alias("change"),
        F.col("is_important").alias("imp"),
    )
    grouped = o.groupBy("__key", "country_code").agg(F.array_sort(F.collect_list(entry)).alias("__all"))
    imp = F.filter(F.col("__all"), lambda e: e["imp"])

    def lists(arr: Column, suffix: str) -> list[Column]:
        shops = F.array_sort(F.array_distinct(F.transform(arr, lambda e: e["seller"])))
        return [
            F.size(shops).cast("long").alias(f"count_{suffix}"),
            shops.alias(f"shops_{suffix}"),
            F.transform(arr, lambda e: e["url"]).alias(f"links_{suffix}"),
            F.transform(arr, lambda e: e["price"]).alias(f"prices_{suffix}"),
            F.transform(arr, lambda e: e["in_stock"]).alias(f"in_stock_{suffix}"),
            F.transform(arr, lambda e: e["change"]).alias(f"change_{suffix}"),
        ]

    return grouped.select(
        F.col("__key").alias(key), "country_code", *lists(F.col("__all"), "all"), *lists(imp, "important")
    )


SUMMARY_FIELDS = ("count", "shops", "links", "prices", "in_stock", "change")
SUMMARY_TYPES = {
    "count": "bigint",
    "shops": "array<string>",
    "links": "array<string>",
    "prices": "array<double>",
    "in_stock": "array<int>",
    "change": "array<double>",
}


def attach_competitors(grid: DataFrame, summary: DataFrame, key: str, prefix: str) -> DataFrame:
    """Summary columns on every grid row under ``prefix``; a miss gives 0 and
    empty lists, never null."""
    renamed = [F.col(key), F.col("country_code")]
    for scope in ("all", "important"):
        for f in SUMMARY_FIELDS:
            renamed.append(F.col(f"{f}_{scope}").alias(f"__{f}_{scope}"))
    g = grid.join(summary.select(*renamed), [key, "country_code"], "left")
    out = []
    for scope in ("all", "important"):
        for f in SUMMARY_FIELDS:
            src = F.col(f"__{f}_{scope}")
            empty = F.lit(0).cast("bigint") if f == "count" else F.array().cast(SUMMARY_TYPES[f])
            out.append(F.coalesce(src, empty).alias(f"{prefix}_{f}_{scope}"))
    return g.select(*grid.columns, *out)


def match_search_results(results: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Results whose link or title matches the search query by token-set
    similarity above the threshold (non-word characters blanked first)."""
    q = blank_non_word(F.col("search_query"))
    link_score = token_set_score(q, blank_non_word(F.col("link")))
    title_score = token_set_score(q, blank_non_word(F.col("title")))
    scored = results.withColumn("link_score", link_score).withColumn("title_score", title_score)
    return scored.where((F.col("link_score") > threshold) | (F.col("title_score") > threshold))


def tag_brands(names: DataFrame, brands: DataFrame) -> DataFrame:
    """The first known brand (in ascending order) contained in each name,
    else the name's first word once 'wmns' is removed; capitalised.

    Names and brands meet on an index of text pieces, and the least brand per name
    is kept.
    """
    n = names.where(F.col("name").isNotNull()).select("name").distinct().withColumn("__lname", F.lower("name"))
    b = brands.where(F.col("brand").isNotNull()).select(norm("brand").alias("brand")).distinct().where(F.col("brand") != "")
    hits = (
        containing_join(n, "__lname", b, "brand")
        .groupBy("name")
        .agg(F.min("brand").alias("__brand"))
    )
    first_word = F.split(strip_ws(F.regexp_replace(F.col("name"), r"(?i)wmns", "")), " ").getItem(0)
    tag = F.coalesce(F.col("__brand"), first_word)
    cap = F.concat(F.upper(F.substring(tag, 1, 1)), F.lower(F.substring(tag, 2, 1 << 30)))
    return n.join(hits, "name", "left").select("name", cap.alias("brand_tag"))
