"""Merchant settings: competitor sites, discount ladders and ranges, sell-through,
season overrides, margins, undercut targets, group rules and per-style
catalog settings.

Settings sheets are small tables edited by hand; rows later in a sheet win
where the sheet says so ("keep last"), which is why every sheet row carries
its ``row_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.config import COUNTRIES, RANGE_CATEGORIES
from pricecraft.functions import first_by, keep_first_row, keep_last_row, last_by, norm, to_number
from pricecraft.functions.text import to_whole_number
from pricecraft.operators.extracts import COUNTRY_DISCOUNT_SUFFIX, COUNTRY_SWITCH_SUFFIX
from pricecraft.sources.settings import multi_sheet_rows, sheet_long, sheet_rows

LEVELS = ("level_1", "level_2", "level_3", "level_4", "level_5")


def site_name(c) -> F.Column:
    """A competitor site's name: lower-cased, scheme and 'www' removed, split
    on dots, the second-last piece (or the only one)."""
    s = F.lower(c)
    for token in ("https:", "http:", "//", "www"):
        s = F.replace(s, F.lit(token), F.lit(""))
    parts = F.split(s, r"\.", -1)
    return F.when(F.size(parts) == 1, parts.getItem(0)).otherwise(F.element_at(parts, -2))


def relevant_competitors(clean: DataFrame) -> DataFrame:
    """(country_code, site) of the competitors that matter per country."""
    cells = sheet_long(clean, "relevant_competitors").where(F.col("cell_value").isNotNull())
    return cells.select(
        F.upper("column_name").alias("country_code"), site_name(F.col("cell_value")).alias("site")
    ).distinct()


# Top-level domains that name a country, and the two that are mapped apart:
# '.com' stands for the whole EU and '.uk' for GB.
SITE_DOMAINS = (".cz .sk .de .es .fr .ro .hu .it .at .hr .nl .be .dk .se .ie .pl .pt .fi .si .bg .gr .no .ch").split()
SPECIAL_DOMAINS = {".com": "EU", ".uk": "GB"}


def tag_site_country(clean: DataFrame) -> DataFrame:
    """Country of each competitor site entry from its last dot onward."""
    spark = clean.sparkSession
    mapping = [(d, d[1:].upper()) for d in SITE_DOMAINS] + list(SPECIAL_DOMAINS.items())
    lookup = spark.createDataFrame(mapping, "suffix string, site_country string")
    sites = (
        sheet_long(clean, "relevant_competitors")
        .where(F.col("cell_value").isNotNull())
        .select(F.col("cell_value").alias("site"))
        .distinct()
    )
    suffix = F.lower(F.regexp_extract("site", r"(\.[^.]*)$", 1))
    tagged = sites.withColumn("suffix", F.when(suffix == "", F.lit(None)).otherwise(suffix))
    return tagged.join(F.broadcast(lookup), "suffix", "left").select(
        "site", F.coalesce("site_country", F.lit("NOT FOUND")).alias("site_country")
    )


def _ladder_values(df: DataFrame) -> DataFrame:
    weeks = to_number("season_weeks")
    out = df.withColumn("__weeks", weeks)
    for lv in LEVELS:
        out = out.withColumn(f"__{lv}", to_number(lv))
    complete = F.col("__weeks").isNotNull()
    for lv in LEVELS:
        complete = complete & F.col(f"__{lv}").isNotNull()
    return out.where(complete).select(
        *[c for c in df.columns if c not in ("season_weeks", "row_no", *LEVELS)],
        F.col("__weeks").cast("int").alias("season_weeks"),
        *[(F.col(f"__{lv}") / 100.0).alias(lv) for lv in LEVELS],
    )


def discount_ladders(clean: DataFrame) -> DataFrame:
    """Season weeks and five markdown levels per (category, brand, country)."""
    rows = multi_sheet_rows(clean, "__discount_levels", ["brand", "country", "season_weeks", *LEVELS])
    rows = rows.select(
        F.col("sheet_prefix").alias("category"), norm("brand").alias("brand"), "country", "season_weeks", *LEVELS, "row_no"
    )
    last = keep_last_row(rows, ["category", "brand", "country"])
    return _ladder_values(last).select("category", "brand", "country", "season_weeks", *LEVELS)


def ladder_overrides(clean: DataFrame) -> DataFrame:
    """Ladders per (category, brand, country, item_category) that override
    the brand ladder for one item category."""
    rows = sheet_rows(
        clean, "discount_level_overrides", ["category", "brand", "country", "item_category", "season_weeks", *LEVELS]
    ).withColumn("brand", norm("brand"))
    last = keep_last_row(rows, ["category", "brand", "country", "item_category"])
    return _ladder_values(last).select("category", "brand", "country", "item_category", "season_weeks", *LEVELS)


def brand_discounts(clean: DataFrame) -> DataFrame:
    """Max discount per (brand, country) for the IMP regime; blanks count 0."""
    long = sheet_long(clean, "brand_max_discounts")
    brands = (
        long.where(F.col("column_name") == "brand")
        .select("row_no", norm("cell_value").alias("brand"))
        .where(F.col("brand").isNotNull())
    )
    last_rows = keep_last_row(brands, ["brand"])
    values = long.where(F.col("column_name").endswith("__max_discount")).select(
        "row_no",
        F.substring_index("column_name", "__", 1).alias("country"),
        F.coalesce(to_number("cell_value"), F.lit(0.0)).alias("value"),
    )
    return last_rows.join(values, "row_no", "inner").select(
        "brand", "country", (F.col("value") / 100.0).alias("max_discount")
    )


def discount_ranges(clean: DataFrame) -> DataFrame:
    """Min and max discount of the range categories, per (brand, country) or
    brand-wide (country null)."""
    rows = multi_sheet_rows(clean, "__discount_range", ["brand", "country", "min_discount", "max_discount"])
    rows = rows.where(F.col("sheet_prefix").isin(list(RANGE_CATEGORIES))).select(
        F.col("sheet_prefix").alias("category"),
        norm("brand").alias("brand"),
        "country",
        (to_number("min_discount") / 100.0).alias("min_discount"),
        (to_number("max_discount") / 100.0).alias("max_discount"),
        "row_no",
    )
    by_country = rows.where(
        F.col("country").isNotNull() & F.col("min_discount").isNotNull() & F.col("max_discount").isNotNull()
    )
    by_country = keep_first_row(by_country, ["category", "brand", "country"])
    brand_wide = keep_first_row(rows.where(F.col("country").isNull()), ["category", "brand"])
    cols = ["category", "brand", "country", "min_discount", "max_discount"]
    return by_country.select(*cols).unionByName(brand_wide.select(*cols))


def sell_through_settings(clean: DataFrame) -> DataFrame:
    """Sell-through scope and target rate per (country, item category)."""
    rows = sheet_rows(clean, "sell_through", ["country_code", "category", "setting", "rate_pct"])
    last = keep_last_row(rows, ["country_code", "category"])
    return last.select(
        "country_code", F.col("category").alias("item_category"), "setting", to_number("rate_pct").alias("rate_pct")
    )


def season_overrides(clean: DataFrame) -> DataFrame:
    """Style-specific season weeks per (style, country); 0 is kept."""
    long = sheet_long(clean, "season_overrides")
    styles = long.where(F.col("column_name") == "style").select("row_no", F.col("cell_value").alias("raw_style"))
    first_raw = keep_first_row(styles.where(F.col("raw_style").isNotNull()), ["raw_style"])
    first_norm = keep_first_row(first_raw.select("row_no", norm("raw_style").alias("style")), ["style"])
    weeks = long.where(F.col("column_name").endswith("__season_weeks")).select(
        "row_no", F.substring_index("column_name", "__", 1).alias("country"), "cell_value"
    )
    joined = first_norm.join(weeks, "row_no", "inner")
    complete = joined.groupBy("row_no").agg(F.min(F.col("cell_value").isNotNull()).alias("__complete"))
    return (
        joined.join(complete.where("__complete"), "row_no", "left_semi")
        .select("style", "country", to_number("cell_value").alias("season_weeks"))
    )


def margin_settings(clean: DataFrame) -> DataFrame:
    """Target margin (percent) and on/off flag per country."""
    rows = sheet_rows(clean, "margins", ["country_code", "target_margin", "use_in_country"])
    last = keep_last_row(rows, ["country_code"])
    return last.select(
        "country_code",
        to_number("target_margin").alias("target_margin"),
        to_number("use_in_country").cast("int").alias("use_in_country"),
    )


def undercut_targets(clean: DataFrame) -> DataFrame:
    """(style, country) pairs we undercut competitors on, with their max
    discount; the style keeps its case."""
    rows = sheet_rows(clean, "undercut_targets", ["style", "country_code", "max_discount"]).withColumn(
        "__value", to_number("max_discount")
    )
    rows = rows.where(F.col("style").isNotNull() & F.col("country_code").isNotNull() & F.col("__value").isNotNull())
    first = keep_first_row(rows.select("style", "country_code", "__value", "row_no"), ["style", "country_code"])
    return first.select("style", "country_code", (F.col("__value") / 100.0).alias("max_discount"))


def group_rules(clean: DataFrame) -> DataFrame:
    """Group pricing rules; each level is a value or the wildcard 'All'.
    The rule id is the sheet row of the kept rule."""
    rows = sheet_rows(clean, "group_rules", ["category", "group0", "group1", "group2", "settings"]).dropna(
        subset=["category", "group0", "group1", "group2", "settings"]
    )
    last = keep_last_row(rows, ["category", "group0", "group1", "group2"])
    return last.select(
        F.col("row_no").alias("rule_id"), "category", "group0", "group1", "group2", F.col("settings").alias("group_logic")
    )


def release_waits(clean: DataFrame) -> DataFrame:
    """Days to wait after release per normalised style (last row wins)."""
    rows = sheet_rows(clean, "release_wait", ["style", "wait_after_release"]).select(
        norm("style").alias("style"), "wait_after_release", "row_no"
    )
    last = keep_last_row(rows.where(F.col("style").isNotNull()), ["style"])
    return last.select("style", to_whole_number("wait_after_release").alias("wait_after_release")).where(
        F.col("wait_after_release").isNotNull()
    )


# --- per-style catalog settings -------------------------------------------


def _last_per_style(catalog: DataFrame) -> DataFrame:
    return last_by(catalog, ["style"], ["category", "product_name", "brand"])


def style_country_settings(catalog: DataFrame, countries: tuple[str, ...] = tuple(c for c, _ in COUNTRIES)) -> DataFrame:
    """Manual max discount and auto-pricing switch per (style, country)."""
    last = _last_per_style(catalog)
    entries = F.array(
        *[
            F.struct(
                F.lit(cc).alias("country_code"),
                (to_number(F.col(f"{cc}{COUNTRY_DISCOUNT_SUFFIX}")) / 100.0).alias("manual_discount"),
                F.col(f"{cc}{COUNTRY_SWITCH_SUFFIX}").cast("int").alias("auto_pricing"),
            )
            for cc in countries
        ]
    )
    return last.select("style", F.inline(entries))


def style_settings(catalog: DataFrame, categories: tuple[str, ...] | None = None) -> DataFrame:
    """Per-style settings from the last catalog row of each style; the brand
    is the product's brand (that of the product's last row)."""
    last = _last_per_style(catalog)
    if categories is not None:
        last = last.where(F.col("category").isin(list(categories)))
    order = F.struct(
        F.col("category").isNotNull(), F.col("category"),
        F.col("product_name").isNotNull(), F.col("product_name"),
        F.col("brand").isNotNull(), F.col("brand"),
    )
    product_brand = last.groupBy("product_name").agg(F.max_by("brand", order).alias("__pbrand"))
    return last.join(product_brand, "product_name", "left").select(
        "style",
        "product_name",
        F.coalesce("__pbrand", "brand").alias("brand"),
        "category",
        "master_switch",
        "date_added",
        F.coalesce("wait_after_release", F.lit(0)).alias("wait_after_release"),
        F.coalesce("changed_last_days", F.lit(0)).alias("changed_last_days"),
    )


def new_product_flags(catalog: DataFrame, run_date, fallback_wait: int = 14) -> DataFrame:
    """is_new: fewer whole days since date_added than the release wait."""
    last = _last_per_style(catalog)
    days = F.datediff(F.lit(run_date).cast("date"), F.col("date_added"))
    wait = F.coalesce(F.col("wait_after_release"), F.lit(fallback_wait))
    return last.select("style", F.coalesce(days < wait, F.lit(False)).alias("is_new"))
