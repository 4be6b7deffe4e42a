"""Input rows that pricing would drop, ignore or value wrongly, with the reason."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.config import RANGE_CATEGORIES, RunConfig
from pricecraft.functions import norm, strip_ws, to_number
from pricecraft.operators.extracts import ITEM_COLUMNS
from pricecraft.operators.joins import spread_join
from pricecraft.operators.policy import RULE_COLUMNS
from pricecraft.operators.settings_tables import LEVELS


def faulty_order_lines(headers: DataFrame, items: DataFrame, articles: DataFrame, fx_daily: DataFrame, cfg: RunConfig) -> DataFrame:
    """The web shop's order items that can't be priced, unchanged, each with its first
    ``reason``. Identical items count once. Orders of other shops, and those from
    before the order history, are none of pricing's business and left out."""
    orders = headers.select("order_id", "order_date", "sales_org", "channel", F.upper("currency").alias("currency"), F.lit(True).alias("known_order")).distinct()
    whole = F.col("brand").isNotNull() & F.col("style_id").isNotNull() & F.col("name").isNotNull()
    known = articles.where(F.col("ean").isNotNull()).groupBy("ean").agg(F.bool_or(whole).alias("whole_article"))
    rates = fx_daily.select(F.col("rate_date").alias("order_date"), "currency", F.lit(True).alias("known_rate")).distinct()
    lines = items.select(*ITEM_COLUMNS).distinct().join(orders, "order_id", "left")
    ours = (F.col("sales_org") == cfg.sales_org) & (F.col("channel") == cfg.channel) & (F.col("order_date") >= F.lit(cfg.order_history_start))
    lines = lines.where(F.col("known_order").isNull() | ours)
    lines = spread_join(lines, known, "ean", ["order_id", "line_no"], items, "left").join(F.broadcast(rates), ["order_date", "currency"], "left")
    amount, currency = F.col("net_amount"), F.col("currency")
    reason = (
        F.when(F.col("known_order").isNull(), "no_order")
        .when(F.col("order_date") > F.lit(cfg.wall_date), "future_date")
        .when(F.col("ean").isNull() | (strip_ws("ean") == ""), "no_ean")
        .when(F.col("whole_article").isNull(), "unknown_ean")
        .when(~F.col("whole_article"), "incomplete_article")
        .when(F.col("quantity") == 0, "zero_quantity")
        .when(amount.isNull() | F.isnan(amount), "no_amount")
        .when(currency.isNull() | ((currency != "EUR") & F.col("known_rate").isNull()), "no_rate")
    )
    return lines.select(*ITEM_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


@dataclass(frozen=True)
class SheetRules:
    """How pricing reads the rows of a kind of sheet: which values it needs, by what key
    it takes one row, and which one it takes."""

    sheets: str  # pattern of the sheet names
    key: tuple[str, ...]
    texts: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    takes_last: bool = True
    whole_rows_only: bool = True  # incomplete rows are passed over; else one may be taken, and then dropped
    names: str | None = None  # the column that names a brand or style of the catalog


LADDER = ("season_weeks", *LEVELS)
SHEET_RULES = (
    SheetRules("__discount_levels$", ("brand", "country"), numbers=LADDER, whole_rows_only=False, names="brand"),
    SheetRules(
        "^discount_level_overrides$", ("category", "brand", "country", "item_category"), numbers=LADDER, whole_rows_only=False, names="brand"
    ),
    SheetRules("^brand_max_discounts$", ("brand",), texts=("brand",), names="brand"),
    SheetRules(f"^({'|'.join(RANGE_CATEGORIES)})__discount_range$", ("brand", "country"), texts=("range",), takes_last=False, names="brand"),
    SheetRules(
        "^undercut_targets$", ("style", "country_code"), texts=("style", "country_code"), numbers=("max_discount",), takes_last=False, names="style"
    ),
    SheetRules("^season_overrides$", ("style",), texts=("style", "season"), takes_last=False, whole_rows_only=False, names="style"),
    SheetRules("^group_rules$", (*RULE_COLUMNS,), texts=(*RULE_COLUMNS, "settings")),
)


def settings_by_row(clean: DataFrame) -> DataFrame:
    """One row per sheet row with all columns that any rule names. ``range`` is set where
    a discount range is whole (a brand-wide one may lack its discounts), ``season`` where
    every country has a season length."""
    columns = sorted({c for rules in SHEET_RULES for c in (*rules.key, *rules.texts, *rules.numbers)} - {"range", "season"})
    columns = [*columns, "min_discount"]
    weeks = F.when(F.col("column_name").endswith("__season_weeks"), to_number("cell_value").isNotNull())
    rows = clean.groupBy("sheet", "row_no").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("cell_value"))).alias(c) for c in columns],
        F.when(F.bool_and(weeks), "known").alias("season"),
        F.count("cell_value").alias("filled"),
    )
    whole_range = F.col("country").isNull() | (to_number("min_discount").isNotNull() & to_number("max_discount").isNotNull())
    style = F.when(F.col("sheet") == "season_overrides", norm("style")).otherwise(F.col("style"))
    return rows.where("filled > 0").withColumns({"brand": norm("brand"), "style": style, "range": F.when(whole_range, "known")})


def ignored_settings(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """The settings rows that pricing passes over in silence, each with its first
    ``reason``: a needed value is missing, another row counts for the same key (its
    number is ``chosen_row``), or the catalog doesn't have the brand or style."""
    rows = settings_by_row(clean)
    found = None
    for rules in SHEET_RULES:
        needed = [*[F.col(c).isNotNull() for c in rules.texts], *[to_number(c).isNotNull() for c in rules.numbers]]
        whole = reduce(Column.__and__, needed)
        same_key = Window.partitionBy("sheet", *rules.key)
        candidate = F.when(whole, F.col("row_no")) if rules.whole_rows_only else F.col("row_no")
        chosen = (F.max if rules.takes_last else F.min)(candidate).over(same_key)
        part = rows.where(F.col("sheet").rlike(rules.sheets)).select(
            "sheet",
            "row_no",
            whole.alias("whole"),
            chosen.alias("chosen"),
            F.lit(rules.names).cast("string").alias("kind"),
            (F.col(rules.names) if rules.names else F.lit(None).cast("string")).alias("name"),
        )
        found = part if found is None else found.unionByName(part)
    known = [catalog.select(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in ("brand", "style")]
    known = known[0].unionByName(known[1]).distinct().withColumn("known", F.lit(True))
    reason = (
        F.when(~F.col("whole"), "incomplete")
        .when(F.col("chosen") != F.col("row_no"), "repeated")
        .when(F.col("kind").isNotNull() & F.col("known").isNull(), F.concat(F.lit("unknown_"), F.col("kind")))
    )
    judged = found.join(known, ["kind", "name"], "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
    return judged.select("sheet", "row_no", "reason", F.when(F.col("reason") == "repeated", F.col("chosen")).alias("chosen_row"))
