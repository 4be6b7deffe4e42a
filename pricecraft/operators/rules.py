"""Price decision rules as column expressions over the feature table.

Symbols: p is the current price and B the base price (EUR); lo = B * (1 -
max_discount) is the floor and hi = B * (1 - min_discount) the ceiling. SP
holds the important style competitors' prices and PP the product's. Each
step is computed once as its own column and the strategies refer to those
columns, which keeps the plan small and inside whole-stage code generation.

A label is an intent, not a direction: guardrails can move a KEEP, an
undercut can raise a price and the 2% minimum rise can snap back to 0.95 B.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.config import RANGE_CATEGORIES

INCREASE, DECREASE, KEEP = "INCREASE", "DECREASE", "KEEP"
NOT_ENOUGH_DATA, CHANGED_LAST_DAYS = "NOT ENOUGH DATA", "CHANGED LAST DAYS"

STRATEGIES = {
    "sell_power": "follows the movement of weekly sell power",
    "margin": "steers the margin to within two points of target",
    "demand": "follows advertising demand and weekly sales",
    "sale": "steeper demand rule for clearance",
    "group_keep": "group rule KEEP",
    "group_increase": "group rule INCREASE",
    "group_decrease": "group rule DECREASE",
    "undercut": "2% under the cheapest important competitor",
}


def _p() -> Column:
    return F.col("price")


def _B() -> Column:
    return F.col("base_price")


def _null() -> Column:
    return F.lit(None).cast("double")


def floor_price() -> Column:
    return _B() * (F.lit(1.0) - F.col("max_discount"))


def ceiling_price() -> Column:
    return _B() * (F.lit(1.0) - F.col("min_discount"))


def competitor_price_sets(features: DataFrame) -> DataFrame:
    """SP (all important style offers), SP in stock, PP in stock and SP's
    daily price changes, as working columns."""
    sp = F.col("style_important_competitors_prices")
    sp_stock_flags = F.col("style_important_competitors_in_stock")
    pp = F.col("product_important_competitors_prices")
    pp_stock_flags = F.col("product_important_competitors_in_stock")

    def in_stock(prices: Column, flags: Column) -> Column:
        zipped = F.arrays_zip(prices.alias("p"), flags.alias("s"))
        return F.transform(F.filter(zipped, lambda e: e["s"] == 1), lambda e: e["p"])

    return features.withColumns(
        {
            "__sp": F.coalesce(sp, F.array().cast("array<double>")),
            "__sp_stock": F.coalesce(in_stock(sp, sp_stock_flags), F.array().cast("array<double>")),
            "__pp_stock": F.coalesce(in_stock(pp, pp_stock_flags), F.array().cast("array<double>")),
            "__sp_change": F.coalesce(
                F.col("style_important_competitors_price_change_day"), F.array().cast("array<double>")
            ),
            "__lo": floor_price(),
            "__hi": ceiling_price(),
        }
    )


def raise_step(df: DataFrame) -> DataFrame:
    """Competitor-aware increase; always at least 2% up and capped by B.

    Uses in-stock offers only. Adds raise_code and raise_price.
    """
    sp = F.col("__sp_stock")
    pp = F.col("__pp_stock")
    sp_min = F.array_min(sp)
    pp_max = F.array_max(pp)
    has_sp = F.size(sp) > 0
    has_pp = F.size(pp) > 0
    code = (
        F.when(has_sp & (_B() < sp_min), F.lit("13"))
        .when(has_sp & (_p() < sp_min), F.lit("11"))
        .when(has_sp & (_p() > sp_min), F.lit("12"))
        .when(has_sp, F.lit("14"))
        .when(has_pp & (_p() * 1.01 < pp_max), F.lit("211"))
        .when(has_pp & (_p() < pp_max), F.lit("212"))
        .when(has_pp, F.lit("213"))
        .otherwise(F.lit("22"))
    )
    candidate = (
        F.when(code == "13", F.greatest(_B() * 0.95, _p()))
        .when(code == "11", F.greatest(sp_min * 0.98, _p()))
        .when(code == "12", _p() * 1.01)
        .when(code == "14", _p() * 1.05)
        .when(code == "211", _p() * 1.01)
        .when(code == "212", F.greatest(pp_max * 0.99, _p()))
        .when(code == "213", _p() * 1.01)
        .otherwise(_p() * 1.02)
    )
    capped = F.when(_B().isNull(), F.col("__cand")).otherwise(F.least(F.col("__cand"), _B()))
    result = F.when(_p().isNull(), _null()).otherwise(F.greatest(capped, _p() * 1.02))
    return df.withColumn("raise_code", code).withColumn("__cand", candidate).withColumn("raise_price", result).drop("__cand")


def lower_step(df: DataFrame, alone_factor: float = 0.98, suffix: str = "") -> DataFrame:
    """Competitor-aware decrease that respects the floor lo.

    SP includes out-of-stock offers, PP does not. With a null floor, leaves
    14, 21 and 22 give null and leaf 13 gives p. Adds lower_code and
    lower_price (with ``suffix``).
    """
    sp = F.col("__sp")
    pp = F.col("__pp_stock")
    lo = F.col("__lo")
    has_sp = F.size(sp) > 0
    has_pp = F.size(pp) > 0
    code = (
        F.when(has_sp & (_p() < F.array_min(sp)), F.lit("14"))
        .when(has_sp & (lo > F.array_max(sp)), F.lit("12"))
        .when(has_sp, F.lit("13"))
        .when(has_pp, F.lit("21"))
        .otherwise(F.lit("22"))
    )

    def strict_max(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | b.isNull(), _null()).otherwise(F.greatest(a, b))

    def strict_min(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | b.isNull(), _null()).otherwise(F.least(a, b))

    undercuts = F.filter(F.transform(sp, lambda c: c * 0.99), lambda x: x >= lo)
    result = (
        F.when(code == "14", strict_max(lo, _p()))
        .when(code == "12", strict_min(_p(), strict_max(_p() * 0.9, lo)))
        .when(code == "13", F.array_min(F.concat(F.array(_p()), undercuts)))
        .when(code == "21", strict_min(_p(), strict_max(_p() * 0.98, lo)))
        .otherwise(strict_min(_p(), strict_max(_p() * alone_factor, lo)))
    )
    return df.withColumn(f"lower_code{suffix}", code).withColumn(f"lower_price{suffix}", result)


def hold_recent_changes(df: DataFrame) -> DataFrame:
    """Cooldown gate: hold when the price changed recently and the important
    style competitors' prices did not move (no changes, or all 0)."""
    ch = F.col("__sp_change")
    still = (F.size(ch) == 0) | F.forall(ch, lambda x: x == 0)
    return df.withColumn("hold", F.coalesce(F.col("changed_last_days"), F.lit(False)) & still)


def apply_guardrails(price: Column, snap: bool = True) -> Column:
    """Snap a price strictly between 0.95 B and 0.999 B to 0.95 B, then raise
    it to lo and cap it at hi (hi wins when they cross). Null stays null and
    a null bound is ignored."""
    x = price
    if snap:
        x = F.when((x > _B() * 0.95) & (x < _B() * 0.999), _B() * 0.95).otherwise(x)
    lo, hi = F.col("__lo"), F.col("__hi")
    x = F.when(x.isNull() | lo.isNull(), x).otherwise(F.greatest(x, lo))
    x = F.when(x.isNull() | hi.isNull(), x).otherwise(F.least(x, hi))
    return x


def _decision(path: Column, label: str | Column, price: Column) -> Column:
    lab = F.lit(label) if isinstance(label, str) else label
    return F.struct(path.alias("path"), lab.alias("label"), price.cast("double").alias("price"))


def _raise(prefix: str) -> Column:
    return _decision(F.concat(F.lit(prefix), F.col("raise_code")), INCREASE, F.col("raise_price"))


def _lower(prefix: str, suffix: str = "") -> Column:
    return _decision(F.concat(F.lit(prefix), F.col(f"lower_code{suffix}")), DECREASE, F.col(f"lower_price{suffix}"))


def _gated(signals: Column, extra_missing: Column | None = None) -> Column:
    missing = _p().isNull() | F.coalesce(F.col("is_new_product"), F.lit(False))
    if extra_missing is not None:
        missing = missing | extra_missing
    return (
        F.when(F.col("hold"), _decision(F.lit("5"), CHANGED_LAST_DAYS, _p()))
        .when(missing, _decision(F.lit("1"), NOT_ENOUGH_DATA, _p()))
        .otherwise(signals)
    )


def price_by_sell_power(allow_increase: bool = True) -> Column:
    """Follow weekly sell power against the previous run's."""
    spd, spw, prev = F.col("sell_power_day"), F.col("sell_power_week"), F.col("last_day_sell_power_week")
    signals = (
        F.when(spd.between(13, 15), _decision(F.lit("4"), KEEP, _p()))
        .when((spw <= prev) | (spw < 20), _lower("2"))
        .when((spw > prev) & F.lit(allow_increase), _raise("3"))
        .otherwise(_decision(F.lit("??"), KEEP, _p()))
    )
    return _gated(signals, spd.isNull() | spw.isNull() | prev.isNull())


def price_by_margin() -> Column:
    """Steer the margin gap to within two points of target."""
    gap = F.col("diff_to_expected_margin")
    signals = (
        F.when(gap > 2, _lower("2")).when(gap < -2, _raise("3")).otherwise(_decision(F.lit("4"), KEEP, _p()))
    )
    return _gated(signals)


def price_by_demand() -> Column:
    """Follow the advertising demand signal and weekly sales."""
    d, s7 = F.col("total_demand"), F.col("sold_items_7_days")
    signals = (
        F.when((d < 0.75) | ((d < 1) & (s7 < 8)), _lower("2"))
        .when(d > 1, _raise("3"))
        .otherwise(_decision(F.lit("4"), KEEP, _p()))
    )
    return _gated(signals)


def price_for_sale(allow_increase: bool = True) -> Column:
    """Steeper demand rule for clearance, with its own lone-seller factor."""
    d, s7 = F.col("total_demand"), F.col("sold_items_7_days")
    signals = (
        F.when((d < 0.8) | ((d < 1) & (s7 < 8)), _lower("2", "_sale"))
        .when((d > 1) & F.lit(allow_increase), _raise("3"))
        .otherwise(_decision(F.lit("4"), KEEP, _p()))
    )
    return _gated(signals)


def keep_group_prices() -> Column:
    """Group rule KEEP: the price stays, with no gates or guardrails."""
    return _decision(F.lit(""), KEEP, _p())


def raise_group_prices() -> Column:
    """Group rule INCREASE: the raise step once past the gates."""
    return _gated(_raise("2"))


def lower_group_prices() -> Column:
    """Group rule DECREASE: the lower step once past the gates."""
    return _gated(_lower("2"))


def undercut_competitors() -> Column:
    """2% under the cheapest important competitor the floor allows, else the
    floor; no cooldown gate."""
    sp, lo = F.col("__sp"), F.col("__lo")
    options = F.filter(F.transform(sp, lambda c: c * 0.98), lambda x: x >= lo)
    target = F.when(F.size(options) > 0, F.array_min(options)).otherwise(lo)
    missing = _p().isNull() | F.coalesce(F.col("is_new_product"), F.lit(False))
    return (
        F.when(missing, _decision(F.lit("1"), NOT_ENOUGH_DATA, _p()))
        .when(F.size(sp) > 0, _decision(F.lit("21"), DECREASE, target))
        .otherwise(_decision(F.lit("22"), KEEP, _p()))
    )


def choose_strategy() -> Column:
    """Group logic outranks the category; see the table in the README."""
    logic = F.col("group_logic")
    cat = F.col("category")
    margin_regime = cat.isin(["IMP", *RANGE_CATEGORIES])
    margins_on = F.col("diff_to_expected_margin").isNotNull() & (F.col("expected_margin_use_in_country") == 1)
    return (
        F.when(logic == "AUTO", F.lit("demand"))
        .when(logic == "INCREASE", F.lit("group_increase"))
        .when(logic == "DECREASE", F.lit("group_decrease"))
        .when(logic == "KEEP", F.lit("group_keep"))
        .when(cat == "DESTROY_COMPETITORS", F.lit("undercut"))
        .when(margin_regime & margins_on, F.lit("margin"))
        .when(margin_regime, F.lit("demand"))
        .otherwise(F.lit("sell_power"))
    )


def prepare_steps(features: DataFrame, allow_increase: bool = True, alone_factor: float = 0.98, sale_alone_factor: float = 0.95) -> DataFrame:
    """Working columns shared by every strategy: price sets, the raise and
    lower steps and the cooldown gate."""
    df = competitor_price_sets(features)
    df = raise_step(df)
    df = lower_step(df, alone_factor)
    df = lower_step(df, sale_alone_factor, suffix="_sale")
    return hold_recent_changes(df)


WORK_COLUMNS = (
    "__sp", "__sp_stock", "__pp_stock", "__sp_change", "__lo", "__hi",
    "raise_code", "raise_price", "lower_code", "lower_price", "lower_code_sale", "lower_price_sale", "hold",
)


def strategy_decision(name: str, allow_increase: bool = True) -> Column:
    return {
        "sell_power": lambda: price_by_sell_power(allow_increase),
        "margin": price_by_margin,
        "demand": price_by_demand,
        "sale": lambda: price_for_sale(allow_increase),
        "group_keep": keep_group_prices,
        "group_increase": raise_group_prices,
        "group_decrease": lower_group_prices,
        "undercut": undercut_competitors,
    }[name]()


def recommend_prices(
    features: DataFrame,
    run_ts: dt.datetime,
    allow_increase: bool = True,
    alone_factor: float = 0.98,
    sale_alone_factor: float = 0.95,
    strategy: str | None = None,
) -> DataFrame:
    """Decisions: strategy, label, recommended price, path and run time.

    Each row's strategy is chosen (or forced with ``strategy``), its decision
    taken, and the guardrails applied: all strategies snap and clamp except
    the undercut (clamp only) and the group KEEP (neither).
    """
    df = prepare_steps(features, allow_increase, alone_factor, sale_alone_factor)
    df = df.withColumn("strategy", F.lit(strategy) if strategy else choose_strategy())
    s = F.col("strategy")
    chosen = None
    for name in STRATEGIES:
        branch = strategy_decision(name, allow_increase)
        chosen = F.when(s == name, branch) if chosen is None else chosen.when(s == name, branch)
    df = df.withColumn("__dec", chosen)
    raw = F.col("__dec.price")
    guarded = (
        F.when(s == "group_keep", raw)
        .when(s == "undercut", apply_guardrails(raw, snap=False))
        .otherwise(apply_guardrails(raw, snap=True))
    )
    base_path = F.coalesce(F.col("nodes_path"), F.lit("")) if "nodes_path" in features.columns else F.lit("")
    df = df.withColumns(
        {
            "recom_change": F.col("__dec.label"),
            "recom_price": guarded,
            "nodes_path": F.concat(base_path, F.col("__dec.path")),
            "date": F.lit(run_ts).cast("timestamp"),
            "lowest_allowed_price": F.col("__lo"),
            "highest_allowed_price": F.col("__hi"),
        }
    )
    return df.drop("__dec", *WORK_COLUMNS)


def advance_change_counter(decisions: DataFrame) -> DataFrame:
    """Reset the runs-since-change counter after an INCREASE or DECREASE
    label, else add one run."""
    changed = F.col("recom_change").isin(INCREASE, DECREASE)
    return decisions.withColumn(
        "last_changed_days_ago",
        F.when(changed, F.lit(0)).otherwise(F.coalesce(F.col("last_changed_days_ago"), F.lit(0)) + 1).cast("int"),
    )
