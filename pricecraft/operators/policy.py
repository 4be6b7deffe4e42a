"""Policy resolution: pricing regime, discount ladder, markdown level,
discount bounds, group rule and the scoring switches per style and country."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.config import LADDER_CATEGORIES, RANGE_CATEGORIES
from pricecraft.functions import round2

WILDCARD = "All"
LEVEL_COLUMNS = ("item_category", "item_group0", "item_group1", "item_group2")
RULE_COLUMNS = ("category", "group0", "group1", "group2")
# Weight of an exactly matching level, from item category to group2; a
# wildcard level scores 0.5.
LEVEL_WEIGHTS = (1.0, 2.0, 4.0, 8.0)
WILDCARD_WEIGHT = 0.5


def style_patterns(hierarchy: DataFrame) -> DataFrame:
    """Each style with the 16 level patterns it matches (a level kept or 'All')."""
    combos = []
    for mask in itertools.product((False, True), repeat=4):
        combos.append(
            F.struct(
                *[
                    (F.lit(WILDCARD) if wild else F.col(lvl)).alias(f"p{i}")
                    for i, (lvl, wild) in enumerate(zip(LEVEL_COLUMNS, mask))
                ]
            )
        )
    return hierarchy.select("style", F.inline(F.array(*combos)))


def rule_patterns(rules: DataFrame) -> DataFrame:
    """Rules keyed by their four levels, with the match score."""
    score = sum(
        (F.when(F.col(c) == WILDCARD, F.lit(WILDCARD_WEIGHT)).otherwise(F.lit(w)) for c, w in zip(RULE_COLUMNS, LEVEL_WEIGHTS)),
        F.lit(0.0),
    )
    return rules.select(
        "rule_id",
        "group_logic",
        *[F.col(c).alias(f"p{i}") for i, c in enumerate(RULE_COLUMNS)],
        score.alias("score"),
    )


def match_pricing_group(hierarchy: DataFrame, rules: DataFrame) -> DataFrame:
    """Best matching group rule per style; no match gives logic 'OFF' and the
    style itself as demand key."""
    matched = style_patterns(hierarchy).join(rule_patterns(rules), ["p0", "p1", "p2", "p3"], "inner")
    best = matched.groupBy("style").agg(F.max_by(F.struct("rule_id", "group_logic", "score"), F.col("score")).alias("__r"))
    out = hierarchy.select("style").distinct().join(best, "style", "left")
    rule_id = F.col("__r.rule_id")
    return out.select(
        "style",
        rule_id.alias("rule_id"),
        F.coalesce(F.col("__r.group_logic"), F.lit("OFF")).alias("group_logic"),
        F.when(rule_id.isNull(), F.col("style")).otherwise(rule_id.cast("string")).alias("demand_key"),
        F.col("__r.score").alias("score"),
    )


def effective_category(grid: DataFrame, targets: DataFrame, stock: DataFrame, low_stock: int = 5) -> DataFrame:
    """DESTROY_COMPETITORS for undercut targets (style compared exactly),
    else IMP for ST styles with at most ``low_stock`` units, else unchanged."""
    t = targets.select("style", "country_code", F.lit(True).alias("__target"))
    s = stock.select("style", F.col("quantity").alias("__stock"))
    g = grid.join(t, ["style", "country_code"], "left").join(s, "style", "left")
    eff = (
        F.when(F.col("__target"), F.lit("DESTROY_COMPETITORS"))
        .when((F.col("category") == "ST") & (F.col("__stock") <= low_stock), F.lit("IMP"))
        .otherwise(F.col("category"))
    )
    return g.withColumn("effective_category", eff).drop("__target", "__stock")


def ladder_category(category: Column, item_group0: Column) -> Column:
    return F.when(
        category == "HARD_SALE",
        F.when(item_group0 == "Footwear", F.lit("HARD_SALE_FOOTWEAR"))
        .when(item_group0 == "Apparel", F.lit("HARD_SALE_APPAREL"))
        .otherwise(F.lit("HARD_SALE_ACCESSORIES")),
    ).otherwise(category)


LADDER_FIELDS = ("season_weeks", "level_1", "level_2", "level_3", "level_4", "level_5")


def resolve_ladder(grid: DataFrame, ladders: DataFrame, overrides: DataFrame) -> DataFrame:
    """The ladder per grid row: an override on (ladder category, brand,
    country, item category) wins as a whole over the brand ladder.

    ``grid`` carries style, country_code, brand, effective_category,
    item_category and item_group0.
    """
    g = grid.withColumn("ladder_category", ladder_category(F.col("effective_category"), F.col("item_group0")))
    ov = overrides.select(
        F.col("category").alias("ladder_category"),
        "brand",
        F.col("country").alias("country_code"),
        "item_category",
        F.struct(*LADDER_FIELDS).alias("__ov"),
    )
    ld = ladders.select(
        F.col("category").alias("ladder_category"),
        "brand",
        F.col("country").alias("country_code"),
        F.struct(*LADDER_FIELDS).alias("__ld"),
    )
    g = g.join(ov, ["ladder_category", "brand", "country_code", "item_category"], "left").join(
        ld, ["ladder_category", "brand", "country_code"], "left"
    )
    chosen = F.coalesce(F.col("__ov"), F.col("__ld"))
    source = F.when(F.col("__ov").isNotNull(), F.lit("override")).when(F.col("__ld").isNotNull(), F.lit("ladder"))
    return g.select(
        *grid.columns,
        "ladder_category",
        source.alias("ladder_source"),
        *[chosen[f].alias(f) for f in LADDER_FIELDS],
    )


def markdown_level(grid: DataFrame, default_rate: float = 100.0) -> DataFrame:
    """Markdown level and ladder discount range from weekly sell power.

    With target rate r, sell power above r, 0.65r, 0.4r or 0.01r gives level
    1 to 4, else 5. The level's discount is the max and level 1's the min.
    Null power gives level 5's discount and a null level; no ladder gives 0
    and 0 with null level, setting and rate; else the rate is the one that was
    used, also where none is set. The four sell metrics are then
    rounded to 2 places.
    """
    r = F.coalesce(F.col("ST_rate_pct"), F.lit(default_rate))
    sp = F.col("sell_power_week")
    level = (
        F.when(sp > r, 1).when(sp > r * 0.65, 2).when(sp > r * 0.4, 3).when(sp > r * 0.01, 4).when(sp.isNotNull(), 5)
    )
    has_ladder = F.col("season_weeks").isNotNull()
    lv = F.coalesce(level, F.lit(5))
    max_d = F.when(lv == 1, F.col("level_1")).when(lv == 2, F.col("level_2")).when(lv == 3, F.col("level_3")).when(
        lv == 4, F.col("level_4")
    ).otherwise(F.col("level_5"))
    out = grid.select(
        *[c for c in grid.columns if c not in ("ST_setting", "ST_rate_pct")],
        F.when(has_ladder, F.col("level_1")).otherwise(F.lit(0.0)).alias("min_discount_ST"),
        F.when(has_ladder, max_d).otherwise(F.lit(0.0)).alias("max_discount_ST"),
        F.when(has_ladder, F.col("ST_setting")).alias("ST_setting"),
        F.when(has_ladder, r).alias("ST_rate_pct"),
        F.when(has_ladder, level).alias("ST_discount_level"),
    )
    for c in ("sell_through_day", "sell_through_week", "sell_power_day", "sell_power_week"):
        out = out.withColumn(c, round2(F.col(c)))
    return out


def discount_bounds(
    grid: DataFrame, brand_discounts: DataFrame, ranges: DataFrame, targets: DataFrame
) -> DataFrame:
    """(min_discount, max_discount) per grid row, first match wins:
    a manual override (0, override); ladder regimes their ladder range;
    IMP (0, brand max); a range category its (brand, country) range, else
    the brand-wide one; DESTROY_COMPETITORS (0, target max); else (0, 0).

    ``grid`` carries brand, country_code, style, effective_category,
    overriden_discount, min_discount_ST and max_discount_ST.
    """
    bd = brand_discounts.select("brand", F.col("country").alias("country_code"), F.col("max_discount").alias("__imp_max"))
    rc = ranges.where(F.col("country").isNotNull()).select(
        F.col("category").alias("effective_category"),
        "brand",
        F.col("country").alias("country_code"),
        F.struct("min_discount", "max_discount").alias("__rc"),
    )
    rb = ranges.where(F.col("country").isNull()).select(
        F.col("category").alias("effective_category"), "brand", F.struct("min_discount", "max_discount").alias("__rb")
    )
    tg = targets.select("style", "country_code", F.col("max_discount").alias("__dc_max"))
    g = (
        grid.join(bd, ["brand", "country_code"], "left")
        .join(rc, ["effective_category", "brand", "country_code"], "left")
        .join(rb, ["effective_category", "brand"], "left")
        .join(tg, ["style", "country_code"], "left")
    )
    cat = F.col("effective_category")
    rng = F.coalesce(F.col("__rc"), F.col("__rb"))
    zero = F.lit(0.0)

    def pick(min_c: Column, max_c: Column) -> Column:
        return F.struct(min_c.cast("double").alias("lo"), max_c.cast("double").alias("hi"))

    bounds = (
        F.when(F.col("overriden_discount").isNotNull(), pick(zero, F.col("overriden_discount")))
        .when(cat.isin(list(LADDER_CATEGORIES)), pick(F.col("min_discount_ST"), F.col("max_discount_ST")))
        .when((cat == "IMP") & F.col("__imp_max").isNotNull(), pick(zero, F.col("__imp_max")))
        .when(cat.isin(list(RANGE_CATEGORIES)) & rng.isNotNull(), pick(rng["min_discount"], rng["max_discount"]))
        .when((cat == "DESTROY_COMPETITORS") & F.col("__dc_max").isNotNull(), pick(zero, F.col("__dc_max")))
        .otherwise(pick(zero, zero))
    )
    return g.withColumn("__b", bounds).select(
        *grid.columns, F.col("__b.lo").alias("min_discount"), F.col("__b.hi").alias("max_discount")
    )


def scoring_flags(grid: DataFrame, settings: DataFrame, switches: DataFrame, changes: DataFrame) -> DataFrame:
    """master_switch (style and country both on), runs since the last change
    and whether the row is inside its cooldown."""
    s = settings.select("style", F.col("master_switch").alias("__master"), F.col("changed_last_days").alias("__cool"))
    sw = switches.select("style", "country_code", F.col("auto_pricing").alias("__auto"))
    ch = changes.select("style", F.col("last_changed_days_ago").alias("__last"))
    g = grid.join(s, "style", "left").join(sw, ["style", "country_code"], "left").join(ch, "style", "left")
    last = F.coalesce(F.col("__last"), F.lit(0)).cast("int")
    return g.select(
        *grid.columns,
        F.when((F.col("__master") == 1) & (F.col("__auto") == 1), F.lit(1)).otherwise(F.lit(0)).alias("master_switch"),
        last.alias("last_changed_days_ago"),
        (F.coalesce(F.col("__cool"), F.lit(0)) > last).alias("changed_last_days"),
    )
