"""The nightly repricing job: one feature row per catalog style and country,
rule-based decisions, history for the next run, the publishable feed and the
dashboard.

Per-style values are computed and joined at style grain first (one
partitioning on ``style`` serves all those joins); only then is each style
expanded to the configured countries and the per-(style, country) values
joined. The fact tables (orders, ads, offers) are reduced to small keyed
tables before they meet the grid, and every right side of a feature join is
unique on its key, so the grid never multiplies.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.operators import ads as ads_ops
from pricecraft.operators import competitors as comp
from pricecraft.operators import exports as xp
from pricecraft.operators import policy
from pricecraft.operators import rules
from pricecraft.operators import sales
from pricecraft.operators.extracts import require_rates
from pricecraft.plans.inputs import JobInputs, country_grid
from pricecraft.session import path_exists, shared_folder
from pricecraft.sources import history as hist
from pricecraft.sources.tables import TABLE_NAMES
from pricecraft.sources import stores

COMPETITOR_LISTS = ("list", "links", "prices", "in_stock", "price_change_day")
SUMMARY_TO_FEATURE = {"shops": "list", "links": "links", "prices": "prices", "in_stock": "in_stock", "change": "price_change_day"}

FEATURE_COLUMNS = [
    "brand", "product_name", "style", "country_code", "category",
    "price", "price_from", "base_price", "price_original_currency",
    "product_demand", "style_demand", "impressions_demand", "ctr_demand", "total_demand",
    "total_sold_items", "sold_items_day", "sold_items_7_days", "sold_items_14_days", "sold_items_season",
    "quantity_in_inventory", "quantity_in_inventory_7days", "quantity_in_inventory_ratio", "sold_inventory_7_ratio",
    "ads_clicks", "ads_ctr", "ads_impressions",
    "season_length", "days_from_season_start",
    "sell_through_day", "sell_through_week", "sell_power_day", "sell_power_week", "last_day_sell_power_week",
    "min_discount_ST", "max_discount_ST", "ST_setting", "ST_rate_pct", "ST_discount_level",
    "overriden_discount", "min_discount", "max_discount",
    "purchase_price", "expected_margin", "expected_margin_use_in_country", "diff_to_expected_margin",
    "is_new_product", "master_switch", "last_changed_days_ago", "changed_last_days", "nodes_path",
    "item_category", "item_group0", "item_group1", "item_group2", "demand_key", "demand_key_original", "group_logic",
    *[f"{scope}_count_{kind}_competitors" for scope in ("product", "style") for kind in ("all", "important")],
    *[
        f"{scope}_{kind}_competitors_{lst}"
        for scope in ("product", "style")
        for kind in ("all", "important")
        for lst in COMPETITOR_LISTS
    ],
]


def _style_base(inp: JobInputs) -> DataFrame:
    """Per-style values, all keyed by style."""
    s = inp.style_settings.select(
        "style", "product_name", "brand", F.col("category").alias("catalog_category"),
        F.col("master_switch").alias("style_master_switch"), "date_added", "wait_after_release",
        F.col("changed_last_days").alias("cooldown_days"),
    )
    sold = inp.sold_windows.select(
        "style",
        F.col("sold_total").alias("total_sold_items"),
        F.col("sold_day").alias("sold_items_day"),
        F.col("sold_7").alias("sold_items_7_days"),
        F.col("sold_14").alias("sold_items_14_days"),
    )
    ratios = sales.stock_ratios(
        inp.catalog_styles, inp.stock, inp.earlier_stock, inp.sold_windows.select("style", "sold_7")
    ).select(
        "style",
        F.col("stock").alias("quantity_in_inventory"),
        F.col("earlier_stock").alias("quantity_in_inventory_7days"),
        F.col("stock_ratio").alias("quantity_in_inventory_ratio"),
        F.col("sold_ratio").alias("sold_inventory_7_ratio"),
    )
    pd_ = inp.product_demand.select("product_name", F.col("demand").alias("product_demand"))
    sd = inp.style_demand.select("style", F.col("demand").alias("style_demand"))
    new = inp.new_flags.select("style", F.col("is_new").alias("is_new_product"))
    grp = inp.group_match.select("style", "rule_id", "group_logic", "demand_key")
    return (
        s.join(pd_, "product_name", "left")  # first, as all later joins share the style
        .join(inp.hierarchy, "style", "left")
        .join(sold, "style", "left")
        .join(ratios, "style", "left")
        .join(sd, "style", "left")
        .join(new, "style", "left")
        .join(grp, "style", "left")
        .withColumn("group_logic", F.coalesce("group_logic", F.lit("OFF")))
        .withColumn("demand_key_original", F.col("style"))
        .withColumn("demand_key", F.coalesce("demand_key", F.col("style")))
        .withColumn("is_new_product", F.coalesce("is_new_product", F.lit(False)))
    )


def build_features(inp: JobInputs) -> DataFrame:
    """The 81-column feature table: every catalog style times every country.

    The grid is stored after every few joins. A task holds a sort buffer for each join of
    its stage, and two steps below read the grid twice.
    """
    cfg = inp.cfg
    inp.store_feature_tables()
    require_rates(inp.rates, tuple(sorted({c for _, c in cfg.countries} - {"EUR"})))
    base = inp.keep(_style_base(inp))
    grid = country_grid(base, cfg.country_codes)

    prices = inp.prices.select("style", "country_code", "price", "base_price", "price_original_currency")
    sw = inp.switches.select("style", "country_code", F.col("manual_discount").alias("overriden_discount"), "auto_pricing")
    g = grid.join(prices, ["style", "country_code"], "left").join(sw, ["style", "country_code"], "left")

    # Regime, ladder, season, sell power, markdown level, bounds.
    g = policy.effective_category(
        g.withColumn("category", F.col("catalog_category")), inp.undercut_targets, inp.stock, cfg.low_stock_limit
    ).withColumn("category", F.col("effective_category"))
    g = policy.resolve_ladder(g, inp.ladders, inp.ladder_overrides)
    g = inp.keep(sales.season_window(g, inp.season_overrides, inp.first_sales, cfg))
    g = inp.keep(sales.sell_power(g, inp.pricing_daily, inp.sell_through, inp.span, cfg))
    g = g.withColumn("__season_n", F.col("days_from_season_start"))
    season_all = _season_sales_all(inp, g)
    g = g.join(season_all, ["style", "__season_n"], "left").withColumn(
        "sold_items_season", F.coalesce("sold_items_season", F.lit(0)).cast("long")
    )
    g = policy.markdown_level(g, cfg.default_sell_through_rate)
    g = policy.discount_bounds(g, inp.brand_discounts, inp.discount_ranges, inp.undercut_targets)

    g = inp.keep(sales.margin_gap(g, inp.costs, inp.margins))

    # Ads, demand, history state.
    g = g.join(inp.ads_previous, ["style", "country_code"], "left")
    g = ads_ops.total_demand(g.drop("rule_id"), inp.ads_trend, inp.group_trend, inp.group_match)
    g = g.join(inp.previous_power.withColumnRenamed("previous_sell_power", "last_day_sell_power_week"), ["style", "country_code"], "left")
    g = policy.scoring_flags(
        g,
        inp.style_settings.select("style", "master_switch", "changed_last_days"),
        inp.switches,
        inp.changes,
    )

    # Competitors: per style always; per product only when configured.
    g = comp.attach_competitors(g, inp.style_competitors, "style", "__style")
    if cfg.product_competitors:
        product_summary = comp.competitor_summary(
            comp.offers_with_product(inp.plausible_flagged, inp.catalog),
            "product_name",
            cfg.use_offer_stock_signals,
        )
        g = comp.attach_competitors(g, product_summary, "product_name", "__product")
    else:
        g = _empty_competitors(g, "__product")
    return g.select(*[_feature(c) for c in FEATURE_COLUMNS])


def stored_features(inp: JobInputs) -> DataFrame:
    """The feature table of this run, built once and kept in the shared
    folder under a signature of the inputs (table files, their sizes and
    modification times, the run configuration and the library's code). Every
    report of the run reads the stored table instead of rebuilding the plan;
    changed inputs or rules give a new signature and a fresh build."""
    path = f"{shared_folder(inp.spark)}/features/{input_signature(inp)}"
    if not path_exists(inp.spark, f"{path}/_SUCCESS"):
        build_features(inp).write.mode("overwrite").parquet(path)
    return inp.spark.read.parquet(path)


def stored_decisions(inp: JobInputs) -> DataFrame:
    """The decisions of this run, stored beside the stored features.

    The decision columns are wide expression trees; reports filter on them,
    and reading them from storage keeps those filters from re-evaluating the
    whole rule tree (and keeps the plans small)."""
    path = f"{shared_folder(inp.spark)}/decisions/{input_signature(inp)}"
    if not path_exists(inp.spark, f"{path}/_SUCCESS"):
        decide(stored_features(inp), inp).write.mode("overwrite").parquet(path)
    return inp.spark.read.parquet(path)


def code_digest() -> str:
    """Changes with any rule, so that no decision of an older rule is reused."""
    digest = hashlib.sha256()
    for package in ("functions", "operators", "plans", "sources"):
        for file in sorted(files(f"pricecraft.{package}").iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                digest.update(file.read_bytes())
    return digest.hexdigest()


def input_signature(inp: JobInputs) -> str:
    spark = inp.spark
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [code_digest(), repr(inp.cfg)]
    for name in TABLE_NAMES:
        hpath = jvm.org.apache.hadoop.fs.Path(inp.t.path(name))
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            continue
        st = fs.getFileStatus(hpath)
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        if st.isDirectory():
            for child in fs.listStatus(hpath):
                parts.append(f"{child.getPath().getName()}:{child.getLen()}:{child.getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]


def _season_sales_all(inp: JobInputs, grid: DataFrame) -> DataFrame:
    """sold(n) over all countries for each (style, n) with n the row's
    season days; a negative or missing n gives 0."""
    keys = grid.select("style", "__season_n").distinct().where(F.col("__season_n") >= 0)
    overall = inp.pricing_daily.groupBy("style", "order_date").agg(F.sum("quantity").alias("quantity"))
    n = F.col("__season_n")
    joined = keys.join(overall, "style", "inner").where(sales.sold_within(n, inp.span, inp.cfg))
    return joined.groupBy("style", "__season_n").agg(F.sum("quantity").alias("sold_items_season"))


def _empty_competitors(g: DataFrame, prefix: str) -> DataFrame:
    cols = {}
    for scope in ("all", "important"):
        for f, t in comp.SUMMARY_TYPES.items():
            cols[f"{prefix}_{f}_{scope}"] = F.lit(0).cast("bigint") if f == "count" else F.array().cast(t)
    return g.withColumns(cols)


def _feature(name: str):
    for scope, prefix in (("style", "__style"), ("product", "__product")):
        for kind in ("all", "important"):
            if name == f"{scope}_count_{kind}_competitors":
                return F.col(f"{prefix}_count_{kind}").alias(name)
            for src, lst in SUMMARY_TO_FEATURE.items():
                if name == f"{scope}_{kind}_competitors_{lst}":
                    return F.col(f"{prefix}_{src}_{kind}").alias(name)
    if name == "price_from":
        return F.lit(None).cast("double").alias(name)
    if name == "nodes_path":
        return F.lit("").alias(name)
    return F.col(name)


def decide(features: DataFrame, inp: JobInputs, strategy: str | None = None) -> DataFrame:
    """Decisions for the feature rows, with the change counter advanced."""
    cfg = inp.cfg
    d = rules.recommend_prices(
        features, cfg.run_timestamp, cfg.allow_increase, cfg.alone_factor, cfg.sale_alone_factor, strategy
    )
    return rules.advance_change_counter(d)


def publishable_outputs(decisions: DataFrame, inp: JobInputs) -> dict[str, DataFrame]:
    """Review table, localised prices, rollout selection and feed rows."""
    cfg = inp.cfg
    pub = xp.publishable_prices(decisions)
    review = xp.price_review(pub)
    local = xp.localize_prices(pub, cfg.countries, inp.rates)
    rolled = xp.rollout_filter(local, cfg.rollout_brands, cfg.rollout_min_discount)
    feed = xp.price_feed(rolled, inp.materials, cfg.now, cfg.shop_code)
    return {"publishable": pub, "review": review, "localized": local, "rollout": rolled, "feed": feed}


def reprice_run(
    inp: JobInputs,
    root: str,
    write_history: bool = True,
    write_feed: bool = True,
) -> dict[str, DataFrame]:
    """The whole nightly run under ``root``.

    The features and then the decisions are computed once and stored as the
    run's audit copies. The decision rules run over the stored features, and
    the history, feed and dashboard are all built from the stored decisions.
    Each stored copy cuts the lineage: the rule plan is analysed over a plain
    scan rather than over the whole feature plan, and a lost executor repeats
    only the work since the last stored copy.
    """
    cfg = inp.cfg
    audit_root = f"{root}/audit"
    stores.write_run_audit({"features": build_features(inp)}, audit_root, cfg.run_date)
    features = stores.read_run_audit(inp.spark, audit_root, "features", cfg.run_date).drop("run_date")
    stores.write_run_audit({"decisions": decide(features, inp)}, audit_root, cfg.run_date)
    stored = stores.read_run_audit(inp.spark, audit_root, "decisions", cfg.run_date).drop("run_date")
    out = publishable_outputs(stored, inp)
    if write_history:
        hist.write_history(hist.history_rows_from_decisions(stored, cfg.run_timestamp), f"{root}/history")
    if write_feed:
        millis = int(cfg.now.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        stores.write_feed(out["feed"], f"{root}/feed/{millis}")
    dashboard = xp.pricing_dashboard(stored, inp.dashboard_sales, cfg.run_date, cfg.aggregate_dashboard_orders)
    stores.write_feed(dashboard, f"{root}/dashboard/{cfg.run_date.isoformat()}", header=True)
    return {"decisions": stored, "dashboard": dashboard, **out}
