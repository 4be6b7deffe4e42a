"""Named queries over a folder of input tables.

Each function takes a session and the folder holding ``<table>.parquet``
files and returns a DataFrame. Queries that write (stores, feeds, streams)
use a fresh folder under the session's shared folder
(``spark.checkpoint.dir``), so separate runs never see each other's output.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.functions import norm
from pricecraft.operators import ads as ads_ops
from pricecraft.operators import competitors as comp
from pricecraft.operators import exports as xp
from pricecraft.operators import extracts as ex
from pricecraft.operators import policy
from pricecraft.operators import rules
from pricecraft.operators import sales
from pricecraft.operators import settings_tables as st
from pricecraft.plans import pricing
from pricecraft.plans.inputs import JobInputs, country_grid
from pricecraft.session import apply_job_conf, fresh_path
from pricecraft.sources import history as hist
from pricecraft.sources.settings import read_settings_sheet as _read_sheet


def _inputs(spark: SparkSession, folder: str, cfg: RunConfig | None = None) -> JobInputs:
    apply_job_conf(spark)
    return JobInputs(spark, folder, cfg)


# --- jobs -------------------------------------------------------------------


def reprice_run(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    out = pricing.reprice_run(inp, fresh_path(spark, "reprice"))
    return out["decisions"]


def backfill_pricing_days(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """Reprice the last ``days`` run dates up to D in date order; each day
    reads the history the previous day wrote."""
    from pricecraft.plans.backfill import backfill

    base = RunConfig()
    start = base.run_date - dt.timedelta(days=days - 1)
    return backfill(spark, folder, start, base.run_date, fresh_path(spark, "backfill"), base)


# --- loaders ----------------------------------------------------------------


def load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).order_lines()


def read_settings_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).settings


def current_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).rates


def manual_list_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).manual_prices


def latest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).catalog


def upsert_price_history(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    root = fresh_path(spark, "history")
    hist.write_history(hist.merge_history_rows(inp.t.price_history), root)
    return spark.read.parquet(root).select(*hist.HISTORY_COLUMNS)


def read_price_history(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    cfg = inp.cfg
    root = fresh_path(spark, "history")
    hist.write_history(hist.merge_history_rows(inp.t.price_history), root)
    return hist.read_history(spark, root, cfg.days_before(cfg.history_lookback_days), cfg.days_before(1))


def history_as_json(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    cfg = inp.cfg
    root = fresh_path(spark, "history_json")
    hist.write_history(hist.merge_history_rows(inp.t.price_history), root, fmt="json")
    return hist.read_history(spark, root, cfg.days_before(cfg.history_lookback_days), cfg.days_before(1), fmt="json")


# --- extracts ---------------------------------------------------------------


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).products


def material_map(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).materials


def style_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).hierarchy


def live_styles(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).live


def inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).inventory(1).select("brand", "style", "quantity", "balance_date")


def ads_daily(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return ex.ads_daily(inp.t.ad_stats, inp.t.articles, inp.cfg)


def current_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).current_prices


def prices_in_eur(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    ex.require_rates(inp.rates)
    return inp.prices_eur


def override_base_price(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    ex.require_rates(inp.rates)
    return inp.prices


def competitor_offers(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return ex.competitor_offers(inp.t.scraped_offers, inp.cfg)


def daily_style_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).daily_sales


# --- settings ---------------------------------------------------------------


def relevant_competitors(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).competitors


def discount_ladders(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).ladders


def ladder_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).ladder_overrides


def brand_discounts(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).brand_discounts


def discount_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).discount_ranges


def sell_through_settings(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).sell_through


def season_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).season_overrides


def margin_settings(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).margins


def undercut_targets(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).undercut_targets


def group_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).group_rules


def style_country_settings(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).switches


def style_settings(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).style_settings


# --- competitors ------------------------------------------------------------


def flag_own_shop(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return comp.flag_own_shop(ex.competitor_offers(inp.t.scraped_offers, inp.cfg), inp.cfg.own_shop_tokens)


def flag_important_competitors(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    offers = ex.competitor_offers(inp.t.scraped_offers, inp.cfg)
    return comp.flag_important_competitors(offers, inp.competitors, inp.cfg.competitor_match_threshold)


def match_search_results(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    results = inp.t.scraped_offers.select("search_query", "link", "title").distinct()
    return comp.match_search_results(results, inp.cfg.search_match_threshold)


def tag_brands(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return comp.tag_brands(inp.t.articles, inp.t.style_master)


def tag_site_country(spark: SparkSession, folder: str) -> DataFrame:
    return st.tag_site_country(_inputs(spark, folder).settings)


def offers_in_eur(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    offers = ex.competitor_offers(inp.t.scraped_offers, inp.cfg)
    return comp.offers_in_eur(offers, inp.cfg.countries, inp.rates)


def latest_offers(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    offers = ex.competitor_offers(inp.t.scraped_offers, inp.cfg)
    return comp.latest_offers(comp.offers_in_eur(offers, inp.cfg.countries, inp.rates))


def plausible_offers(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    cols = comp.OFFER_COLUMNS + ["price_eur", "base_price"]
    return inp.plausible.select(*cols)


def competitor_summary(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    s = inp.style_competitors
    return s.select(
        "style", "country_code",
        "count_all", "shops_all", "links_all", "prices_all",
        "count_important", "shops_important", "links_important", "prices_important",
    )


def attach_competitors(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    grid = country_grid(inp.catalog_styles, inp.cfg.country_codes)
    out = comp.attach_competitors(grid, inp.style_competitors, "style", "style")
    return out.select(
        "style", "country_code",
        "style_count_all", "style_links_all", "style_prices_all",
        "style_count_important", "style_links_important", "style_prices_important",
    )


def stream_latest_offers(spark: SparkSession, folder: str) -> DataFrame:
    from pricecraft.streaming.offers import run_latest_offers_stream

    inp = _inputs(spark, folder)
    root = fresh_path(spark, "offers_stream")
    return run_latest_offers_stream(spark, inp.t.path("scraped_offers"), inp.rates, inp.cfg, root)


def stream_daily_style_sales(spark: SparkSession, folder: str) -> DataFrame:
    from pricecraft.streaming.sales import run_daily_sales_stream

    inp = _inputs(spark, folder)
    root = fresh_path(spark, "sales_stream")
    return run_daily_sales_stream(spark, inp.t.path("order_items"), inp.t.order_headers, inp.t.articles, inp.cfg, root)


# --- sales ------------------------------------------------------------------


def sales_lookback_cube(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return sales.sales_lookback_cube(inp.pricing_daily, inp.span, inp.cfg)


def sold_in_windows(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).sold_windows


def product_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).product_demand


def style_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).style_demand


def first_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).first_sales


def _policy_grid(inp: JobInputs) -> DataFrame:
    """Catalog grid with the regime, hierarchy, ladder and season columns."""
    return sales.season_window(_ladder_grid(inp), inp.season_overrides, inp.first_sales, inp.cfg)


def _ladder_grid(inp: JobInputs) -> DataFrame:
    """Catalog grid with the regime, hierarchy and ladder columns; reads no orders."""
    base = inp.style_settings.select("style", "product_name", "brand", "category").join(inp.hierarchy, "style", "left")
    grid = country_grid(base, inp.cfg.country_codes)
    g = policy.effective_category(grid, inp.undercut_targets, inp.stock, inp.cfg.low_stock_limit)
    return policy.resolve_ladder(g, inp.ladders, inp.ladder_overrides)


def season_window(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    g = _policy_grid(inp)
    return g.select("style", "country_code", "effective_category", "season_weeks", "season_length", "days_from_season_start")


def _sell_power_grid(inp: JobInputs) -> DataFrame:
    g = _policy_grid(inp).join(inp.stock.withColumnRenamed("quantity", "quantity_in_inventory"), "style", "left")
    return sales.sell_power(g, inp.pricing_daily, inp.sell_through, inp.span, inp.cfg)


def sell_power(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    g = _sell_power_grid(inp)
    return g.select(
        "style", "country_code", "season_length", "days_from_season_start", "quantity_in_inventory",
        "ST_setting", "ST_rate_pct", "sell_through_day", "sell_through_week", "sell_power_day", "sell_power_week",
    )


def markdown_level(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    g = policy.markdown_level(_sell_power_grid(inp), inp.cfg.default_sell_through_rate)
    return g.select(
        "style", "country_code", "effective_category", "sell_power_week",
        "ST_discount_level", "min_discount_ST", "max_discount_ST", "ST_setting", "ST_rate_pct",
    )


def discount_bounds(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    g = policy.markdown_level(_sell_power_grid(inp), inp.cfg.default_sell_through_rate)
    g = g.join(inp.switches.select("style", "country_code", F.col("manual_discount").alias("overriden_discount")), ["style", "country_code"], "left")
    g = policy.discount_bounds(g, inp.brand_discounts, inp.discount_ranges, inp.undercut_targets)
    return g.select("style", "country_code", "brand", "effective_category", "overriden_discount", "min_discount", "max_discount")


def stock_ratios(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return sales.stock_ratios(inp.catalog_styles, inp.stock, inp.earlier_stock, inp.sold_windows)


def flag_new_products(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).new_flags


def previous_sell_power(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).previous_power


def days_since_change(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).changes


def scoring_flags(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    grid = country_grid(inp.catalog_styles, inp.cfg.country_codes)
    return policy.scoring_flags(
        grid, inp.style_settings.select("style", "master_switch", "changed_last_days"), inp.switches, inp.changes
    )


# --- ads --------------------------------------------------------------------


def ads_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).ads_rows


def ads_previous_day(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).ads_previous


def ads_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).ads_trend


def match_pricing_group(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).group_match


def group_ads_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).group_trend


def total_demand(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    grid = country_grid(inp.catalog_styles, inp.cfg.country_codes)
    return ads_ops.total_demand(grid, inp.ads_trend, inp.group_trend, inp.group_match)


def effective_category(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    grid = country_grid(inp.style_settings.select("style", "category"), inp.cfg.country_codes)
    g = policy.effective_category(grid, inp.undercut_targets, inp.stock, inp.cfg.low_stock_limit)
    return g.select("style", "country_code", "category", "effective_category")


def resolve_ladder(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    g = _ladder_grid(inp)
    return g.select(
        "style", "country_code", "ladder_category", F.col("ladder_source").alias("source"),
        "season_weeks", "level_1", "level_2", "level_3", "level_4", "level_5",
    )


# --- features and decisions -------------------------------------------------


def pricing_features(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.stored_features(_inputs(spark, folder))


def _step_view(features: DataFrame, inp: JobInputs) -> DataFrame:
    cfg = inp.cfg
    return rules.prepare_steps(features, cfg.allow_increase, cfg.alone_factor, cfg.sale_alone_factor)


STEP_KEYS = ["style", "country_code", "category", "price", "base_price", "min_discount", "max_discount"]


def raise_prices(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    s = _step_view(pricing.stored_features(inp), inp)
    return s.select(*STEP_KEYS, "raise_code", "raise_price")


def lower_prices(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    s = _step_view(pricing.stored_features(inp), inp)
    return s.select(*STEP_KEYS, F.col("__lo").alias("lowest_allowed_price"), "lower_code", "lower_price")


def hold_recent_changes(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    s = _step_view(pricing.stored_features(inp), inp)
    return s.select(*STEP_KEYS, "changed_last_days", "style_important_competitors_price_change_day", "hold")


def apply_guardrails(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    d = pricing.decide(pricing.stored_features(inp), inp)
    return d.select(*STEP_KEYS, "strategy", "recom_change", "recom_price", "lowest_allowed_price", "highest_allowed_price")


def _forced(spark: SparkSession, folder: str, strategy: str) -> DataFrame:
    inp = _inputs(spark, folder)
    d = pricing.decide(pricing.stored_features(inp), inp, strategy=strategy)
    return d.select(*STEP_KEYS, "strategy", "nodes_path", "recom_change", "recom_price")


def price_by_sell_power(spark: SparkSession, folder: str) -> DataFrame:
    return _forced(spark, folder, "sell_power")


def price_by_margin(spark: SparkSession, folder: str) -> DataFrame:
    return _forced(spark, folder, "margin")


def price_by_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _forced(spark, folder, "demand")


def price_for_sale(spark: SparkSession, folder: str) -> DataFrame:
    return _forced(spark, folder, "sale")


def keep_group_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _forced(spark, folder, "group_keep")


def raise_group_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _forced(spark, folder, "group_increase")


def lower_group_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _forced(spark, folder, "group_decrease")


def undercut_competitors(spark: SparkSession, folder: str) -> DataFrame:
    return _forced(spark, folder, "undercut")


def _decisions(inp: JobInputs) -> DataFrame:
    return pricing.stored_decisions(inp)


def recommend_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _decisions(_inputs(spark, folder))


def advance_change_counter(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    feats = pricing.stored_features(inp)
    d = pricing.decide(feats, inp)
    before = feats.select("style", "country_code", F.col("last_changed_days_ago").alias("previous_counter"))
    return d.select("style", "country_code", "recom_change", "last_changed_days_ago").join(before, ["style", "country_code"], "left")


def publishable_prices(spark: SparkSession, folder: str) -> DataFrame:
    return xp.publishable_prices(_decisions(_inputs(spark, folder)))


def price_review(spark: SparkSession, folder: str) -> DataFrame:
    return xp.price_review(xp.publishable_prices(_decisions(_inputs(spark, folder))))


def localize_prices(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    pub = xp.publishable_prices(_decisions(inp))
    loc = xp.localize_prices(pub, inp.cfg.countries, inp.rates)
    return loc.select("country_code", "brand", "style", "currency", "recom_price", "recom_price_local_currency")


def rollout_filter(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    pub = xp.localize_prices(xp.publishable_prices(_decisions(inp)), inp.cfg.countries, inp.rates)
    out = xp.rollout_filter(pub, inp.cfg.rollout_brands, inp.cfg.rollout_min_discount)
    return out.select("country_code", "brand", "style", "base_price", "recom_price", "recom_price_local_currency", "currency")


def pricing_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return xp.pricing_dashboard(_decisions(inp), inp.dashboard_sales, inp.cfg.run_date, inp.cfg.aggregate_dashboard_orders)


def decision_mix(spark: SparkSession, folder: str) -> DataFrame:
    return xp.decision_mix(_decisions(_inputs(spark, folder)))


def price_corridor(spark: SparkSession, folder: str) -> DataFrame:
    return xp.price_corridor(_decisions(_inputs(spark, folder)))


def top_seller_sample(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return xp.top_seller_sample(_decisions(inp), inp.cfg.top_seller_k)


def feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return xp.feed_audit(pricing.publishable_outputs(_decisions(inp), inp)["feed"])


AUDIT_SCHEMA = (
    "run_date date, country_code string, style string, run_ts timestamp, sell_power_week double, "
    "price_original_currency double, last_changed_days_ago int, recom_change string, master_switch int"
)


# --- catalog upkeep ---------------------------------------------------------


def latest_purchase_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Last known unit purchase cost in EUR per country and style."""
    inp = _inputs(spark, folder)
    latest = sales.latest_purchase_cost(inp.t.purchase_costs.where("not isnan(unit_cost)").withColumn("style", norm("style")))
    return latest.select("country_code", "style", F.col("purchase_price").alias("unit_cost"))


def margin_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Margin against target per style and country, from the costs known on the run date."""
    inp = _inputs(spark, folder)
    out = sales.margin_gap(inp.prices.select("style", "country_code", "price", "base_price"), inp.costs, inp.margins)
    return out.select(
        "style", "country_code", "price", "purchase_price", "expected_margin", "expected_margin_use_in_country", "diff_to_expected_margin"
    )
