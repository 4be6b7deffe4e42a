"""Named queries that look back on pricing or check its input: what repricing
achieved, which input rows it can't use, and what changed settings would do.

Like those of ``queries``, each takes a session and the folder of input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.operators import competitors as comp
from pricecraft.operators import extracts as ex
from pricecraft.operators import faults, results
from pricecraft.plans.catalog_refresh import best_sellers
from pricecraft.plans.inputs import JobInputs, country_grid
from pricecraft.plans.nightly import run_nights
from pricecraft.session import apply_job_conf, fresh_path
from pricecraft.sources import files
from pricecraft.sources import history as hist

FIRST_DAY = dt.date(1900, 1, 1)  # before any scraped offer
SUMMARY_LISTS = [f"{column}_{scope}" for scope in ("all", "important") for column in ("count", "shops", "links", "prices")]


def _inputs(spark: SparkSession, folder: str) -> JobInputs:
    apply_job_conf(spark)
    return JobInputs(spark, folder)


def _lines_since(inp: JobInputs, days: int) -> DataFrame:
    """The order lines of the last ``days`` days up to today."""
    return inp.order_lines(inp.cfg.wall_date - dt.timedelta(days=days), inp.cfg.wall_date)


def nightly_cycle(spark: SparkSession, folder: str, nights: int = 2) -> DataFrame:
    """The decisions of the last ``nights`` nights, each run on the catalog and the
    history that the night before left."""
    last = RunConfig().run_date
    return run_nights(spark, folder, fresh_path(spark, "nights"), last - dt.timedelta(days=nights - 1), last)


def read_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reference rates from the central bank's XML files."""
    return files.fx_rates(_inputs(spark, folder).t.fx_reference_xml)


def read_manual_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Manual EUR list prices from the merchants' CSV files."""
    return files.manual_prices(_inputs(spark, folder).t.manual_price_files)


def audit_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that pricing can't use, from the quarantine table that they go to."""
    inp = _inputs(spark, folder)
    t = inp.t
    return inp.keep(faults.faulty_order_lines(t.order_headers, t.order_items, t.articles, t.fx_daily, inp.cfg))


def audit_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Settings rows that pricing passes over in silence."""
    inp = _inputs(spark, folder)
    return faults.ignored_settings(inp.settings, inp.catalog)


def realised_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin earned over the last 30 days, per brand and country."""
    inp = _inputs(spark, folder)
    return results.realised_margin(_lines_since(inp, 30), inp.t.purchase_costs)


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold in the three days before and after each price change."""
    inp = _inputs(spark, folder)
    changes = hist.merge_history_rows(inp.t.price_history)
    return results.price_change_impact(changes, inp.daily_sales, inp.cfg, days=3)


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """How units react to the selling price over the last 26 weeks."""
    inp = _inputs(spark, folder)
    return results.price_elasticity(_lines_since(inp, 26 * 7 - 1), inp.cfg)


def ad_return(spark: SparkSession, folder: str) -> DataFrame:
    """Advertising cost beside revenue over the last two weeks."""
    inp = _inputs(spark, folder)
    start = inp.cfg.wall_date - dt.timedelta(days=14)
    return results.ad_return(ex.ads_daily(inp.t.ad_stats, inp.t.articles, inp.cfg, start, inp.cfg.wall_date), _lines_since(inp, 14))


def price_position(spark: SparkSession, folder: str) -> DataFrame:
    """Our prices against the important competitors', night by night."""
    return results.price_position(_inputs(spark, folder).t.history_list_text)


def unapplied_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Published prices that the shop didn't charge by the next night."""
    return results.unapplied_prices(_inputs(spark, folder).t.history_list_text)


def competitor_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How the cheapest important competitor's price moved over all scrape days."""
    inp = _inputs(spark, folder)
    offers = ex.competitor_offers(inp.t.scraped_offers, inp.cfg, start=FIRST_DAY)
    offers = comp.flag_own_shop(comp.offers_in_eur(offers, inp.cfg.countries, inp.rates), inp.cfg.own_shop_tokens).where("not is_own")
    important = comp.flag_important_competitors(offers, inp.competitors, inp.cfg.competitor_match_threshold).where("is_important")
    return comp.competitor_price_trend(comp.with_plausible_price(important, inp.prices, inp.cfg))


def product_competitor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor counts and offer lists per product, over all its styles."""
    inp = _inputs(spark, folder)
    summary = comp.competitor_summary(comp.offers_with_product(inp.plausible_flagged, inp.catalog), "product_name")
    return summary.select("product_name", "country_code", *SUMMARY_LISTS)


def scrape_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """What scraping brought for each style of the watchlist in each country."""
    inp = _inputs(spark, folder)
    watched = country_grid(best_sellers(inp).select("brand", "style"), inp.cfg.country_codes)
    offers = ex.competitor_offers(inp.t.scraped_offers, inp.cfg)
    return comp.scrape_coverage(watched, inp.t.scraped_offers, offers, inp.plausible, inp.cfg)
