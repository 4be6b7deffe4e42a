"""Shared intermediate tables of the jobs, built lazily from the input tables.

``JobInputs`` names every intermediate result once, so a job that needs the
same table twice (for example the latest catalog) builds one plan for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.functions import norm
from pricecraft.operators import ads as ads_ops
from pricecraft.operators import competitors as comp
from pricecraft.operators import extracts as ex
from pricecraft.operators import policy
from pricecraft.operators import sales
from pricecraft.operators import settings_tables as st
from pricecraft.session import fresh_path, path_exists
from pricecraft.sources.settings import read_settings_sheet, sheet_rows
from pricecraft.sources.tables import Tables


# Intermediates that depend on the tables and the configured countries but
# not on the run date. A backfill builds them on its first day and reuses
# them on every later day.
DATE_FREE: tuple[str, ...] = (
    "settings", "competitors", "ladders", "ladder_overrides", "brand_discounts", "discount_ranges",
    "sell_through", "season_overrides", "margins", "undercut_targets", "group_rules", "manual_prices",
    "products", "materials", "hierarchy", "live", "catalog", "catalog_styles", "style_settings",
    "switches", "group_match",
)
# Those of them that don't depend on the catalog either.
CATALOG_FREE = tuple(n for n in DATE_FREE if n not in ("catalog", "catalog_styles", "style_settings", "switches"))
# Intermediates that no settings sheet plays a part in.
SETTINGS_FREE: tuple[str, ...] = (
    "products", "materials", "hierarchy", "live", "catalog", "catalog_styles", "style_settings", "switches", "new_flags",
    "stock", "recent_sales", "pricing_daily", "span", "sold_windows", "product_demand", "style_demand", "first_sales",
    "rates", "current_prices", "prices_eur", "ads_rows", "ads_previous", "ads_trend", "previous_power", "changes", "costs",
)

# What the features read, in steps: no table needs another one of its own step.
FEATURE_TABLES: tuple[tuple[str, ...], ...] = (
    ("recent_sales", "ads_rows", "settings", "catalog", "hierarchy", "materials", "stock", "rates", "costs", "history"),
    (
        "pricing_daily", "prices", "style_settings", "switches", "catalog_styles", "new_flags", "ads_previous", "ads_trend",
        "changes", "previous_power", "competitors", "ladders", "ladder_overrides", "brand_discounts", "discount_ranges",
        "sell_through", "season_overrides", "margins", "undercut_targets", "group_rules",
    ),
    ("style_competitors", "group_match", "group_trend", "span", "first_sales"),
    ("sold_windows", "product_demand", "style_demand"),
)


class JobInputs:
    """Lazy intermediate tables of one run over one folder of tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cfg: RunConfig | None = None,
        history: DataFrame | None = None,
        materialize: bool = True,
        given: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.t = Tables(spark, folder)
        self.cfg = cfg or RunConfig()
        self._history = history
        self.materialize = materialize
        self.__dict__.update(given or {})  # used instead of what the tables would give

    def keep(self, df: DataFrame) -> DataFrame:
        """Store an intermediate that several branches of a job read as
        Parquet in the shared folder, and continue from the stored copy.

        Its plan runs once (one job, unlike an RDD checkpoint, which computes
        twice), later plans stay short, an executor loss only repeats work
        since the last stored table, and the planner sees the stored size, so
        small tables are broadcast from the start.
        """
        if not self.materialize:
            return df
        path = fresh_path(self.spark, "work")
        df.write.mode("overwrite").parquet(path)
        stored = self.spark.read.parquet(path)
        stored._stored = True
        return stored

    def store_feature_tables(self) -> None:
        """Build and store every table that the features are joined from.

        The joins then read stored tables of known size, whose own shuffles are done.
        Most are small and leave the cluster idle, so those of a step run side by side.
        """
        if not self.materialize:
            return

        def store(name: str) -> None:
            table = getattr(self, name)
            if isinstance(table, DataFrame) and not getattr(table, "_stored", False):
                self.__dict__[name] = self.keep(table)

        for step in FEATURE_TABLES:
            with ThreadPoolExecutor(len(step)) as pool:
                list(pool.map(store, step))

    def reuse(self, other: "JobInputs", names: Iterable[str] = DATE_FREE) -> None:
        """Take over the intermediates that ``other`` has already built over the
        same tables and countries. By default those that no run date plays a part in."""
        if other.t.folder != self.t.folder or other.cfg.countries != self.cfg.countries:
            return
        for name in names:
            if name in other.__dict__:
                self.__dict__.setdefault(name, other.__dict__[name])

    # --- settings -----------------------------------------------------------
    @cached_property
    def settings(self) -> DataFrame:
        return self.keep(read_settings_sheet(self.t.settings_cells))

    @cached_property
    def competitors(self) -> DataFrame:
        return st.relevant_competitors(self.settings)

    @cached_property
    def ladders(self) -> DataFrame:
        return st.discount_ladders(self.settings)

    @cached_property
    def ladder_overrides(self) -> DataFrame:
        return st.ladder_overrides(self.settings)

    @cached_property
    def brand_discounts(self) -> DataFrame:
        return st.brand_discounts(self.settings)

    @cached_property
    def discount_ranges(self) -> DataFrame:
        return st.discount_ranges(self.settings)

    @cached_property
    def sell_through(self) -> DataFrame:
        return st.sell_through_settings(self.settings)

    @cached_property
    def season_overrides(self) -> DataFrame:
        return st.season_overrides(self.settings)

    @cached_property
    def margins(self) -> DataFrame:
        return st.margin_settings(self.settings)

    @cached_property
    def undercut_targets(self) -> DataFrame:
        return st.undercut_targets(self.settings)

    @cached_property
    def group_rules(self) -> DataFrame:
        return st.group_rules(self.settings)

    @cached_property
    def manual_prices(self) -> DataFrame:
        return ex.manual_list_prices(sheet_rows(self.settings, "manual_prices", ["material_number", "list_price_eur"]))

    # --- articles and catalog ------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        return ex.product_catalog(self.t.articles)

    @cached_property
    def materials(self) -> DataFrame:
        return self.keep(ex.material_map(self.t.articles))

    @cached_property
    def hierarchy(self) -> DataFrame:
        return self.keep(ex.style_hierarchy(self.t.style_master, self.t.articles))

    @cached_property
    def live(self) -> DataFrame:
        return ex.live_styles(self.t.articles)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.keep(ex.latest_catalog(self.t.catalog_snapshot, self.cfg.country_codes))

    @cached_property
    def catalog_styles(self) -> DataFrame:
        return self.catalog.select("style").distinct()

    @cached_property
    def style_settings(self) -> DataFrame:
        return self.keep(st.style_settings(self.catalog))

    @cached_property
    def switches(self) -> DataFrame:
        return self.keep(st.style_country_settings(self.catalog, self.cfg.country_codes))

    @cached_property
    def new_flags(self) -> DataFrame:
        return st.new_product_flags(self.catalog, self.cfg.run_date, self.cfg.release_wait_fallback)

    # --- stock ---------------------------------------------------------------
    def inventory(self, n: int = 1) -> DataFrame:
        return ex.inventory_snapshot(self.t.stock_balances, self.t.style_master, self.cfg.stock_entity, n)

    @cached_property
    def stock(self) -> DataFrame:
        return self.keep(ex.stock_per_style(self.inventory(1)))

    @cached_property
    def earlier_stock(self) -> DataFrame:
        if self.cfg.earlier_snapshot_rank == 1:
            return self.stock
        return ex.stock_per_style(self.inventory(self.cfg.earlier_snapshot_rank))

    # --- orders --------------------------------------------------------------
    def order_lines(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        return ex.order_lines(self.t.order_headers, self.t.order_items, self.t.articles, self.t.fx_daily, self.cfg, start, end)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return self.keep(ex.daily_style_sales(self.t.order_headers, self.t.order_items, self.t.articles, self.cfg))

    def sales_between(self, start: dt.date, end: dt.date) -> DataFrame:
        """Daily sales of a period; its dates reach the scan."""
        return ex.daily_style_sales(
            self.t.order_headers, self.t.order_items, self.t.articles, self.cfg, max(start, self.cfg.order_history_start), end
        )

    @cached_property
    def recent_sales(self) -> DataFrame:
        """Daily sales of the look-back window only."""
        return self.keep(self.sales_between(self.cfg.days_before(self.cfg.order_lookback_days), self.cfg.wall_date))

    @property
    def dashboard_sales(self) -> DataFrame:
        """Sales for the dashboard: daily totals, or the run date's single order lines."""
        if self.cfg.aggregate_dashboard_orders:
            return self.recent_sales
        return self.order_lines(self.cfg.run_date, self.cfg.run_date)

    @cached_property
    def pricing_daily(self) -> DataFrame:
        return self.keep(sales.pricing_daily_sales(self.recent_sales, self.catalog_styles, self.cfg))

    @cached_property
    def span(self):
        return sales.sales_span(self.pricing_daily)

    @cached_property
    def sold_windows(self) -> DataFrame:
        return self.keep(sales.sold_in_windows(self.pricing_daily, self.catalog_styles, self.span, self.cfg))

    @cached_property
    def product_demand(self) -> DataFrame:
        return sales.product_demand(self.pricing_daily, self.catalog, self.span, self.cfg)

    @cached_property
    def style_demand(self) -> DataFrame:
        return sales.style_demand(self.pricing_daily, self.catalog_styles, self.switches, self.span, self.cfg)

    @cached_property
    def first_sales(self) -> DataFrame:
        return sales.first_sale_date(self.pricing_daily, self.catalog)

    # --- prices and fx -------------------------------------------------------
    @cached_property
    def rates(self) -> DataFrame:
        return ex.current_fx_rates(self.t.fx_daily)

    @cached_property
    def current_prices(self) -> DataFrame:
        return ex.current_prices(self.t.price_list)

    @cached_property
    def prices_eur(self) -> DataFrame:
        return ex.prices_in_eur(self.current_prices, self.rates)

    @cached_property
    def prices(self) -> DataFrame:
        return self.keep(ex.override_base_price(self.prices_eur, self.manual_prices, self.materials))

    # --- ads -----------------------------------------------------------------
    def ads_between(self, start: dt.date, end: dt.date) -> DataFrame:
        return ads_ops.ads_ctr(ex.ads_daily(self.t.ad_stats, self.t.articles, self.cfg, start, end))

    @cached_property
    def ads_rows(self) -> DataFrame:
        return self.keep(self.ads_between(self.cfg.days_before(self.cfg.ads_lookback_days), self.cfg.wall_date))

    @cached_property
    def ads_previous(self) -> DataFrame:
        return ads_ops.ads_previous_day(self.ads_rows, self.cfg)

    @cached_property
    def ads_trend(self) -> DataFrame:
        return ads_ops.ads_trend(self.ads_rows, self.cfg, self.cfg.ads_trend_mode)

    @cached_property
    def group_match(self) -> DataFrame:
        return self.keep(policy.match_pricing_group(self.hierarchy, self.group_rules))

    @cached_property
    def group_trend(self) -> DataFrame:
        return ads_ops.group_ads_trend(self.ads_trend, self.hierarchy, self.group_rules)

    # --- competitors ---------------------------------------------------------
    @cached_property
    def offers(self) -> DataFrame:
        return ex.competitor_offers(self.t.scraped_offers, self.cfg, extra_columns=("in_stock", "change_day"))

    @cached_property
    def offers_eur(self) -> DataFrame:
        return comp.offers_in_eur(self.offers, self.cfg.countries, self.rates, self.cfg.offers_in_row_currency)

    @cached_property
    def latest_offers(self) -> DataFrame:
        return comp.latest_offers(self.offers_eur)

    @cached_property
    def plausible(self) -> DataFrame:
        return comp.plausible_offers(self.latest_offers, self.prices, self.cfg)

    @cached_property
    def plausible_flagged(self) -> DataFrame:
        return comp.flag_important_competitors(self.plausible, self.competitors, self.cfg.competitor_match_threshold)

    @cached_property
    def style_competitors(self) -> DataFrame:
        return self.keep(comp.competitor_summary(self.plausible_flagged, "style", self.cfg.use_offer_stock_signals))

    # --- history -------------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        """History rows of [D-6, D-1] (run_date, country_code, style, ...)."""
        if self._history is not None:
            return self._history
        from pricecraft.sources.history import history_window, merge_history_rows

        merged = merge_history_rows(self.t.price_history)
        return history_window(merged, self.cfg)

    @cached_property
    def previous_power(self) -> DataFrame:
        return sales.previous_sell_power(self.history)

    @cached_property
    def changes(self) -> DataFrame:
        return sales.days_since_change(self.history, self.cfg.country_codes)

    @cached_property
    def costs(self) -> DataFrame:
        """The latest purchase cost known on the run date, per country and style;
        none where the folder has no cost table."""
        if not path_exists(self.spark, self.t.path("purchase_costs")):
            return self.spark.createDataFrame([], "country_code string, style string, purchase_price double, cost_date date")
        known = self.t.purchase_costs.where(~F.isnan("unit_cost") & (F.col("cost_date") <= F.lit(self.cfg.run_date)))
        return sales.latest_purchase_cost(known.withColumn("style", norm("style")))


def country_grid(styles: DataFrame, countries: tuple[str, ...]) -> DataFrame:
    """Every style times every configured country, generated per row (no join)."""
    return styles.withColumn("country_code", F.explode(F.array(*[F.lit(c) for c in countries])))


class PeriodFacts:
    """Daily sales and ad rows of several run dates, read from orders and ads once.

    ``given`` hands each run date its own part of them."""

    def __init__(self, spark: SparkSession, folder: str, first: RunConfig, last: RunConfig):
        inp = JobInputs(spark, folder, last)
        self.sales = inp.keep(inp.sales_between(first.days_before(first.order_lookback_days), last.wall_date))
        self.ads = inp.keep(inp.ads_between(first.days_before(first.ads_lookback_days), last.wall_date))

    def given(self, cfg: RunConfig) -> dict[str, DataFrame]:
        def part(rows: DataFrame, day: str, lookback: int) -> DataFrame:
            return rows.where(F.col(day).between(F.lit(cfg.days_before(lookback)), F.lit(cfg.wall_date)))

        return {
            "recent_sales": part(self.sales, "order_date", cfg.order_lookback_days),
            "ads_rows": part(self.ads, "ad_date", cfg.ads_lookback_days),
        }
