"""Run configuration shared by every job.

Operators never read the clock: the run date and the wall-clock instant of a
run are part of the configuration, so reruns and backfills are reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# The active shop countries in their configured order, with the currency each
# one prices in. The order matters: the change counter is read back per style
# and the last configured country wins.
COUNTRIES: tuple[tuple[str, str], ...] = (
    ("AT", "EUR"),
    ("FR", "EUR"),
    ("DE", "EUR"),
    ("CH", "CHF"),
    ("GB", "GBP"),
)

# Pricing regimes that take their min/max discount from a range sheet.
RANGE_CATEGORIES: tuple[str, ...] = (
    "TEAM_SALE",
    "DROPSHIPMENT",
    "CARRYOVERS",
    "TEAMSPORT_OVERSTOCK",
    "TOTAL_CLEARANCE",
    "INDOOR_SHOES",
)

# Regimes whose bounds come from the markdown ladder.
LADDER_CATEGORIES: tuple[str, ...] = ("ST", "HARD_SALE", "SOFT_SALE", "ENTRY_SALE")

# Columns of the category list sheet, left to right; the rightmost match wins.
CATEGORY_LIST_ORDER: tuple[str, ...] = (
    "HARD_SALE",
    "SOFT_SALE",
    "ENTRY_SALE",
    "IMP",
    "DESTROY_COMPETITORS",
    "TEAM_SALE",
    "DROPSHIPMENT",
    "CARRYOVERS",
    "TEAMSPORT_OVERSTOCK",
    "TOTAL_CLEARANCE",
    "INDOOR_SHOES",
)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one pricing, catalog or watchlist run.

    ``run_date`` is D, the business day being priced (the day before the
    wall-clock day T on which the nightly job starts).
    """

    run_date: dt.date = dt.date(2026, 11, 30)
    countries: tuple[tuple[str, str], ...] = COUNTRIES
    # Ad accounts of our own shop contain this token (case-sensitive).
    shop_token: str = "Stridewell"
    # Offers whose link or seller contains one of these are our own listings.
    own_shop_tokens: tuple[str, ...] = ("Stridewell", "stridewell")
    # Order lines of the web shop.
    sales_org: str = "1000"
    channel: str = "10"
    order_history_start: dt.date = dt.date(2024, 1, 1)
    order_lookback_days: int = 190
    offer_lookback_days: int = 3
    offer_match_threshold: float = 90.0
    competitor_match_threshold: float = 90.0
    search_match_threshold: float = 95.0
    history_lookback_days: int = 6
    ads_lookback_days: int = 14
    stock_entity: int = 10
    earlier_snapshot_rank: int = 1
    low_stock_limit: int = 5
    default_sell_through_rate: float = 100.0
    release_wait_fallback: int = 14
    default_release_wait: int = 21
    # Plausibility window for competitor prices.
    min_offer_price: float = 0.0
    max_offer_price: float = 1000.0
    # Strategy switches.
    allow_increase: bool = True
    alone_factor: float = 0.98
    sale_alone_factor: float = 0.95
    # Use the scraper's in-stock flag and daily price change (nulls become
    # "in stock" and "no change"); when False every offer counts as in stock
    # with no change.
    use_offer_stock_signals: bool = True
    # Look up competitors per product as well as per style.
    product_competitors: bool = False
    # Convert each offer by its own currency instead of the country's.
    offers_in_row_currency: bool = False
    # Ads trend pairing: "daily_pairs" pairs daily rows, "period_totals"
    # compares the sums of the two periods.
    ads_trend_mode: str = "daily_pairs"
    # Catalog refresh keeps manual discounts and cooldowns when True.
    preserve_overrides: bool = False
    # Publishing.
    rollout_brands: tuple[str, ...] | None = None
    rollout_min_discount: float = 0.05
    shop_code: str = "WEB"
    # Dashboard sums the run date's order lines per key when True, instead of
    # repeating a decision once per order line.
    aggregate_dashboard_orders: bool = True
    watchlist_days: int = 30
    watchlist_min_unit_price: float = 20.0
    watchlist_limit: int = 3000
    top_styles_k: int = 50
    top_seller_k: int = 100
    # Wall-clock time of the nightly pricing run, on day T.
    run_clock: dt.time = dt.time(2, 10)
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def wall_date(self) -> dt.date:
        """T, the wall-clock day of the run (the day after D)."""
        return self.run_date + dt.timedelta(days=1)

    @property
    def run_timestamp(self) -> dt.datetime:
        """The decision stamp: the run date at 23:59."""
        return dt.datetime.combine(self.run_date, dt.time(23, 59))

    @property
    def now(self) -> dt.datetime:
        """Wall-clock instant of the run, used for feed validity and file names."""
        return dt.datetime.combine(self.wall_date, self.run_clock)

    @property
    def country_codes(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.countries)

    def days_before(self, n: int) -> dt.date:
        return self.run_date - dt.timedelta(days=n)

    def with_run_date(self, run_date: dt.date) -> "RunConfig":
        return replace(self, run_date=run_date)
