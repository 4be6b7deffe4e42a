"""The input tables of the jobs, read from one folder of Parquet files.

Each table is a lazy DataFrame. Articles and exchange rates come without
repeated rows; those of orders go where headers and items meet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

TABLE_NAMES: tuple[str, ...] = (
    "articles",
    "style_master",
    "order_headers",
    "order_items",
    "fx_daily",
    "stock_balances",
    "ad_stats",
    "price_list",
    "scraped_offers",
    "catalog_snapshot",
    "price_history",
    "settings_cells",
    "purchase_costs",
)


class Tables:
    """Lazy access to the tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """The table as stored, with zone-less timestamps read as session
        (UTC) timestamps so load and run times compare with timestamps the
        jobs make themselves."""
        df = self.spark.read.parquet(self.path(name))
        ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
        if not ntz:
            return df
        return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])

    @cached_property
    def articles(self) -> DataFrame:
        return self.raw("articles").dropDuplicates()

    @cached_property
    def style_master(self) -> DataFrame:
        return self.raw("style_master")

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.raw("order_headers")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.raw("order_items")

    @cached_property
    def fx_daily(self) -> DataFrame:
        return self.raw("fx_daily").dropDuplicates()

    @cached_property
    def stock_balances(self) -> DataFrame:
        return self.raw("stock_balances")

    @cached_property
    def ad_stats(self) -> DataFrame:
        return self.raw("ad_stats")

    @cached_property
    def price_list(self) -> DataFrame:
        return self.raw("price_list")

    @cached_property
    def scraped_offers(self) -> DataFrame:
        return self.raw("scraped_offers")

    @cached_property
    def catalog_snapshot(self) -> DataFrame:
        return self.raw("catalog_snapshot")

    @cached_property
    def price_history(self) -> DataFrame:
        return self.raw("price_history")

    @cached_property
    def settings_cells(self) -> DataFrame:
        return self.raw("settings_cells")

    @cached_property
    def purchase_costs(self) -> DataFrame:
        return self.raw("purchase_costs")

    @cached_property
    def fx_reference_xml(self) -> DataFrame:
        return self.raw("fx_reference_xml")

    @cached_property
    def manual_price_files(self) -> DataFrame:
        return self.raw("manual_price_files")

    @cached_property
    def history_list_text(self) -> DataFrame:
        return self.raw("history_list_text")
