"""Exports, reports, discount bounds and conforming appends, checked on small
rows built here (including nulls and text spellings of numbers)."""

import datetime as dt
import uuid

from pyspark.sql.types import StructType

from pricecraft.operators import exports, policy
from pricecraft.operators.exports import price_review, publishable_prices

DECISION_SCHEMA = (
    "style string, country_code string, brand string, product_name string, price double, base_price double, "
    "recom_price double, recom_change string, master_switch int"
)


def _decisions(spark):
    rows = [
        ("a", "DE", "b", "p", 90.0, 100.0, 80.3, "DECREASE", 1),  # publishable
        ("b", "DE", "b", "p", 90.0, 100.0, 90.0, "KEEP", 1),  # unchanged
        ("c", "DE", "b", "p", 90.0, 100.0, 80.0, "NOT ENOUGH DATA", 1),
        ("d", "DE", "b", "p", 90.0, 100.0, 80.0, "DECREASE", 0),  # switched off
        ("e", "DE", "b", "p", 90.0, 100.0, 9.99, "DECREASE", 1),  # under 10% of base
        ("f", "DE", "b", "p", 90.0, 100.0, 10.0, "DECREASE", 1),  # exactly 10% of base
        ("g", "DE", "b", "p", 90.0, 100.0, 100.0, "INCREASE", 1),  # exactly the base
        ("h", "DE", "b", "p", 90.0, 100.0, 100.01, "INCREASE", 1),  # above the base
        ("i", "DE", "b", "p", None, 100.0, 80.0, "DECREASE", 1),  # no current price
        ("j", "DE", "b", "p", 90.0, None, 80.0, "DECREASE", 1),  # no base price
        ("k", "DE", "b", "p", 90.0, 100.0, None, "DECREASE", 1),  # no new price
    ]
    return spark.createDataFrame(rows, DECISION_SCHEMA)


def test_publishable_prices_filter(spark):
    kept = sorted(r["style"] for r in publishable_prices(_decisions(spark)).collect())
    assert kept == ["a", "f", "g", "i"]


def test_review_prices_end_in_95(spark):
    review = price_review(publishable_prices(_decisions(spark)))
    assert review.columns == ["country_code", "brand", "product_name", "style", "base_price", "price", "recom_price"]
    got = {r["style"]: r["recom_price"] for r in review.collect()}
    assert got == {"a": 80.95, "f": 10.95, "g": 100.95, "i": 80.95}


TARGET_DDL = "run_date date, style string, price double, active boolean, n int, seen timestamp"


def _target():
    return StructType.fromDDL(TARGET_DDL)


def test_rollout_keeps_listed_brands_with_enough_discount(spark):
    rows = [("a", "nike", 100.0, 94.9), ("b", "nike", 100.0, 95.0), ("c", "puma", 100.0, 50.0), ("d", None, 100.0, 50.0)]
    prices = spark.createDataFrame(rows, "style string, brand string, base_price double, recom_price double")
    assert [r["style"] for r in exports.rollout_filter(prices, ("nike",)).collect()] == ["a"]
    assert sorted(r["style"] for r in exports.rollout_filter(prices, None).collect()) == ["a", "c", "d"]


def test_price_feed_has_a_row_for_each_sku(spark):
    local = spark.createDataFrame(
        [("nike", "a", "GB", 40.95, "GBP"), ("nike", "b", "DE", 50.95, "EUR")],
        "brand string, style string, country_code string, recom_price_local_currency double, currency string",
    )
    materials = spark.createDataFrame(
        [("nike", "a", "m1"), ("nike", "a", "m2"), ("nike", "b", "Not Defined"), ("puma", "b", "m3")],
        "brand string, style string, material_number string",
    )
    feed = exports.price_feed(local, materials, dt.datetime(2026, 12, 1, 2, 10), "shop")
    start, end = "2026-12-01T02:00:00", "2100-01-01T00:00:00"
    assert sorted(tuple(r) for r in feed.collect()) == [
        (m, 40.95, "DISCOUNT", start, end, "shop-UK", "GBP") for m in ("m1", "m2")
    ]
    audit = {tuple(r) for r in exports.feed_audit(feed.unionByName(feed.where("material_number = 'm1'"))).collect()}
    assert audit == {("sku_country", "m1", "shop-UK", 2), ("sku_country", "m2", "shop-UK", 1), ("status", "DISCOUNT", None, 3)}


def test_decision_mix_counts_labels_with_and_without_category(spark):
    rows = [("ST", "KEEP"), ("ST", "KEEP"), ("IMP", "KEEP"), (None, "DECREASE")]
    mix = exports.decision_mix(spark.createDataFrame(rows, "category string, recom_change string"))
    assert {tuple(r) for r in mix.collect()} == {
        ("category_label", "ST", "KEEP", 2),
        ("category_label", "IMP", "KEEP", 1),
        ("category_label", None, "DECREASE", 1),
        ("label", None, "KEEP", 3),
        ("label", None, "DECREASE", 1),
    }


def test_top_sellers_rank_by_sales_over_all_countries(spark):
    rows = [
        ("a", "DE", 5, 90.0, 1, "KEEP"),
        ("a", "AT", 5, None, 1, "KEEP"),  # no price
        ("b", "DE", 9, 90.0, 1, "KEEP"),
        ("c", "DE", 9, 90.0, 1, "KEEP"),  # ties with b, whose name comes first
        ("d", "DE", 99, 90.0, 0, "KEEP"),  # best seller, but switched off
    ]
    decisions = spark.createDataFrame(
        rows, "style string, country_code string, sold_items_14_days long, price double, master_switch int, recom_change string"
    )
    top = exports.top_seller_sample(decisions, k=3)
    assert sorted((r["style"], r["country_code"]) for r in top.collect()) == [("a", "DE"), ("b", "DE")]


def test_dashboard_adds_the_units_of_the_run_date(spark):
    day = dt.date(2026, 12, 1)
    decisions = spark.createDataFrame(
        [(day, "DE", "nike", "p", s, 100.004, 90.0, 80.0, 0.126, 7.0, "ST", "shoes", "g0", "g1", "g2", 1) for s in ("a", "b")],
        "date date, country_code string, brand string, product_name string, style string, base_price double, price double, "
        "recom_price double, ads_ctr double, ads_impressions double, category string, item_category string, item_group0 string, "
        "item_group1 string, item_group2 string, sold_items_day long",
    )
    sold = spark.createDataFrame(
        [(day, "DE", "a", 2), (day, "DE", "a", 3), (day, "AT", "a", 9), (dt.date(2026, 11, 30), "DE", "b", 4)],
        "order_date date, country_code string, style string, quantity long",
    )
    rows = exports.pricing_dashboard(decisions, sold, day).collect()
    assert sorted((r["style"], r["sold_items_day"], r["base_price"], r["ads_ctr"]) for r in rows) == [
        ("a", 5, 100.0, 0.13),
        ("b", 0, 100.0, 0.13),
    ]
    each = exports.pricing_dashboard(decisions, sold, day, aggregate=False).collect()
    assert sorted((r["style"], r["sold_items_day"]) for r in each) == [("a", 2), ("a", 3), ("b", 0)]


def test_discount_bounds_take_the_first_rule_that_matches(spark):
    grid = spark.createDataFrame(
        [
            ("manual", "nike", "ST", 0.3),
            ("ladder", "nike", "ST", None),
            ("important", "nike", "IMP", None),
            ("unlisted", "puma", "IMP", None),
            ("destroy", "nike", "DESTROY_COMPETITORS", None),
        ],
        "style string, brand string, effective_category string, overriden_discount double",
    ).selectExpr("*", "'DE' as country_code", "0.1D as min_discount_ST", "0.4D as max_discount_ST")
    brands = spark.createDataFrame([("nike", "DE", 0.25)], "brand string, country string, max_discount double")
    ranges = spark.createDataFrame([], "category string, brand string, country string, min_discount double, max_discount double")
    targets = spark.createDataFrame([("destroy", "DE", 0.6)], "style string, country_code string, max_discount double")
    got = policy.discount_bounds(grid, brands, ranges, targets).collect()
    assert {r["style"]: (r["min_discount"], r["max_discount"]) for r in got} == {
        "manual": (0.0, 0.3),
        "ladder": (0.1, 0.4),
        "important": (0.0, 0.25),
        "unlisted": (0.0, 0.0),
        "destroy": (0.0, 0.6),
    }
