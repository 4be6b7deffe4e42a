"""Hand-derived decision cases for every strategy and step.

Unless a case says otherwise: base 100, price 80, discounts 0 to 0.3 (floor
70, ceiling 100), no competitors, offers in stock, not new, no cooldown and
20 units sold over the week.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricecraft.operators import rules

SCHEMA = (
    "case int, price double, base_price double, min_discount double, max_discount double, "
    "style_important_competitors_prices array<double>, style_important_competitors_in_stock array<int>, "
    "style_important_competitors_price_change_day array<double>, product_important_competitors_prices array<double>, "
    "product_important_competitors_in_stock array<int>, is_new_product boolean, changed_last_days boolean, "
    "total_demand double, sold_items_7_days bigint, sell_power_day double, sell_power_week double, "
    "last_day_sell_power_week double, diff_to_expected_margin double, expected_margin_use_in_country int, "
    "group_logic string, category string, nodes_path string"
)


def row(case, **kw):
    sp = kw.get("sp", [])
    pp = kw.get("pp", [])
    return (
        case,
        kw.get("p", 80.0),
        100.0,
        0.0,
        0.3,
        sp,
        kw.get("stock", [1] * len(sp)),
        kw.get("change", [0.0] * len(sp)),
        pp,
        [1] * len(pp),
        kw.get("new", False),
        kw.get("cool", False),
        kw.get("d"),
        kw.get("s7", 20),
        kw.get("daily"),
        kw.get("weekly"),
        kw.get("prev"),
        kw.get("gap"),
        1,
        "OFF",
        "ST",
        "",
    )


# (strategy, input, path, label, price); strategies by their own names.
CASES = [
    ("demand", dict(d=1.2, sp=[110.0]), "313", "INCREASE", 95.0),
    ("demand", dict(d=1.2, sp=[90.0]), "311", "INCREASE", 88.2),
    ("demand", dict(d=1.2, sp=[75.0]), "312", "INCREASE", 81.6),
    ("demand", dict(d=1.2, sp=[80.0]), "314", "INCREASE", 84.0),
    ("demand", dict(d=1.2, pp=[90.0]), "3211", "INCREASE", 81.6),
    ("demand", dict(d=1.2, pp=[80.5]), "3212", "INCREASE", 81.6),
    ("demand", dict(d=1.2, pp=[70.0]), "3213", "INCREASE", 81.6),
    ("demand", dict(d=1.2, sp=[90.0], stock=[0]), "322", "INCREASE", 81.6),
    ("demand", dict(d=1.2, p=95.0), "322", "INCREASE", 95.0),
    ("demand", dict(d=1.2, p=100.0), "322", "INCREASE", 100.0),
    ("demand", dict(d=0.5, sp=[90.0], stock=[0]), "214", "DECREASE", 80.0),
    ("demand", dict(d=0.5, sp=[60.0]), "212", "DECREASE", 72.0),
    ("demand", dict(d=0.5, sp=[60.0, 78.0]), "213", "DECREASE", 77.22),
    ("demand", dict(d=0.5, pp=[70.0]), "221", "DECREASE", 78.4),
    ("demand", dict(d=0.5, p=100.0), "222", "DECREASE", 95.0),
    ("demand", dict(d=0.75, s7=7), "222", "DECREASE", 78.4),
    ("demand", dict(d=0.75, s7=8), "4", "KEEP", 80.0),
    ("demand", dict(d=1.0, s7=0), "4", "KEEP", 80.0),
    ("demand", dict(d=None, p=60.0), "4", "KEEP", 70.0),
    ("demand", dict(new=True, p=97.0), "1", "NOT ENOUGH DATA", 95.0),
    ("demand", dict(p=None), "1", "NOT ENOUGH DATA", None),
    ("demand", dict(cool=True, d=1.2), "5", "CHANGED LAST DAYS", 80.0),
    ("demand", dict(cool=True, d=1.2, sp=[90.0], change=[-1.0]), "311", "INCREASE", 88.2),
    ("sell_power", dict(daily=13.0, weekly=10.0, prev=50.0), "4", "KEEP", 80.0),
    ("sell_power", dict(daily=5.0, weekly=30.0, prev=30.0), "222", "DECREASE", 78.4),
    ("sell_power", dict(daily=5.0, weekly=19.0, prev=10.0), "222", "DECREASE", 78.4),
    ("sell_power", dict(daily=5.0, weekly=20.0, prev=10.0), "322", "INCREASE", 81.6),
    ("sell_power", dict(daily=5.0, weekly=20.0, prev=None), "1", "NOT ENOUGH DATA", 80.0),
    ("margin", dict(gap=2.5), "222", "DECREASE", 78.4),
    ("margin", dict(gap=-2.5), "322", "INCREASE", 81.6),
    ("margin", dict(gap=2.0), "4", "KEEP", 80.0),
    ("sale", dict(d=0.78), "222", "DECREASE", 76.0),
    ("group_keep", dict(p=60.0), "", "KEEP", 60.0),
    ("group_increase", dict(), "222", "INCREASE", 81.6),
    ("group_decrease", dict(), "222", "DECREASE", 78.4),
    ("undercut", dict(sp=[60.0, 90.0]), "21", "DECREASE", 88.2),
    ("undercut", dict(sp=[60.0]), "21", "DECREASE", 70.0),
    ("undercut", dict(p=97.0), "22", "KEEP", 97.0),
    ("undercut", dict(new=True, p=97.0), "1", "NOT ENOUGH DATA", 97.0),
]


def _decide(spark, strategy, kw, **opts):
    df = spark.createDataFrame([row(0, **kw)], SCHEMA)
    return rules.recommend_prices(df, dt.datetime(2026, 11, 30, 23, 59), strategy=strategy, **opts).first()


@pytest.mark.parametrize("strategy,kw,path,label,price", CASES)
def test_decision_cases(spark, strategy, kw, path, label, price):
    r = _decide(spark, strategy, kw)
    assert r["nodes_path"] == path
    assert r["recom_change"] == label
    if price is None:
        assert r["recom_price"] is None
    else:
        assert r["recom_price"] == pytest.approx(price, abs=1e-9)


def test_sell_power_without_increases(spark):
    r = _decide(spark, "sell_power", dict(daily=5.0, weekly=20.0, prev=10.0), allow_increase=False)
    assert (r["nodes_path"], r["recom_change"], r["recom_price"]) == ("??", "KEEP", 80.0)


def test_strategy_choice(spark):
    rows = [row(i) for i in range(7)]
    df = spark.createDataFrame(rows, SCHEMA)
    cases = {
        0: ("AUTO", "ST", 1.0, "demand"),
        1: ("INCREASE", "IMP", 1.0, "group_increase"),
        2: ("OFF", "DESTROY_COMPETITORS", 1.0, "undercut"),
        3: ("OFF", "IMP", 1.0, "margin"),
        4: ("OFF", "TEAM_SALE", None, "demand"),
        5: ("OFF", None, None, "sell_power"),
        6: ("KEEP", "ST", None, "group_keep"),
    }
    logic = F.create_map(*[x for i, c in cases.items() for x in (F.lit(i), F.lit(c[0]))])[F.col("case")]
    cat = F.create_map(*[x for i, c in cases.items() for x in (F.lit(i), F.lit(c[1]))])[F.col("case")]
    gap = F.create_map(*[x for i, c in cases.items() for x in (F.lit(i), F.lit(c[2]).cast("double"))])[F.col("case")]
    df = df.withColumns({"group_logic": logic, "category": cat, "diff_to_expected_margin": gap})
    got = {r["case"]: r["s"] for r in df.select("case", rules.choose_strategy().alias("s")).collect()}
    assert got == {i: c[3] for i, c in cases.items()}


def test_guardrail_keeps_null_and_ignores_null_bounds(spark):
    df = spark.createDataFrame([row(0, p=None), row(1, p=50.0)], SCHEMA).withColumn(
        "max_discount", F.when(F.col("case") == 1, F.lit(None).cast("double")).otherwise(F.col("max_discount"))
    )
    out = rules.recommend_prices(df, dt.datetime(2026, 11, 30, 23, 59), strategy="demand").orderBy("case").collect()
    assert out[0]["recom_price"] is None
    # A null floor is ignored: 50 stays below the missing floor.
    assert out[1]["recom_price"] == pytest.approx(50.0)


def test_change_counter(spark):
    df = spark.createDataFrame(
        [("INCREASE", 4), ("DECREASE", None), ("KEEP", 2), ("NOT ENOUGH DATA", None)],
        "recom_change string, last_changed_days_ago int",
    )
    got = [r[0] for r in rules.advance_change_counter(df).select("last_changed_days_ago").collect()]
    assert got == [0, 0, 3, 1]
