"""Catalog refresh, season, sell power and the stores' files, against plain versions
of what they compute. The built rows are made up for the test."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pricecraft.config import RunConfig
from pricecraft.operators import competitors as comp
from pricecraft.operators import exports, sales
from pricecraft.plans import queries

CFG = RunConfig()
D = CFG.run_date


def _day(age):
    return D - dt.timedelta(days=age)


def test_season_runs_from_the_first_sale_or_its_length(spark):
    grid = spark.createDataFrame(
        [("a", "DE", "p", 20), ("b", "DE", "q", 20), ("c", "DE", "none", 4), ("d", "DE", "p", None), ("e", "DE", "q", 20), ("f", "DE", "q", 20)],
        "style string, country_code string, product_name string, season_weeks int",
    )
    overrides = spark.createDataFrame([("e", "DE", 1.5), ("f", "DE", 0.0), ("a", "AT", 1.0)], "style string, country string, season_weeks double")
    first = spark.createDataFrame([("p", _day(30)), ("q", _day(500))], "product_name string, first_sale date")
    rows = sales.season_window(grid, overrides, first, CFG).collect()
    assert {r["style"]: (r["season_length"], r["days_from_season_start"]) for r in rows} == {
        "a": (20.0, 30), "b": (20.0, 140), "c": (4.0, 28), "d": (None, None), "e": (1.5, 10), "f": (20.0, 140)
    }


def test_sell_power_matches_a_plain_loop(spark):
    sold = [("a", "DE", _day(0), 3), ("a", "DE", _day(5), 2), ("a", "AT", _day(5), 10), ("a", "DE", _day(20), 5), ("b", "DE", _day(60), 1)]
    daily = spark.createDataFrame(sold, "style string, country_code string, order_date date, quantity long")
    cases = [("a", "DE", "Shoes", 10.0, 10, 20), ("a", "DE", "Other", 10.0, 25, 20), ("b", "DE", "Shoes", 10.0, 30, 0), ("c", "AT", None, None, None, 5), ("a", "AT", None, 2.0, 6, None)]
    grid = spark.createDataFrame(
        cases, "style string, country_code string, item_category string, season_length double, days_from_season_start int, quantity_in_inventory long"
    )
    settings = spark.createDataFrame([("DE", "Shoes", "COUNTRY", 80.0), ("DE", "Other", "ALL", 50.0)], "country_code string, item_category string, setting string, rate_pct double")
    got = {(r["style"], r["country_code"], r["item_category"]): r for r in sales.sell_power(grid, daily, settings, F.lit(60), CFG).collect()}
    assert len(got) == len(cases)
    for style, country, category, length, season, stock in cases:
        r = got[style, country, category]
        if length is None or stock is None:
            assert r["sell_power_week"] is None and r["sell_through_day"] is None
            continue
        own_country = (country, category) == ("DE", "Shoes")

        def units(days):
            return sum(q for s, c, day, q in sold if s == style and (c == country or not own_country) and day >= _day(days))

        base = units(season) + stock
        for name, days in (("day", 0), ("week", 7)):
            through = units(days) / base * 100 if base else 0.0
            assert abs(r[f"sell_through_{name}"] - through) < 1e-9
            assert abs(r[f"sell_power_{name}"] - through * length) < 1e-9


def test_search_results_need_a_close_link_or_title(spark):
    rows = [
        ("nova runner 5", "https://shop.example/nova-runner-5", "Shoes"),  # all words in the link
        ("nova runner 5", "https://shop.example/x", "Runner 5 by NOVA, blue"),  # all words in the title
        ("nova runner 5", "https://shop.example/nova", "Nova walker"),  # fewer words than asked for
        ("nova runner 5", "https://shop.example/y", "Bolt sandal"),
        ("", "https://shop.example/z", "Nova"),
    ]
    found = comp.match_search_results(spark.createDataFrame(rows, "search_query string, link string, title string"))
    assert [r["title"] for r in found.orderBy("link").collect()] == ["Shoes", "Runner 5 by NOVA, blue"]


def test_corridor_tells_the_regime_apart(spark):
    columns = {c: F.lit(1.0) for c in exports.CORRIDOR_COLUMNS}
    rows = spark.createDataFrame([("ST",), ("IMP",), (None,)], "category string").withColumns({c: v for c, v in columns.items() if c != "category"})
    out = exports.price_corridor(rows)
    assert out.columns == ["segment", *exports.CORRIDOR_COLUMNS]
    assert sorted((r["segment"], str(r["category"])) for r in out.collect()) == [("OTHER", "IMP"), ("OTHER", "None"), ("ST", "ST")]
