"""Reports against plain versions of what they compute, on made-up rows where the
input tables can't show a rule."""

import datetime as dt
from collections import defaultdict

from compare import data_dir
from pricecraft.config import RunConfig
from pricecraft.operators.competitors import competitor_price_trend
from pricecraft.operators.faults import ignored_settings
from pricecraft.operators.results import realised_margin
from pricecraft.plans import queries, reports
from pricecraft.sources.settings import read_settings_sheet

CFG = RunConfig()


def _day(n):
    return dt.date(2026, 11, n)


def test_price_trend_matches_a_plain_loop(spark):
    offers = [(" AB-1 ", "DE", _day(d), p) for d, p in ((20, 50.0), (20, 45.0), (22, 60.0), (25, 30.0), (25, 54.0))]
    offers += [("ab-1", "DE", _day(22), 55.0), ("ab-1", "AT", _day(3), 10.0), ("ab-1", "AT", _day(3), 10.0)]
    rows = spark.createDataFrame(offers, "style string, country_code string, scrape_date date, price_eur double")
    got = {r["country_code"]: tuple(r)[2:] for r in competitor_price_trend(rows).collect()}
    assert got == {
        "DE": (3, _day(20), _day(25), 45.0, 30.0, 30.0, 55.0, (30.0 - 45.0) / 45.0 * 100),
        "AT": (1, _day(3), _day(3), 10.0, 10.0, 10.0, 10.0, 0.0),
    }


def test_trend_of_scraped_offers_matches_a_plain_loop(spark):
    """Over the tables, from single offers on. The flags and bases come from their own queries."""
    folder = data_dir("sf0.001")
    important = {(r["country_code"], r["seller"]) for r in queries.flag_important_competitors(spark, folder).collect() if r["is_important"]}
    checked = {(r["country_code"], r["seller"]) for r in queries.flag_important_competitors(spark, folder).collect()}
    base = {(r["style"], r["country_code"]): r["base_price"] for r in queries.override_base_price(spark, folder).collect()}
    rates = {r["currency"]: r["rate"] for r in queries.current_fx_rates(spark, folder).collect()}
    currency = dict(CFG.countries)
    days = defaultdict(dict)
    unknown = set()  # sellers seen in old offers only, whose importance no other query tells
    for r in spark.read.parquet(f"{folder}/scraped_offers.parquet").collect():
        scores = [r[c] for c in ("query_in_link", "name_in_link", "style_in_link", "query_in_title", "name_in_title", "style_in_title")]
        needed = [r["brand"], r["style"], r["currency"], r["price"]]
        if None in needed or max((s for s in scores if s is not None), default=0) <= 90 or r["scrape_date"] > CFG.wall_date:
            continue
        country, seller = r["country_code"].upper(), r["seller"].lower()
        style = r["style"].strip().lower()
        if country not in currency or "tridewell" in seller + r["link"]:
            continue
        if (country, seller) not in checked:
            unknown.add((style, country))
        if (country, seller) not in important:
            continue
        price, b = round(r["price"] / rates[currency[country]], 2), base.get((style, country))
        if (0.5 * b < price <= 2 * b) if b is not None else (0 < price <= 1000):
            seen = days[style, country]
            seen[r["scrape_date"]] = min(price, seen.get(r["scrape_date"], price))
    want = {k: (len(d), min(d), max(d), d[min(d)], d[max(d)], min(d.values()), max(d.values())) for k, d in days.items() if k not in unknown}
    got = {(r["style"], r["country_code"]): tuple(r)[2:9] for r in reports.competitor_price_trend(spark, folder).collect()}
    assert {k: v for k, v in got.items() if k not in unknown} == want
    assert len(want) > 20


def test_a_later_cost_never_changes_an_earlier_sale(spark):
    lines = [("b", "DE", "s", _day(10), 2, 10.0), ("b", "DE", "s", _day(12), -1, 10.0), ("b", "DE", "t", _day(12), 1, 7.0), ("b", "AT", "s", _day(12), 1, None)]
    sold = spark.createDataFrame(lines, "brand string, country_code string, style string, order_date date, quantity long, unit_price double")
    costs = [(_day(10), "DE", " S ", 4.0), (_day(10), "DE", "s", 5.0), (_day(11), "DE", "s", float("nan")), (_day(12), "AT", "t", 1.0)]

    def margin(rows):
        table = spark.createDataFrame(rows, "cost_date date, country_code string, style string, unit_cost double")
        return [tuple(r) for r in realised_margin(sold, table).collect()]

    assert margin(costs) == [("b", "DE", 2, 1, 10.0, 5.0, 50.0)]
    assert margin([*costs, (_day(13), "DE", "s", 1.0), (_day(13), "DE", "t", 1.0)]) == margin(costs)
    assert margin([*costs, (_day(12), "DE", "s", 8.0)]) == [("b", "DE", 2, 1, 10.0, 2.0, 80.0)]


def test_ignored_settings_rows_and_their_reasons(spark):
    levels = {f"level_{i}": str(i * 10) for i in range(1, 6)}
    ladder = {"brand": " Nova", "country": "DE", "season_weeks": "20", **levels}
    weeks = {f"{c}__season_weeks": "10" for c in ("DE", "AT")}
    rule = {"category": "Shoes", "group0": "All", "group1": "All", "group2": "All", "settings": "KEEP"}
    sheets = {
        "ST__discount_levels": [ladder, {**ladder, "level_3": "n/a"}, {**ladder, "country": "AT", "brand": "Other"}, {"brand": " ", "country": None}],
        "TEAM_SALE__discount_range": [
            {"brand": "nova", "country": "DE", "min_discount": "5"},
            {"brand": "nova", "country": "DE", "min_discount": "5", "max_discount": "9"},
            {"brand": "NOVA", "country": "DE", "min_discount": "6", "max_discount": "9"},
            {"brand": "nova", "max_discount": "9"},
        ],
        "undercut_targets": [{"style": "ab-1", "country_code": "DE", "max_discount": "30"}, {"style": "AB-1", "country_code": "DE", "max_discount": "30"}],
        "season_overrides": [{"style": "AB-1", **weeks, "DE__season_weeks": None}, {"style": "ab-1", **weeks}, {"note": "only a note"}],
        "group_rules": [rule, {**rule, "settings": "OFF"}, {**rule, "group1": None}],
        "brand_max_discounts": [{"brand": "nova", "DE__max_discount": None}, {"brand": None, "DE__max_discount": "5"}],
        "margins": [{"country_code": None, "target_margin": "5"}],  # not among the checked sheets
    }
    cells = [(sheet, n, column, cell) for sheet, rows in sheets.items() for n, row in enumerate(rows, 1) for column, cell in row.items()]
    clean = read_settings_sheet(spark.createDataFrame(cells, "sheet string, row_no long, column_name string, cell string"))
    catalog = spark.createDataFrame([("nova", "ab-1")], "brand string, style string")
    assert {tuple(r) for r in ignored_settings(clean, catalog).collect()} == {
        ("ST__discount_levels", 1, "repeated", 2), ("ST__discount_levels", 2, "incomplete", None), ("ST__discount_levels", 3, "unknown_brand", None),
        ("TEAM_SALE__discount_range", 1, "incomplete", None), ("TEAM_SALE__discount_range", 3, "repeated", 2),
        ("undercut_targets", 2, "unknown_style", None),
        ("season_overrides", 1, "incomplete", None), ("season_overrides", 2, "repeated", 1), ("season_overrides", 3, "incomplete", None),
        ("group_rules", 1, "repeated", 2), ("group_rules", 3, "incomplete", None),
        ("brand_max_discounts", 2, "incomplete", None),
    }


def test_margin_gap_uses_the_latest_cost_known_on_the_run_date(spark):
    folder = data_dir("sf0.001")
    known = {}
    for r in spark.read.parquet(f"{folder}/purchase_costs.parquet").collect():
        cost = r["unit_cost"]
        if cost is not None and cost == cost and r["cost_date"] <= CFG.run_date:
            key = r["style"].strip().lower(), r["country_code"]
            known[key] = max(known.get(key, (r["cost_date"], cost)), (r["cost_date"], cost))
    rows = queries.margin_gap(spark, folder).collect()
    for r in rows:
        cost = known.get((r["style"], r["country_code"]), (None, None))[1]
        assert r["purchase_price"] == (None if cost is None else round(cost, 2))
        whole = None not in (cost, r["price"], r["expected_margin"])
        assert (r["diff_to_expected_margin"] is not None) == whole
        if whole:
            assert abs((r["price"] - round(cost, 2)) / r["price"] * 100 - r["expected_margin"] - r["diff_to_expected_margin"]) < 1e-9
    assert sum(r["diff_to_expected_margin"] is not None for r in rows) > 50
