"""Operator cases on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.functions import top_k_per_group
from pricecraft.functions.fuzzy import partial_token_score, token_set_score
from pricecraft.operators.joins import condition_anti_join, containing_join
from pricecraft.operators import ads as ads_ops
from pricecraft.operators import competitors as comp
from pricecraft.operators import exports
from pricecraft.operators import extracts as ex
from pricecraft.operators import policy
from pricecraft.operators import sales
from pricecraft.operators import settings_tables as st
from pricecraft.sources.settings import read_settings_sheet

CFG = RunConfig()
D = CFG.run_date


def test_product_name_keeps_inner_spaces(spark):
    arts = spark.createDataFrame(
        [("M1", "1", " S1 ", "Acme", "Acme  Runner acme", "40", 1, 3), ("M2", "2", "S2", None, "x", "40", 1, 1)],
        "material_number string, ean string, style_id string, brand string, name string, size string, active int, shop_stock bigint",
    )
    rows = ex.product_catalog(arts).collect()
    assert [(r.brand, r.product_name, r.style) for r in rows] == [("acme", "acme runner", "s1")]


def test_site_names(spark):
    df = spark.createDataFrame([("store.acme.com",), ("https://www.acme.sk/",), ("acme.co.uk",), ("solo",)], "c string")
    got = [r[0] for r in df.select(st.site_name(F.col("c"))).collect()]
    assert got == ["acme", "acme", "co", "solo"]


def test_site_country(spark):
    cells = spark.createDataFrame(
        [("relevant_competitors", 2, "AT", "www.acme.sk"), ("relevant_competitors", 3, "AT", "www.acme.sk/"),
         ("relevant_competitors", 4, "AT", "shop.com"), ("relevant_competitors", 5, "AT", "nodot")],
        "sheet string, row_no bigint, column_name string, cell string",
    )
    got = {r.site: r.site_country for r in st.tag_site_country(read_settings_sheet(cells)).collect()}
    assert got == {"www.acme.sk": "SK", "www.acme.sk/": "NOT FOUND", "shop.com": "EU", "nodot": "NOT FOUND"}


def test_fuzzy_scores(spark):
    df = spark.createDataFrame(
        [("sportify", "Sportify GmbH"), ("runhaus", "runhaus24"), ("abc", ""), ("tracknest", "tracknests")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(partial_token_score(F.col("a"), F.col("b"))).collect()]
    assert got[0] == 100.0
    # "runhaus" equals the first seven letters of "runhaus24".
    assert got[1] == 100.0
    assert got[2] == 0.0
    assert got[3] == 100.0
    ts = spark.createDataFrame([("tallisk gm1 101", "https www x de p tallisk glide gm1 101 html")], "q string, l string")
    assert ts.select(token_set_score(F.col("q"), F.col("l"))).first()[0] == 100.0


def test_plausibility_window(spark):
    offers = spark.createDataFrame(
        [(dt.date(2026, 11, 30), "DE", "b", "S1", "EUR", p, "x", f"u{p}", p) for p in (50.0, 50.01, 200.0, 200.01)],
        "scrape_date date, country_code string, brand string, style string, currency string, price double, seller string, url string, price_eur double",
    )
    prices = spark.createDataFrame([("s1", "DE", 100.0)], "style string, country_code string, base_price double")
    kept = sorted(r.price_eur for r in comp.plausible_offers(offers, prices, CFG).collect())
    assert kept == [50.01, 200.0]


def test_a_rival_stays_on_a_link_that_was_ours(spark):
    ours, rival = CFG.own_shop_tokens[0], "rival shop"
    offers = spark.createDataFrame(
        [
            (dt.date(2026, 11, 29), "DE", "b", "S1", "EUR", 90.0, ours, "u1", 90.0),
            (dt.date(2026, 11, 30), "DE", "b", "S1", "EUR", 95.0, rival, "u1", 95.0),
            (dt.date(2026, 11, 29), "DE", "b", "S1", "EUR", 91.0, rival, "u2", 91.0),
            (dt.date(2026, 11, 30), "DE", "b", "S1", "EUR", 96.0, ours, "u2", 96.0),
        ],
        "scrape_date date, country_code string, brand string, style string, currency string, price double, seller string, url string, price_eur double",
    )
    prices = spark.createDataFrame([("s1", "DE", 100.0)], "style string, country_code string, base_price double")
    kept = comp.plausible_offers(comp.latest_offers(offers), prices, CFG).collect()
    assert [(r["url"], r["seller"]) for r in kept] == [("u1", rival)]


def test_offers_find_their_product_whatever_the_case(spark):
    offers = spark.createDataFrame([(" AB-1 ", "u1"), ("zz", "u2")], "style string, url string")
    catalog = spark.createDataFrame([("ab-1", "runner"), ("ab-1", "runner")], "style string, product_name string")
    found = comp.offers_with_product(offers, catalog).collect()
    assert [(r["style"], r["url"], r["product_name"]) for r in found] == [("ab-1", "u1", "runner")]


def test_latest_cost_breaks_ties(spark):
    day = dt.date(2026, 11, 1)
    rows = [(day, "DE", "s", 10.0), (day, "DE", "s", 12.0), (dt.date(2026, 10, 1), "DE", "s", 99.0), (day, "DE", "s", None)]
    costs = spark.createDataFrame(rows, "cost_date date, country_code string, style string, unit_cost double")
    assert sales.latest_purchase_cost(costs).first()["purchase_price"] == 12.0


def test_a_missing_rate_stops_local_prices(spark):
    prices = spark.createDataFrame([("GB", "s", 50.0)], "country_code string, style string, recom_price double")
    rates = spark.createDataFrame([("EUR", 1.0), ("GBP", 0.8)], "currency string, rate double")
    local = exports.localize_prices(prices, CFG.countries, rates)
    assert local.first()["recom_price_local_currency"] == 40.95
    with pytest.raises(Exception, match="no exchange rate for GBP"):
        exports.localize_prices(prices, CFG.countries, rates.where("currency = 'EUR'")).collect()


def _daily(spark, rows):
    return spark.createDataFrame(
        [(d, "DE", "s1", q) for d, q in rows], "order_date date, country_code string, style string, quantity bigint"
    )


def test_sales_windows_and_demand(spark):
    T = CFG.wall_date
    rows = [(T, 1), (D, 2), (D - dt.timedelta(days=7), 4), (D - dt.timedelta(days=8), 8), (D - dt.timedelta(days=15), 16)]
    daily = _daily(spark, rows)
    styles = spark.createDataFrame([("s1",), ("s2",)], "style string")
    span = sales.sales_span(daily)
    w = {r.style: r for r in sales.sold_in_windows(daily, styles, span, CFG).collect()}
    assert (w["s1"].sold_day, w["s1"].sold_7, w["s1"].sold_14, w["s1"].sold_total) == (3, 7, 15, 31)
    assert (w["s2"].sold_day, w["s2"].sold_total) == (0, 0)
    catalog = spark.createDataFrame([("p1", "s1")], "product_name string, style string")
    d = sales.product_demand(daily, catalog, span, CFG).first()
    assert d.demand == pytest.approx(0.875)


def test_lookback_cube_equals_brute_force(spark):
    rows = [(D - dt.timedelta(days=k), k + 1) for k in (0, 1, 3, 9)] + [(CFG.wall_date, 5)]
    daily = _daily(spark, rows).unionByName(
        spark.createDataFrame([(D - dt.timedelta(days=2), "AT", "s1", 7)], "order_date date, country_code string, style string, quantity bigint")
    )
    span_v = 10
    cube = {(r.country_code, r.days): r.quantity for r in sales.sales_lookback_cube(daily, F.lit(span_v), CFG).collect()}
    lines = [(d, c, q) for d, c, _, q in daily.collect()]
    expect = {}
    for country in ("DE", "AT", "ALL"):
        mine = [(d, q) for d, c, q in lines if country == "ALL" or c == country]
        for n in range(0, span_v + 1):
            inside = [q for d, q in mine if d >= D - dt.timedelta(days=min(n, span_v))]
            if inside:
                expect[(country, n)] = sum(inside)
    assert cube == expect


def test_ads_trend_equals_brute_force(spark):
    rows = []
    for k, (c, i) in enumerate([(3, 30), (0, 0), (5, 10), (2, 0), (4, 40), (0, 20), (1, 10), (6, 60)]):
        rows.append((D - dt.timedelta(days=14 - 2 * k), "DE", "b", "s1", i, c))
    df = spark.createDataFrame(rows, "ad_date date, country_code string, brand string, style string, impressions bigint, clicks bigint")
    ctr_rows = ads_ops.ads_ctr(df)
    got = ads_ops.ads_trend(ctr_rows, CFG).first()
    recs = [(r.ad_date, r.clicks, r.impressions, r.ctr) for r in ctr_rows.collect()]

    def div(a, b):
        if b == 0:
            return 0.0 if a == 0 else float("inf")
        return a / b

    best = None
    for rd, rc, ri, rt in recs:
        if not (D - dt.timedelta(days=7) <= rd <= CFG.wall_date):
            continue
        for ed, ec, ei, et in recs:
            if not (D - dt.timedelta(days=14) <= ed <= D - dt.timedelta(days=7)):
                continue
            ratios = (div(rc, ec), div(ri, ei), div(rt, et))
            if any(r == float("inf") for r in ratios):
                continue
            if best is None or (rd, ed) > best[0]:
                best = ((rd, ed), ratios)
    assert (got.clicks_ratio, got.impressions_ratio, got.ctr_ratio) == pytest.approx(best[1])


def test_group_rule_scores(spark):
    h = spark.createDataFrame([("s1", "Shoes", "Footwear", "Running", "Low")], "style string, item_category string, item_group0 string, item_group1 string, item_group2 string")
    rules = spark.createDataFrame(
        [(1, "Shoes", "Footwear", "Running", "All", "AUTO"), (2, "All", "All", "All", "Low", "KEEP")],
        "rule_id bigint, category string, group0 string, group1 string, group2 string, group_logic string",
    )
    r = policy.match_pricing_group(h, rules).first()
    assert (r.rule_id, r.score, r.demand_key) == (2, 9.5, "2")


def test_markdown_level(spark):
    g = spark.createDataFrame(
        [(80.0, 100.0, "GENERAL", 8, 0.1, 0.2, 0.3, 0.4, 0.5)],
        "sell_power_week double, ST_rate_pct double, ST_setting string, season_weeks int, level_1 double, level_2 double, level_3 double, level_4 double, level_5 double",
    ).withColumns({c: F.lit(None).cast("double") for c in ("sell_through_day", "sell_through_week", "sell_power_day")})
    r = policy.markdown_level(g).first()
    assert (r.ST_discount_level, r.min_discount_ST, r.max_discount_ST) == (2, 0.1, 0.2)


def test_top_k_salted_equals_plain(spark):
    rows = [("DE" if i % 3 else "AT", f"s{i:03d}", (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "country_code string, style string, quantity bigint")
    order = [F.col("quantity").desc(), F.col("style").asc()]
    a = top_k_per_group(df, ["country_code"], order, 7, salt_col="style", buckets=5).collect()
    b = top_k_per_group(df, ["country_code"], order, 7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@pytest.mark.parametrize("threshold", ["10485760", "-1"])
def test_pattern_and_containing_joins_give_the_same_rows_either_way(spark, threshold):
    names = spark.createDataFrame([("nike air",), ("adidas gel",), (None,), ("puma",), ("",), ("puma",)], "name string")
    few = spark.createDataFrame([("nike",)], "pattern string")
    many = spark.createDataFrame([(p,) for p in ["nike", "gel", "zz", "e", "as", "xx", None, "", "nikes"]], "pattern string")
    cond = F.col("name").contains(F.col("pattern")) & (F.length("pattern") > 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        # A small right side is sent out. One that is larger than the left side stays,
        # and a null-safe anti join on the left's columns follows.
        assert sorted(r["name"] or "" for r in condition_anti_join(names, few, cond).collect()) == ["", "", "adidas gel", "puma", "puma"]
        assert sorted(r["name"] or "" for r in condition_anti_join(names, many, cond).collect()) == ["", "", "puma", "puma"]
        found = containing_join(names, "name", many, "pattern").collect()
        assert sorted(tuple(r) for r in found) == [("adidas gel", "as"), ("adidas gel", "e"), ("adidas gel", "gel"), ("nike air", "e"), ("nike air", "nike")]
        assert [r["name"] for r in containing_join(names, "name", few, "pattern").collect()] == ["nike air"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
