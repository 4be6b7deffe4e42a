"""Stores and streams: reruns replace only their own day or version, and a
stream that stops and restarts ends where one batch run over all rows ends."""

import ast
import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from compare import data_dir
from pricecraft.config import RunConfig
from pricecraft.operators import competitors as comp
from pricecraft.operators import extracts as ex
from pricecraft.sources import history as hist
from pricecraft.sources.tables import Tables
from pricecraft.streaming.keyed import KeyedStreamTable
from pricecraft.streaming.offers import run_latest_offers_stream
from pricecraft.streaming.sales import run_daily_sales_stream

CFG = RunConfig()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _fresh():
    return tempfile.mkdtemp(prefix="pricecraft-store-")


def test_history_rerun_replaces_only_its_day(spark):
    t = Tables(spark, data_dir("sf0.001"))
    merged = hist.merge_history_rows(t.price_history)
    root = _fresh()
    hist.write_history(merged, root)
    day = CFG.days_before(1)
    rerun = merged.where(F.col("run_date") == F.lit(day)).limit(3).withColumn("last_changed_days_ago", F.lit(99))
    hist.write_history(rerun, root)
    back = spark.read.parquet(root)
    assert back.where(F.col("run_date") == F.lit(day)).count() == 3
    others = back.where(F.col("run_date") != F.lit(day)).select(*hist.HISTORY_COLUMNS)
    assert _rows(others) == _rows(merged.where(F.col("run_date") != F.lit(day)).select(*hist.HISTORY_COLUMNS))


def test_history_json_round_trip_and_unknown_columns(spark):
    t = Tables(spark, data_dir("sf0.001"))
    merged = hist.merge_history_rows(t.price_history)
    root = _fresh()
    hist.write_history(merged, root, fmt="json")
    start, end = CFG.days_before(6), CFG.days_before(1)
    got = hist.read_history(spark, root, start, end, columns=["style", "sell_power_week", "no_such_column"],
                            where="country_code = 'DE'", fmt="json")
    assert got.columns == ["style", "sell_power_week"]
    expect = hist.history_window(merged, CFG).where("country_code = 'DE'").select("style", "sell_power_week")
    assert _rows(got) == _rows(expect)


def test_missing_history_is_empty(spark):
    got = hist.read_history(spark, os.path.join(_fresh(), "none"), CFG.days_before(6), CFG.days_before(1))
    assert got.count() == 0


def _split(spark, path, parts, extra_copies=False):
    """The table's rows as ``parts`` files in a new folder (rows repeat
    across files when ``extra_copies``)."""
    folder = os.path.join(_fresh(), "src")
    df = spark.read.parquet(path).withColumn("__part", F.pmod(F.xxhash64(*spark.read.parquet(path).columns), F.lit(parts)))
    files = []
    for i in range(parts):
        piece = df.where(F.col("__part") == i).drop("__part")
        if extra_copies and i > 0:
            piece = piece.unionByName(df.where(F.col("__part") == 0).drop("__part").limit(20))
        out = os.path.join(_fresh(), f"p{i}")
        piece.coalesce(1).write.parquet(out)
        files.append(out)
    return folder, files


def _move_in(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        for name in os.listdir(f):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(folder, f"{i}-{name}")):
                os.link(os.path.join(f, name), os.path.join(folder, f"{i}-{name}"))


def test_latest_offers_stream_restarts(spark):
    t = Tables(spark, data_dir("sf0.01"))
    rates = ex.current_fx_rates(t.fx_daily)
    folder, files = _split(spark, t.path("scraped_offers"), 3)
    root = os.path.join(_fresh(), "stream")
    _move_in(files, folder, 2)
    run_latest_offers_stream(spark, folder, rates, CFG, root, max_files_per_trigger=1)
    _move_in(files, folder, 3)
    got = run_latest_offers_stream(spark, folder, rates, CFG, root, max_files_per_trigger=1)
    expect = comp.latest_offers(comp.offers_in_eur(ex.competitor_offers(t.scraped_offers, CFG), CFG.countries, rates))
    assert _rows(got.select(*expect.columns)) == _rows(expect)


def test_daily_sales_stream_restarts_without_double_counting(spark):
    t = Tables(spark, data_dir("sf0.01"))
    folder, files = _split(spark, t.path("order_items"), 3, extra_copies=True)
    root = os.path.join(_fresh(), "stream")
    _move_in(files, folder, 1)
    run_daily_sales_stream(spark, folder, t.order_headers, t.articles, CFG, root, max_files_per_trigger=1)
    _move_in(files, folder, 3)
    got = run_daily_sales_stream(spark, folder, t.order_headers, t.articles, CFG, root, max_files_per_trigger=1)
    expect = ex.daily_style_sales(t.order_headers, t.order_items, t.articles, CFG)
    assert _rows(got) == _rows(expect.select(*got.columns))


def test_stream_table_writes_only_the_batch_and_survives_replays(spark):
    root = _fresh()
    table = KeyedStreamTable(spark, root, lambda d: d.groupBy("k").agg(F.sum("n").alias("n")), full_every=2)
    assert table.read() is None
    batches = [[("a", 1), ("a", 2), ("b", 5)], [("a", 10)], [("c", 7)], [("b", 1)]]
    for i, rows in enumerate(batches):
        for _ in range(2):  # the second time stands for a replay after a restart
            table.write_batch(spark.createDataFrame(rows, "k string, n long"), i)
    assert {r["k"]: r["n"] for r in table.read().collect()} == {"a": 13, "b": 6, "c": 7}
    assert spark.read.parquet(f"{root}/v=000000000001").count() == 1
    assert {r["k"]: r["n"] for r in spark.read.parquet(f"{root}/full=000000000001").collect()} == {"a": 13, "b": 5}


def _literal(text, kind):
    """The list that a text holds, where all of its elements are of one kind."""
    try:
        value = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return None
    return value if isinstance(value, list) and all(isinstance(v, kind) for v in value) else None


def test_text_lists_become_arrays_and_unreadable_text_stays(spark):
    types = {"important_shops": ("array<string>", str), "important_prices": ("array<double>", float), "important_in_stock": ("array<boolean>", bool)}
    table = spark.read.parquet(f"{data_dir('sf0.001')}/history_list_text.parquet").select("run_date", "country_code", "style", *types)
    before = {tuple(r)[:3]: r for r in table.collect()}
    after = hist.restore_list_columns(table, {c: ddl for c, (ddl, _) in types.items()}).collect()
    assert len(after) == len(before)
    seen = {"read": 0, "unreadable": 0}
    for r in after:
        for column, (_, kind) in types.items():
            text = before[tuple(r)[:3]][column]
            want = None if text is None else _literal(text, kind)
            assert r[column] == want, text
            assert r[f"{column}_raw"] == (text if want is None else None)
            seen["read" if want else "unreadable"] += text is not None
    assert min(seen.values()) > 5
