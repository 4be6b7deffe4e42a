"""Units sold in every look-back window, over made-up daily totals."""

import datetime as dt

from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.operators.sales import sales_lookback_cube


def test_only_days_with_sales_are_sorted(spark):
    cfg = RunConfig()
    day = lambda age: cfg.run_date - dt.timedelta(days=age)
    rows = [(day(1), "DE", "a", 2), (day(4), "DE", "a", 3), (day(4), "AT", "a", -1), (day(-1), "AT", "b", 5)]
    daily = spark.createDataFrame(rows, "order_date date, country_code string, style string, quantity long")
    cube = sales_lookback_cube(daily, F.lit(5), cfg)
    found = {}
    for r in cube.orderBy("days").collect():
        found.setdefault((r["style"], r["country_code"]), []).append((r["days"], r["quantity"]))
    assert found == {
        ("a", "DE"): [(1, 2), (2, 2), (3, 2), (4, 5), (5, 5)],
        ("a", "AT"): [(4, -1), (5, -1)],
        ("a", "ALL"): [(1, 2), (2, 2), (3, 2), (4, 4), (5, 4)],
        ("b", "AT"): [(n, 5) for n in range(6)],
        ("b", "ALL"): [(n, 5) for n in range(6)],
    }
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")  # the windows are filled in after sorting
