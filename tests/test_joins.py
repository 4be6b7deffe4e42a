"""Joins on frequent keys and as of a day, against plain loops over made-up rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricecraft.operators.joins import latest_as_of, spread_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_frequent_key_is_shared_by_many_tasks(spark, how):
    rng = random.Random(1)
    left = [(i, "hot" if i % 3 == 0 else rng.choice(["a", "b", "none", None])) for i in range(6000)]
    right = [("hot", 1), ("hot", 2), ("a", 3), ("b", 4), (None, 5), ("unused", 6)]
    lines = spark.createDataFrame(left, "n int, k string")
    names = spark.createDataFrame(right, "k string, v int")
    want = Counter()
    for n, k in left:
        found = [v for key, v in right if key == k and k is not None]
        want.update((k, n, v) for v in found or ([None] if how == "left" else []))
    kept = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        for threshold in ("-1", kept["spark.sql.autoBroadcastJoinThreshold"]):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            spark.conf.set("spark.sql.adaptive.enabled", "false")
            spark.conf.set("spark.sql.shuffle.partitions", "32")
            joined = spread_join(lines, names, "k", ["n"], lines, how)
            assert Counter(tuple(r) for r in joined.select("k", "n", "v").collect()) == want
            if threshold == "-1":
                tasks = joined.where("k = 'hot'").groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.count("*")).first()
                assert tasks[0] < 4000 / 4 and tasks[1] > 10
    finally:
        for c, v in kept.items():
            spark.conf.set(c, v)


def test_latest_value_as_of_each_day(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.randrange(20), i) for i in range(200)]
    values = {(rng.choice("abc"), rng.randrange(-5, 20)): float(i) for i in range(15)}
    out = latest_as_of(
        spark.createDataFrame(rows, "k string, day int, n int"), spark.createDataFrame([(*k, v) for k, v in values.items()], "k string, day int, v double"), ["k"], "day", "v"
    )

    def latest(k, day):
        earlier = [d for key, d in values if key == k and d <= day]
        return values[k, max(earlier)] if earlier else None

    assert sorted(tuple(r) for r in out.collect()) == sorted((k, d, n, latest(k, d)) for k, d, n in rows)
