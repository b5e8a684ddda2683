"""Ordering operators: positions without a single task, per-group top-k."""

import random

from pyspark.sql import functions as F

from hirescope.operators.ranking import top_k_per_group, with_position


def test_positions_are_consecutive_in_order(spark):
    # Made-up rows with many ties and NULL names, spread over several partitions.
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), None if rng.random() < 0.05 else f"c{rng.randint(0, 3000):05d}", i)
            for i in range(10_000)]
    df = spark.createDataFrame(rows, "n int, name string, id int").repartition(7)
    order = [F.col("n").desc(), F.col("name").asc_nulls_last(), F.col("id").asc()]
    got = with_position(df, order).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or "", r[2]))
    assert [(r.n, r.name, r.id) for r in got] == expected


def test_top_k_per_group_keeps_ties_in_order(spark):
    rows = [("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 1), (None, "q", 5), (None, "r", 5)]
    df = spark.createDataFrame(rows, "g string, item string, n int")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("item")], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.rank, r.item) for r in got] == [
        (None, 1, "q"), (None, 2, "r"), ("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]


def test_positions_are_complete_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(400_000).select((F.col("id") * 7919 % 400_009).alias("k"), F.rand(3).alias("other"))
        found = with_position(rows, ["k"]).agg(F.count("*"), F.min("position"), F.max("position"), F.countDistinct("position")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (400_000, 1, 400_000, 400_000)
