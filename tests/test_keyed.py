"""Keyed tables: batches that run again, late rows and rewriting. All rows are made up for the tests."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hirescope.operators import keyed

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType())])


def new_table():
    return tempfile.mkdtemp(prefix="run-") + "/table"


def merge(spark, path, batch_id, rows):
    keyed.write_batch(path, batch_id, spark.createDataFrame(rows, SCHEMA), SCHEMA)


def content(spark, path, order=None):
    return {r.k: r.v for r in keyed.read_keyed(spark, path, SCHEMA, ["k"], order).collect()}


def test_a_batch_that_runs_again_replaces_its_own_rows(spark):
    path = new_table()
    keyed.ensure_table(spark, path, SCHEMA)
    assert content(spark, path) == {}
    merge(spark, path, 0, [("a", 1), ("b", 1), (None, 1)])
    merge(spark, path, 1, [("b", 9)])  # stopped before all of its rows were there
    for _ in range(2):
        merge(spark, path, 1, [("b", 2), ("c", 2)])
        assert content(spark, path) == {"a": 1, "b": 2, "c": 2, None: 1}
    keyed.ensure_table(spark, path, SCHEMA)
    assert len(content(spark, path)) == 4


def test_greater_row_stays_whichever_came_first(spark):
    path, order = new_table(), F.col("v")
    for i in range(9):
        merge(spark, path, i, [("a", 50 - i)])
    assert content(spark, path, order) == {"a": 50} and content(spark, path) == {"a": 42}


def test_batches_go_on_after_rewriting(spark):
    path, rewritten = new_table(), new_table()
    for i in range(11):
        merge(spark, path, i, [("a", i), (f"k{i}", i)])
    keyed.rewrite_keyed(spark, path, rewritten, SCHEMA, ["k"])
    assert content(spark, rewritten) == content(spark, path)
    assert spark.read.parquet(rewritten).count() == 12
    merge(spark, rewritten, 11, [("a", 100)])
    assert content(spark, rewritten)["a"] == 100
