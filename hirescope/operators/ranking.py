"""Ordering, top-k and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import materialize


def top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a distributed take-ordered)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every ``group`` in ``order``, with a 1-based rank.

    Run it on aggregated rows (one per group and item): each group is then as
    large as its number of distinct items, not its number of input rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def rank_small(df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """1-based position over a result already cut to a handful of rows."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_position(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Consecutive 1-based position of every row in ``order``, without one task.

    A global sort range-partitions the rows, which are stored once with their
    range, since a second sort may cut the ranges elsewhere.  Each range numbers
    its own rows, and a per-range offset (one small row per range) is added.  No single task
    ever holds all rows, unlike a window without a partition.
    """
    sorted_df = materialize(df.orderBy(*order).withColumn("_range", F.spark_partition_id()), "positions")
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
    return out.drop("_range", "_local", "_offset")
