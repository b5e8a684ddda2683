"""Bounded-memory summaries: distinct counts, frequent items, quantiles.

* Distinct counts use Spark's HLL sketch aggregate (DataSketches): mergeable,
  partial per partition, a few KB per group however many values it sees.
  At ``lg_k = 14`` the relative standard error is about 0.8%, and groups with
  few values are held as exact coupon lists.
* Frequent items use Misra-Gries summaries of ``k`` counters built per
  partition inside one pass (``mapInPandas`` over the rows), then merged with
  a Spark aggregate.  The merged summary under-counts every item by at most
  ``N / (k + 1)`` for ``N`` items in total.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna), whose rank error is
  ``1 / accuracy`` of the row count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import materialize

DEFAULT_LG_K = 14


def approx_distinct(df: DataFrame, group, value, alias: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per ``group``."""
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("long").alias(alias))


def _misra_gries(k: int, column: str, weight: str | None):
    def run(batches):
        counters: dict = {}
        total = 0
        for pdf in batches:
            if weight is None:
                sums = pdf[column].value_counts(sort=False)
            else:
                sums = pdf.groupby(column, sort=False)[weight].sum()
            total += int(sums.sum())
            for item, n in sums.items():
                counters[item] = counters.get(item, 0) + int(n)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {i: c - cut for i, c in counters.items() if c > cut}
        rows = [(i, c) for i, c in counters.items()] + [(None, total)]
        yield pd.DataFrame(rows, columns=["item", "n"])
    return run


def frequent_items(df: DataFrame, column: str, k: int = 2000, weight: str | None = None) -> DataFrame:
    """``(item, estimate, total)``: a merged Misra-Gries summary of ``column``.

    ``estimate`` is at most the exact count and at least the exact count minus
    ``total / (k + 1)``; every item with more than that many occurrences is
    present.  ``total`` is the number of (non-NULL) items seen.  With
    ``weight``, a row counts as that many occurrences of its item.
    """
    cols = [column] + ([weight] if weight else [])
    # Stored once, since the totals, the cut and the items are all taken from it.
    parts = materialize(df.select(*cols).where(F.col(column).isNotNull()).mapInPandas(
        _misra_gries(k, column, weight), "item string, n long"), "frequent-items")
    totals = parts.where(F.col("item").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    merged = parts.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("n").alias("n"))
    # Subtracting the (k+1)-th largest merged counter keeps the error bound.
    top = merged.orderBy(F.col("n").desc()).limit(k + 1)
    cut = top.agg(F.when(F.count("*") > k, F.min("n")).otherwise(F.lit(0)).alias("cut"))
    return (merged.crossJoin(F.broadcast(cut)).crossJoin(F.broadcast(totals))
            .select("item", (F.col("n") - F.col("cut")).alias("estimate"), "total")
            .where(F.col("estimate") > 0))


def approx_quantiles(df: DataFrame, value, quantiles, alias: str, accuracy: int = 10000) -> DataFrame:
    """``(quantile, alias)``: one row per requested quantile."""
    qs = [float(q) for q in quantiles]
    agg = df.agg(F.percentile_approx(value, qs, accuracy).alias("_v"))
    return agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                             F.col("_v").alias("v"))).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.col("z.v").cast("long").alias(alias))
