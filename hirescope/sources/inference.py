"""Type inference over raw CSV columns, for auditing the exports.

The load itself keeps every column a string; this job reports which type a
value-driven inference would give each column, so a change in the exports
(a flag that became ``true``/``false``, a day column) is noticed.  The first
of int, bigint, double, boolean, date, timestamp that reads every non-NULL
value wins, else string; a column of only NULLs is string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import parse_instant, strict_date

INTEGER_SHAPE = r"^[+-]?\d+$"
DECIMAL_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

CANDIDATES = ["int", "bigint", "double", "boolean", "date", "timestamp"]


def _reads_as(v: F.Column) -> dict:
    return {
        "int": v.rlike(INTEGER_SHAPE) & v.try_cast("int").isNotNull(),
        "bigint": v.rlike(INTEGER_SHAPE) & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(DECIMAL_SHAPE) & v.try_cast("double").isNotNull(),
        "boolean": F.lower(v).isin("true", "false"),
        "date": strict_date(v).isNotNull(),
        "timestamp": parse_instant(v).isNotNull(),
    }


def infer_column_types(df: DataFrame, file_name: str, ordinals: dict[str, int] | None = None) -> DataFrame:
    """``(file_name, column_name, ordinal, inferred_type)`` for the columns of ``df``.

    ``ordinals`` gives their positions in the files' headers, where these differ from those in ``df``.
    """
    columns = df.columns
    ordinals = ordinals or {c: i + 1 for i, c in enumerate(columns)}
    long = df.select(*[F.col(c).cast("string") for c in columns]).unpivot(
        [], columns, "column_name", "value")
    checks = _reads_as(F.col("value"))
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("_n"),
        *[F.coalesce(F.bool_and(F.when(F.col("value").isNotNull(), checks[t])), F.lit(False)).alias(t)
          for t in CANDIDATES])
    chosen = reduce(lambda acc, t: acc.when(F.col(t), F.lit(t)), CANDIDATES[1:],
                    F.when(F.col(CANDIDATES[0]), F.lit(CANDIDATES[0]))).otherwise(F.lit("string"))
    places = F.create_map(*[F.lit(x) for c in columns for x in (c, ordinals[c])])
    return agg.select(F.lit(file_name).alias("file_name"), "column_name",
                      places[F.col("column_name")].cast("int").alias("ordinal"),
                      F.when(F.col("_n") == 0, F.lit("string")).otherwise(chosen).alias("inferred_type"))
