"""Inner joins in which a few keys hold a large share of the rows.

All rows of a key normally meet in one task.  For a key with many rows on either side, the rows of the left side
are dealt to the rows of a grid of tasks and those of the right side to its columns; each pair of rows then
meets in exactly one cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from hirescope.session import materialize

ROWS_PER_TASK = 1_000_000


def hot_keys(tables: list[DataFrame], keys: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame | None:
    """Keys with more than ``rows_per_task`` rows in one of ``tables``; None if there are none.

    Returns the key columns and ``rows``, the number of rows in each table.  There are at most as many hot keys as
    ``rows_per_task`` goes into all rows.
    """
    marked = [t.select(*keys, F.lit(i).alias("_table")) for i, t in enumerate(tables)]
    rows = reduce(DataFrame.unionByName, marked).groupBy(*keys).agg(
        F.array(*[F.count_if(F.col("_table") == i) for i in range(len(tables))]).alias("rows"))
    hot = materialize(rows.where(F.array_max("rows") > rows_per_task), "hot-keys")
    return None if hot.isEmpty() else hot


def with_slot(table: DataFrame, name: str) -> DataFrame:
    """Number the rows of a table as read, so that repeated rows can go to different tasks."""
    return table.withColumn(name, F.monotonically_increasing_id())


def grid_join(left: DataFrame, right: DataFrame, keys: list[str], hot: DataFrame, left_slot: F.Column, right_slot: F.Column,
              rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``keys``, with the rows of hot keys dealt to a grid.

    ``hot`` has the keys and ``left_rows`` and ``right_rows``, their numbers of rows.  The slots are numbers that
    spread a key's rows evenly and stay the same if a task runs again.
    """
    count = lambda rows: F.greatest(F.ceil(F.col(rows) / rows_per_task), F.lit(1)).cast("int")
    # One key for every million rows at most: small enough to go to every task, and a shuffle would gather hot rows.
    cells = F.broadcast(hot.select(*keys, count("left_rows").alias("_down"), count("right_rows").alias("_across")))

    def dealt(table: DataFrame, slot: F.Column, own: str, other: str, cell: str, copies: str) -> DataFrame:
        table = table.withColumn("_slot", slot).join(cells, keys, "left")
        every = F.when(F.col(other) > 1, F.sequence(F.lit(0), F.col(other) - 1)).otherwise(F.array(F.lit(0)))
        return (table.withColumn(cell, F.when(F.col(own) > 1, F.pmod("_slot", F.col(own)).cast("int")).otherwise(0))
                .withColumn(copies, F.explode(every)).drop("_slot", "_down", "_across"))

    return (dealt(left, left_slot, "_down", "_across", "_row", "_column")
            .join(dealt(right, right_slot, "_across", "_down", "_column", "_row"), [*keys, "_row", "_column"]).drop("_row", "_column"))
