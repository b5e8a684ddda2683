"""The wide serving table: postings joined with skill lists and summaries.

Every posting row is combined with every skill-list row and every summary row
that carries the same non-NULL ``job_link``.  Nothing is deduplicated: a link
scraped twice, or with two skill lists, multiplies rows, and postings without
a skill list or summary drop out.  This is the table every dashboard query
reads, so it is built once and written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import processing_day
from hirescope.operators.skew import ROWS_PER_TASK, grid_join, hot_keys, with_slot
from hirescope.plans.sql import WIDE_TABLE_SQL
from hirescope.schema import WIDE_COLUMNS
from hirescope.sources.catalog import publish_version

DEFAULT_OUTPUT_FILES = 20

# Expected result of build_wide_table.
BUILD_WIDE_TABLE_SQL = WIDE_TABLE_SQL


def build_wide_table(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame,
                     within=()) -> DataFrame:
    """Lazy wide table with the 16 serving columns, all strings.

    The joins are plain inner equi-joins in the order postings, skill lists,
    summaries; Spark plans them as shuffle (sort-merge) joins on ``job_link``
    because all three inputs grow together.  All rows of a link meet in one
    task.  Columns no query reads (such as ``job_summary``) are pruned
    from the scans by the optimizer.  ``within`` names extra columns present
    in all three inputs that must match as well (for example the archive a
    row came from).
    """
    keys = ["job_link", *within]
    base = postings.drop("is_being_worked").withColumn(
        "last_processed_day", processing_day("last_processed_time"))
    wide = (base.join(skill_lists.select(*keys, "job_skills"), keys, "inner")
            .join(summaries.select(*keys, "job_summary"), keys, "inner"))
    return wide.select(*[F.col(c).cast("string").alias(c) for c in WIDE_COLUMNS])


def build_skewed_wide_table(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame,
                            within=(), rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows of :func:`build_wide_table`, also where one ``job_link`` holds a large share of all rows.

    Rows are first counted by link.  Unless a link has more than ``rows_per_task`` rows in a table, the plain joins
    follow.  Otherwise the rows of such links are dealt to a grid of tasks in both joins.
    """
    keys = ["job_link", *within]
    hot = hot_keys([postings, skill_lists, summaries], keys, rows_per_task)
    if hot is None:
        return build_wide_table(postings, skill_lists, summaries, within)
    rows = F.col("rows")
    base = with_slot(postings.drop("is_being_worked").withColumn("last_processed_day", processing_day("last_processed_time")), "_posting")
    wide = grid_join(base, with_slot(skill_lists.select(*keys, "job_skills"), "_list"), keys,
                     hot.select(*keys, rows[0].alias("left_rows"), rows[1].alias("right_rows")),
                     F.col("_posting"), F.col("_list"), rows_per_task)
    wide = grid_join(wide, with_slot(summaries.select(*keys, "job_summary"), "_summary"), keys,
                     hot.select(*keys, (rows[0] * rows[1]).alias("left_rows"), rows[2].alias("right_rows")),
                     F.xxhash64("_posting", "_list"), F.col("_summary"), rows_per_task)
    return wide.select(*[F.col(c).cast("string").alias(c) for c in WIDE_COLUMNS])


def write_wide_table(wide: DataFrame, path: str, files: int = DEFAULT_OUTPUT_FILES) -> str:
    """Write the wide table as the new current version under ``path`` and return that version's folder.

    ``files`` fixes the number of output files (round-robin repartition), which keeps them evenly sized; pick it so
    each file is a few hundred MB.  Tables registered over ``path`` show the new rows once they are complete.
    """
    return publish_version(wide.repartition(files), path)
