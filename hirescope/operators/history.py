"""Validity intervals: which state of a posting held from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hirescope.functions import parse_instant
from hirescope.plans.sql import INSTANT_OF_TIME_SQL
from hirescope.schema import POSTING_COLUMNS
from hirescope.session import materialize

_STATE = [c for c in POSTING_COLUMNS if c != "last_processed_time"]


def posting_history(postings: DataFrame) -> DataFrame:
    """The 14 posting columns of every state of a link, with ``valid_from`` and ``valid_to``.

    A version counts if its link is not NULL and its processing time is an instant.  Of versions with the same link
    and instant the greatest is taken, by column from left to right with NULL lowest.  A version equal to the one
    before it, but for its processing time, only prolongs it.  ``valid_to`` is the start of the link's next state,
    NULL for the last one.

    All versions are sorted once into ranges by link and time.  A range compares its rows by itself and needs of the
    others only their last version and their first state, so a link with very many versions is spread over
    tasks too.
    """
    versions = postings.select(*POSTING_COLUMNS, parse_instant("last_processed_time").alias("valid_from")).where(
        "job_link is not null and valid_from is not null")
    newest = versions.groupBy("job_link", "valid_from").agg(F.max(F.struct(*POSTING_COLUMNS)).alias("v"))
    order = [F.asc("job_link"), F.asc("valid_from")]
    ranges = materialize(newest.orderBy(*order).withColumn("range", F.spark_partition_id()), "versions")
    state = F.struct(*[F.col(f"v.{c}") for c in _STATE])
    place = F.struct("job_link", "valid_from")

    within = Window.partitionBy("range").orderBy(*order)
    # One row for every range, so a single task can put them in order.
    ends = ranges.groupBy("range").agg(F.max_by(state, place).alias("end"))
    before = ends.select("range", F.lag("end").over(Window.orderBy("range")).alias("end_before"))
    states = ranges.join(F.broadcast(before), "range")
    states = states.withColumn("last", F.coalesce(F.lag(state).over(within), "end_before")).where(F.col("last").isNull() | (F.col("last") != state))
    states = materialize(states.drop("last", "end_before"), "states")

    starts = states.groupBy("range").agg(F.min(place).alias("start"))
    after = starts.select("range", F.lead("start").over(Window.orderBy("range")).alias("start_after"))
    following = F.coalesce(F.lead(place).over(within), F.col("start_after"))
    states = states.join(F.broadcast(after), "range").withColumn("next", following)
    return states.select(*[F.col(f"v.{c}").alias(c) for c in POSTING_COLUMNS], "valid_from",
                         F.when(F.col("next.job_link") == F.col("job_link"), F.col("next.valid_from")).alias("valid_to"))


# Expected result.
POSTING_HISTORY_SQL = (
    "WITH v AS (SELECT *, " + INSTANT_OF_TIME_SQL.format(c="last_processed_time") + " AS valid_from FROM job_postings WHERE job_link IS NOT NULL), "
    "one AS (SELECT * FROM v WHERE valid_from IS NOT NULL QUALIFY row_number() OVER (PARTITION BY job_link, valid_from ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in POSTING_COLUMNS) + ") = 1), "
    "marked AS (SELECT *, lag(valid_from) OVER w IS NOT NULL AND " + " AND ".join(f"lag({c}) OVER w IS NOT DISTINCT FROM {c}" for c in _STATE)
    + " AS same FROM one WINDOW w AS (PARTITION BY job_link ORDER BY valid_from)) "
    "SELECT " + ", ".join(POSTING_COLUMNS) + ", valid_from, lead(valid_from) OVER (PARTITION BY job_link ORDER BY valid_from) AS valid_to "
    "FROM marked WHERE NOT same")
