"""Posting versions: which scrape of a link is the newest, and merging batches.

A link can be scraped several times.  Versions are ordered by the instant of
``last_processed_time`` (texts that are no instant rank below all that are),
then by the 14 column values left to right by code point with NULL lowest.
That order is exactly Spark's ordering of the struct
``(instant, job_link, ..., job_type)``, so the newest version is a plain
``max`` aggregate: partial per partition, shuffled once per link, and a link
scraped very often still reduces to one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions import parse_instant
from hirescope.operators.keyed import read_keyed, write_batch
from hirescope.schema import POSTING_COLUMNS, POSTINGS_SCHEMA


def version_order() -> Column:
    """Struct whose ordering is the version order of posting rows."""
    return F.struct(parse_instant("last_processed_time").alias("_instant"),
                    *[F.col(c) for c in POSTING_COLUMNS])


def latest_versions(postings: DataFrame) -> DataFrame:
    """The newest version of every non-NULL link, all 14 columns unchanged."""
    newest = (postings.where(F.col("job_link").isNotNull())
              .groupBy("job_link").agg(F.max(version_order()).alias("_v")))
    return newest.select(*[F.col(f"_v.{c}").alias(c) for c in POSTING_COLUMNS])


def rescrape_changes(postings: DataFrame) -> DataFrame:
    """``(job_link, versions, first_time, last_time, changed_columns)``.

    Versions are distinct whole rows of a link; only links with two or more
    are reported.  A column changed when its least and greatest value differ
    (NULL being a value), which needs two cheap aggregates per column instead
    of a distinct count.
    """
    versions = postings.where(F.col("job_link").isNotNull()).dropDuplicates()
    others = [c for c in POSTING_COLUMNS if c != "job_link"]
    aggs = [F.count("*").alias("versions"), F.min(version_order()).alias("_first"),
            F.max(version_order()).alias("_last")]
    for c in others:
        aggs.append((F.min(F.struct(c)) != F.max(F.struct(c))).alias(f"_chg_{c}"))
    grouped = versions.groupBy("job_link").agg(*aggs).where(F.col("versions") >= 2)
    changed = F.filter(F.array(*[F.when(F.col(f"_chg_{c}"), F.lit(c)) for c in sorted(others)]),
                       lambda x: x.isNotNull())
    return grouped.select("job_link", "versions", F.col("_first.last_processed_time").alias("first_time"),
                          F.col("_last.last_processed_time").alias("last_time"),
                          changed.alias("changed_columns"))


def read_postings_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of every posting merged into the table so far."""
    return read_keyed(spark, path, POSTINGS_SCHEMA, ["job_link"], version_order())


def upsert_postings(path: str, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of posting rows into the table at ``path`` by ``job_link``.

    A batch row becomes the current one of its link only when it is a greater version than the stored row;
    new links are inserted; NULL links are skipped.  A batch merged again under its ``batch_id`` changes nothing.
    A table that does not exist yet is created.
    """
    write_batch(path, batch_id, latest_versions(batch), POSTINGS_SCHEMA)


def _desc_order_sql() -> str:
    from hirescope.plans.sql import INSTANT_OF_TIME_SQL
    return ", ".join([INSTANT_OF_TIME_SQL.format(c="last_processed_time") + " DESC NULLS LAST"]
                     + [f"{c} DESC NULLS LAST" for c in POSTING_COLUMNS])


# Expected results.
LATEST_POSTING_VERSION_SQL = (
    "SELECT " + ", ".join(POSTING_COLUMNS) + " FROM job_postings WHERE job_link IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY {_desc_order_sql()}) = 1")
_OTHERS = sorted(c for c in POSTING_COLUMNS if c != "job_link")
RESCRAPE_CHANGES_SQL = (
    "WITH v AS (SELECT DISTINCT * FROM job_postings WHERE job_link IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY job_link ORDER BY " + _desc_order_sql() + ") AS hi, "
    "count(*) OVER (PARTITION BY job_link) AS versions FROM v) "
    "SELECT job_link, any_value(versions) AS versions, "
    "max(CASE WHEN hi = versions THEN last_processed_time END) AS first_time, "
    "max(CASE WHEN hi = 1 THEN last_processed_time END) AS last_time, "
    "list_filter([" + ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in _OTHERS) + "], lambda x: x IS NOT NULL) AS changed_columns "
    "FROM r GROUP BY job_link HAVING any_value(versions) >= 2")
