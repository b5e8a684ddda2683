"""Readers for the job tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.schema import POSTING_COLUMNS, SKILL_LIST_COLUMNS, SUMMARY_COLUMNS

JOB_POSTINGS = "job_postings"
JOB_SKILL_LISTS = "job_skill_lists"
JOB_SUMMARIES = "job_summaries"
RAW_EXPORTS = "raw_exports"
TITLE_SEARCHES = "title_searches"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _by_name(df: DataFrame, columns) -> DataFrame:
    present = set(df.columns)
    return df.select(*[(F.col(c) if c in present else F.lit(None)).cast("string").alias(c) for c in columns])


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    return _by_name(read_table(spark, folder, JOB_POSTINGS), POSTING_COLUMNS)


def read_skill_lists(spark: SparkSession, folder: str) -> DataFrame:
    return _by_name(read_table(spark, folder, JOB_SKILL_LISTS), SKILL_LIST_COLUMNS)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return _by_name(read_table(spark, folder, JOB_SUMMARIES), SUMMARY_COLUMNS)


def read_job_tables(spark: SparkSession, folder: str):
    """``(postings, skill_lists, summaries)`` with their declared string columns."""
    return read_postings(spark, folder), read_skill_lists(spark, folder), read_summaries(spark, folder)


def read_searches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TITLE_SEARCHES).select("search_id", "searched_at", "title_text", "company_choice")


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_EXPORTS).select("path", "modification_time", "length", "content")
