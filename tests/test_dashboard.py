"""Title-search dashboard queries against DuckDB and hand-made rows."""

import pytest

from hirescope.functions import processing_day
from hirescope.plans.runs import (
    run_company_choices, run_company_counts, run_company_postings, run_company_total,
    run_skill_weights, run_top_companies, run_top_skills, wide_from_tables,
)
from hirescope.plans.wide import BUILD_WIDE_TABLE_SQL, build_wide_table
from hirescope.schema import POSTINGS_SCHEMA, SKILL_LISTS_SCHEMA, SUMMARIES_SCHEMA
from tests.conftest import assert_same_rows, data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wide_table_matches_duckdb(spark, folder):
    f = data_dir(folder)
    assert_same_rows(wide_from_tables(spark, f).collect(), duck_rows(f, BUILD_WIDE_TABLE_SQL))


def golden_tables(spark):
    """Hand-made postings covering repeats, NULL keys, odd times and lists."""
    def posting(link, time, title, company):
        return (link, time, "t", "t", "f", title, company, "X, Y", "2024-01-15", "X", "Y", "Z", "Associate", "Onsite")
    base = "2024-01-20 00:00:00+00"
    postings = spark.createDataFrame([
        posting("j1", "2024-01-21 07:12:29.00256+00", "Data Engineer", "Acme"),
        posting("j2", "2024-01-21 23:30:00-05", "Senior Data Engineer", "Acme"),
        posting("j3", "junk", "Data Engineering Lead", "O'Neil Labs"),
        posting("j4", None, "Data Engineer", None),
        posting("j5", base, "data engineer", "Acme"),
        posting("j6", base, "Data Engineer", "Beta"),
        posting("j7", base, "Data Engineer", "Beta"),
        posting("j8", base, "Data Engineer", "Beta"),
        posting(None, base, "Data Engineer", "Acme"),
    ], POSTINGS_SCHEMA)
    skills = spark.createDataFrame([
        ("j1", "SQL, Python"), ("j2", "Python, SQL, SQL"), ("j3", "SQL,,Go,"), ("j4", None),
        ("j5", "SQL"), ("j6", "SQL"), ("j7", "Go"), ("j7", "SQL"), (None, "SQL"),
    ], SKILL_LISTS_SCHEMA)
    summaries = spark.createDataFrame(
        [(k, "text") for k in ["j1", "j2", "j3", "j4", "j5", "j7", "j8", None]], SUMMARIES_SCHEMA)
    return build_wide_table(postings, skills, summaries)


def test_processing_day_rule(spark):
    cases = {
        "2024-01-21 23:30:00-05": "2024-01-22",
        "2024-01-21 07:12:29.00256+00": "2024-01-21",
        "2024-01-21T23:30:00Z": "2024-01-21",
        "2024-01-21 23:30:00": "2024-01-21",
        "2024-01-21 20:00:00+05:30": "2024-01-21",
        "2024-01-21 02:00:00+0530": "2024-01-20",
        "2024-02-30 10:00:00+00": None,
        "2024-01-21": None,
        "1705800000": None,
        "not-a-time": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.day for r in df.select("t", processing_day("t").alias("day")).collect()}
    assert got == cases
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.t: r.day for r in df.select("t", processing_day("t").alias("day")).collect()}
        assert got == cases
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
