"""Physical plans: pruning, pushdown, top-k operators, no Python in the hot path."""

import re

import pytest

from hirescope.plans import runs
from tests.conftest import assert_same_rows, data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str):
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.mark.parametrize("job", [runs.run_top_skills, runs.run_top_companies, runs.run_company_postings])
def test_top_k_is_take_ordered(spark, job):
    assert "TakeOrderedAndProject" in plan_of(job(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("job", [
    runs.run_top_skills, runs.run_company_counts, runs.run_skill_counts_by_title, runs.run_skill_cooccurrence,
    runs.run_location_counts, runs.run_hiring_concentration, runs.run_search_batch_top_skills,
])
def test_scans_read_only_needed_columns(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    schemas = read_schemas(plan)
    assert schemas and all("job_summary" not in s for s in schemas)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_title_filter_reaches_the_scan(spark):
    plan = plan_of(runs.run_top_skills(spark, data_dir("sf0.01")))
    assert "StringContains(job_title,Data Engineer)" in plan


def test_shuffle_joins_give_the_same_rows(spark):
    folder = data_dir("sf0.01")
    expected = runs.run_top_skills(spark, folder).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = runs.run_top_skills(spark, folder)
        assert "SortMergeJoin" in plan_of(df) or "ShuffledHashJoin" in plan_of(df)
        assert_same_rows(df.collect(), expected, ordered=True)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
