"""Wide-table and skill-list aggregates against DuckDB."""

import pytest

from hirescope.plans import demand
from hirescope.plans import profiles as p
from hirescope.plans import runs as r
from tests.conftest import assert_same_rows, data_dir, duck_rows

CASES = [
    (r.run_skill_counts_by_title, p.SKILL_COUNTS_BY_TITLE_SQL),
    (r.run_normalized_skill_counts, p.NORMALIZED_SKILL_COUNTS_SQL),
    (r.run_company_top_skills, p.COMPANY_TOP_SKILLS_SQL),
    (r.run_country_top_skills, p.COUNTRY_TOP_SKILLS_SQL),
    (r.run_skill_cooccurrence, p.SKILL_COOCCURRENCE_SQL),
    (r.run_location_counts, p.LOCATION_COUNTS_SQL),
    (r.run_title_level_type_mix, p.TITLE_LEVEL_TYPE_MIX_SQL),
    (r.run_daily_posting_counts, p.DAILY_POSTING_COUNTS_SQL),
    (r.run_first_seen_lag, p.FIRST_SEEN_LAG_SQL),
    (r.run_skill_posting_share, p.SKILL_POSTING_SHARE_SQL),
    (r.run_hiring_concentration, p.HIRING_CONCENTRATION_SQL),
    (r.run_company_title_counts, p.COMPANY_TITLE_COUNTS_SQL),
    (r.run_daily_skill_counts, p.DAILY_SKILL_COUNTS_SQL),
    (r.run_posting_days, p.POSTING_DAYS_SQL),
    (r.run_skill_tokens, p.SKILL_TOKENS_SQL),
    (r.run_raw_skill_vocabulary, p.RAW_SKILL_VOCABULARY_SQL),
    (r.run_skill_trend_by_week, demand.SKILL_TREND_BY_WEEK_SQL),
    (r.run_company_skill_overlap, demand.COMPANY_SKILL_OVERLAP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    f = data_dir(folder)
    assert_same_rows(job(spark, f).collect(), duck_rows(f, sql))


def test_vocabulary_of_a_long_list(spark):
    # A made-up list of 20,000 tokens, each of them twice.
    rows = spark.createDataFrame([("a", ",".join(f"s{i % 10_000}" for i in range(20_000)))], "job_link string, job_skills string")
    got = p.raw_skill_vocabulary(rows)
    assert got.count() == got.where("occurrences = 2 and lists = 1").count() == 10_000


def test_vocabulary_on_made_rows(spark):
    lists = spark.createDataFrame(
        [("a", "SQL,SQL, SQL,"), ("b", "SQL"), ("b", "SQL"), ("c", None), (None, ",")], "job_link string, job_skills string")
    got = {x.skill: (x.occurrences, x.lists) for x in p.raw_skill_vocabulary(lists).collect()}
    assert got == {"SQL": (4, 3), " SQL": (1, 1), "": (3, 2)}
