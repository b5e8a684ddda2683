"""Input checks, posting versions and search-log jobs against DuckDB."""

import pytest

from hirescope.operators import versions as v
from hirescope.plans import quality as q
from hirescope.plans import runs as r
from hirescope.plans import searches as s
from tests.conftest import assert_same_rows, data_dir, duck_rows

CASES = [
    (r.run_join_coverage_report, q.JOIN_COVERAGE_REPORT_SQL),
    (r.run_duplicate_link_report, q.DUPLICATE_LINK_REPORT_SQL),
    (r.run_orphan_links, q.ORPHAN_LINKS_SQL),
    (r.run_quarantine_bad_postings, q.QUARANTINE_BAD_POSTINGS_SQL),
    (r.run_wide_table_profile, q.WIDE_TABLE_PROFILE_SQL),
    (r.run_unparseable_times, q.UNPARSEABLE_TIMES_SQL),
    (r.run_summary_exact_duplicates, q.SUMMARY_EXACT_DUPLICATES_SQL),
    (r.run_summary_flag_mismatch, q.SUMMARY_FLAG_MISMATCH_SQL),
    (r.run_latest_posting_version, v.LATEST_POSTING_VERSION_SQL),
    (r.run_rescrape_changes, v.RESCRAPE_CHANGES_SQL),
    (r.run_popular_searches, s.POPULAR_SEARCHES_SQL),
    (r.run_zero_result_searches, s.ZERO_RESULT_SEARCHES_SQL),
    (r.run_search_batch_top_skills, s.SEARCH_BATCH_TOP_SKILLS_SQL),
    (r.run_search_batch_company_counts, s.SEARCH_BATCH_COMPANY_COUNTS_SQL),
    (r.run_search_batch_drilldown, s.SEARCH_BATCH_DRILLDOWN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    f = data_dir(folder)
    assert_same_rows(job(spark, f).collect(), duck_rows(f, sql))
