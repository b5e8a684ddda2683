"""Ready-to-run jobs over a folder of job tables.

The dashboard counts are taken straight from the raw tables with link
weights (see :mod:`hirescope.plans.weighted`); the other jobs read the lazy
wide table, which Catalyst prunes to the columns each job needs.

Each function takes a session and the folder that holds the Parquet tables
(``job_postings``, ``job_skill_lists``, ``job_summaries``, ``title_searches``,
``raw_exports``) and returns the job's result as a lazy DataFrame.  Jobs that
must write (the wide table, working tables) write under the session's
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators import history, versions
from hirescope.plans import (
    dashboard, demand, duplicates, estimates, level_audit, load, models, pay, profiles, quality, recommend, rules, searches,
    skill_graph, suggestions, titles, weighted,
)
from hirescope.plans.wide import build_skewed_wide_table, build_wide_table, write_wide_table
from hirescope.session import materialize, run_folder
from hirescope.sources import archives, catalog, csvfiles, inference
from hirescope.sources.tables import (
    read_exports, read_job_tables, read_postings, read_searches, read_skill_lists, read_summaries, read_table,
)


def wide_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The lazy wide table over the job tables of ``folder``."""
    return build_wide_table(*read_job_tables(spark, folder))


def run_build_wide_table(spark: SparkSession, folder: str, files: int = 20) -> DataFrame:
    """Write the wide table as Parquet and return it as read back."""
    wide = build_skewed_wide_table(*read_job_tables(spark, folder))
    return spark.read.parquet(write_wide_table(wide, run_folder(spark, "wide_table"), files))


def run_top_skills(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    return weighted.top_skills(*read_job_tables(spark, folder), title)


def run_company_counts(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    return weighted.company_counts(*read_job_tables(spark, folder), title)


def run_top_companies(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE,
                      n: int = dashboard.TOP_COMPANIES_N) -> DataFrame:
    return weighted.top_companies(*read_job_tables(spark, folder), title, n)


def run_company_choices(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    return weighted.company_choices(*read_job_tables(spark, folder), title)


def run_company_total(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE,
                      company: str | None = None) -> DataFrame:
    """Total for ``company``, by default the title's leading company."""
    tables = read_job_tables(spark, folder)
    if company is None:
        company = weighted.leading_company(*tables, title)
    return weighted.company_total(*tables, title, company)


def run_company_postings(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE,
                         company: str | None = None) -> DataFrame:
    """Detail rows of ``company``, by default the title's leading company."""
    tables = read_job_tables(spark, folder)
    if company is None:
        company = weighted.leading_company(*tables, title)
    return weighted.company_postings(*tables, title, company)


def run_skill_weights(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    return weighted.skill_weights(*read_job_tables(spark, folder), title)


def run_skill_counts_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return weighted.skill_counts_by_title(*read_job_tables(spark, folder))


def run_normalized_skill_counts(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    rows = weighted.skill_rows(*read_job_tables(spark, folder), by=["job_title"])
    return profiles.normalized_skill_counts(rows, title)


def run_company_top_skills(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    rows = weighted.skill_rows(*read_job_tables(spark, folder), by=["company", "job_title"])
    return profiles.company_top_skills(rows, title)


def run_skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.skill_pairs(profiles.token_sets(weighted.skill_sets(*read_job_tables(spark, folder))))


def run_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.location_counts(weighted.posting_rows(*read_job_tables(spark, folder)))


def run_title_level_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.title_level_type_mix(weighted.posting_rows(*read_job_tables(spark, folder)))


def run_daily_posting_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.daily_posting_counts(weighted.posting_rows(*read_job_tables(spark, folder)))


def run_first_seen_lag(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.first_seen_lag(weighted.posting_rows(*read_job_tables(spark, folder)))


def run_country_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.country_top_skills(weighted.skill_rows(*read_job_tables(spark, folder), by=["search_country"]))


def run_skill_posting_share(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    rows = weighted.skill_rows(*read_job_tables(spark, folder), by=["job_title"])
    return profiles.skill_posting_share(rows, title)


def run_hiring_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hiring_concentration(weighted.posting_rows(*read_job_tables(spark, folder)))


def run_company_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    return weighted.company_title_counts(*read_job_tables(spark, folder))


def run_daily_skill_counts(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    rows = weighted.skill_rows(*read_job_tables(spark, folder), by=["last_processed_day", "job_title"])
    return profiles.daily_skill_counts(rows, title)


def run_posting_days(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.posting_days(read_postings(spark, folder))


def run_skill_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.skill_token_rows(read_skill_lists(spark, folder))


def run_raw_skill_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.raw_skill_vocabulary(read_skill_lists(spark, folder))


def run_join_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.join_coverage_report(*read_job_tables(spark, folder))


def run_duplicate_link_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_link_report(*read_job_tables(spark, folder))


def run_orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_links(*read_job_tables(spark, folder))


def run_quarantine_bad_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean and quarantine tables; return the quarantined rows."""
    base = run_folder(spark, "quarantine")
    quality.write_quarantine(read_postings(spark, folder), f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def run_wide_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.wide_table_profile(None, cells=weighted.wide_column_values(*read_job_tables(spark, folder)))


def run_unparseable_times(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unparseable_times(read_postings(spark, folder))


def run_summary_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.summary_exact_duplicates(read_summaries(spark, folder))


def run_summary_flag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.summary_flag_mismatch(read_postings(spark, folder), read_summaries(spark, folder))


def run_latest_posting_version(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_versions(read_postings(spark, folder))


def run_rescrape_changes(spark: SparkSession, folder: str) -> DataFrame:
    return versions.rescrape_changes(read_postings(spark, folder))


def run_popular_searches(spark: SparkSession, folder: str) -> DataFrame:
    return searches.popular_searches(read_searches(spark, folder))


def run_zero_result_searches(spark: SparkSession, folder: str) -> DataFrame:
    titled = weighted.company_title_counts(*read_job_tables(spark, folder))
    return searches.zero_result_searches(read_searches(spark, folder), titled)


def run_search_batch_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    per_title = weighted.skill_counts_by_title(*read_job_tables(spark, folder))
    return searches.search_batch_top_skills(read_searches(spark, folder), None, per_title=per_title)


def run_search_batch_company_counts(spark: SparkSession, folder: str) -> DataFrame:
    per_title = weighted.company_title_counts(*read_job_tables(spark, folder))
    return searches.search_batch_company_counts(read_searches(spark, folder), None, per_title=per_title)


def run_search_batch_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    per_title = weighted.company_title_counts(*read_job_tables(spark, folder))
    return searches.search_batch_drilldown(read_searches(spark, folder), None, per_title=per_title)


def _landed(spark: SparkSession, folder: str):
    """Unpack the folder's exports into a new run folder; return (work, exports)."""
    work = run_folder(spark, "load")
    exports = read_exports(spark, folder)
    archives.ingest_archives(spark, exports, f"{work}/landing", f"{work}/_ingest_report")
    return work, exports


def run_ingest_archives(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "ingest")
    return archives.ingest_archives(spark, read_exports(spark, folder), f"{work}/landing", f"{work}/_ingest_report")


def run_discover_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    work, exports = _landed(spark, folder)
    return archives.discover_raw_files(spark, f"{work}/landing", exports)


def _load(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    work, _ = _landed(spark, folder)
    return csvfiles.load_kind(spark, f"{work}/landing", file_name)


def run_load_postings_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "job_postings.csv")


def run_load_skills_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "job_skills.csv")


def run_load_summaries_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "job_summary.csv")


def run_infer_posting_schema(spark: SparkSession, folder: str) -> DataFrame:
    landing = f"{_landed(spark, folder)[0]}/landing"
    parts = []
    for name in csvfiles.KINDS:
        table = csvfiles.load_kind(spark, landing, name)
        positions = csvfiles.header_positions(csvfiles.files_named(spark, landing, name), table.columns)
        parts.append(inference.infer_column_types(table, name, positions))
    return reduce(DataFrame.unionByName, parts)


def run_publish_serving_table(spark: SparkSession, folder: str, table: str = load.SERVING_TABLE) -> DataFrame:
    """Write the wide table of ``folder`` and register it under ``table``."""
    path = f"{run_folder(spark, 'serving')}/wide"
    write_wide_table(build_skewed_wide_table(*read_job_tables(spark, folder)), path)
    return catalog.register_wide_table(spark, table, path)


def run_archive_to_serving_table(spark: SparkSession, folder: str, table: str = load.SERVING_TABLE) -> DataFrame:
    return load.archive_to_serving_table(spark, read_exports(spark, folder), run_folder(spark, "load"), table)


def run_approx_distinct_companies_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_companies_by_title(weighted.posting_rows(*read_job_tables(spark, folder)))


def run_approx_distinct_skills(spark: SparkSession, folder: str) -> DataFrame:
    rows = weighted.skill_rows(*read_job_tables(spark, folder), by=["search_country"])
    return estimates.approx_distinct_skills(rows)


def run_approx_top_skills(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    rows = weighted.skill_rows(*read_job_tables(spark, folder), by=["job_title"])
    return estimates.approx_top_skills(rows, title)


def run_approx_skills_per_posting_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return weighted.skills_per_row_quantiles(*read_job_tables(spark, folder))


def run_approx_summary_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_summary_length_quantiles(read_summaries(spark, folder))


def run_skill_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    sets = profiles.token_sets(weighted.skill_sets(*read_job_tables(spark, folder)), keep_empty=False)
    return skill_graph.skill_graph_components(None, sets=sets)


def run_skill_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    sets = profiles.token_sets(weighted.skill_sets(*read_job_tables(spark, folder)), keep_empty=False)
    return skill_graph.skill_pagerank(None, sets=sets)


def run_near_duplicate_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.near_duplicate_summaries(read_summaries(spark, folder))


def run_duplicate_summary_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.duplicate_summary_clusters(read_summaries(spark, folder))


def run_skill_trend_by_week(spark: SparkSession, folder: str, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    return demand.skill_trend_by_week(read_table(spark, folder, "weekly_adverts"), title)


def run_company_skill_overlap(spark: SparkSession, folder: str, a: str | None = None, b: str | None = None) -> DataFrame:
    return demand.company_skill_overlap(*read_job_tables(spark, folder), a, b)


def run_title_normalizer(spark: SparkSession, folder: str) -> DataFrame:
    return titles.title_normalizer(read_postings(spark, folder))


def run_title_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return titles.title_clusters(weighted.skill_rows(*read_job_tables(spark, folder), by=["job_title"]))


def run_job_level_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.job_level_classifier(read_postings(spark, folder), read_summaries(spark, folder))


def run_skill_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return models.skill_embeddings(read_skill_lists(spark, folder))


def run_summary_topics(spark: SparkSession, folder: str) -> DataFrame:
    return models.summary_topics(read_summaries(spark, folder))


def run_skill_tagger(spark: SparkSession, folder: str) -> DataFrame:
    return models.skill_tagger(*read_job_tables(spark, folder))


def run_similar_postings(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.similar_postings(*read_job_tables(spark, folder))


def run_posting_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.posting_history(read_postings(spark, folder))


def run_search_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    titled = materialize(weighted.company_title_counts(*read_job_tables(spark, folder)), "title-counts")
    return suggestions.search_suggestions(read_searches(spark, folder), titled)


def run_job_level_audit(spark: SparkSession, folder: str) -> DataFrame:
    return level_audit.job_level_audit(read_table(spark, folder, "weekly_adverts"))


def run_skill_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules.skill_rules(rules.wide_link_skills(*read_job_tables(spark, folder)))


def run_pay_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return pay.pay_by_position(read_table(spark, folder, "advert_sightings"))


def run_pay_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return pay.pay_estimates(read_table(spark, folder, "advert_sightings"))


def run_skill_pay_effect(spark: SparkSession, folder: str) -> DataFrame:
    return pay.skill_pay_effect(read_table(spark, folder, "advert_sightings"))


def run_advert_survival(spark: SparkSession, folder: str) -> DataFrame:
    return pay.advert_survival(read_table(spark, folder, "advert_sightings"))
