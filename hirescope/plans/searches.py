"""Dashboard search log: precomputed answers and search statistics.

``title_searches`` records what users typed.  Answering every distinct text
in one job lets the dashboard serve repeated searches from a table.  The
texts are matched to the distinct titles of the wide table with the gram
index of :mod:`hirescope.operators.search`, and the per-title aggregates
(skills per title, postings per company and title) are summed over the
matched titles, so no wide-table row is touched per search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.ranking import top_k_per_group
from hirescope.operators.search import match_searches
from hirescope.plans.profiles import company_title_counts, skill_counts_by_title
from hirescope.plans.sql import with_wide

BATCH_TOP_SKILLS_K = 100
BATCH_TOP_COMPANIES_N = 25


def searched_texts(searches: DataFrame) -> DataFrame:
    return searches.where(F.col("title_text").isNotNull()).select("title_text").distinct()


def title_matches_of(searches: DataFrame, titled: DataFrame) -> DataFrame:
    """``(title_text, job_title)`` for searched texts and the titles of ``titled``."""
    titles = titled.select("job_title").where(F.col("job_title").isNotNull()).distinct()
    return match_searches(searched_texts(searches), titles)


def popular_searches(searches: DataFrame) -> DataFrame:
    """``(title_text, searches, first_at, last_at)``; rows logged twice count once."""
    return searches.groupBy("title_text").agg(
        F.count_distinct("search_id").alias("searches"),
        F.min("searched_at").alias("first_at"), F.max("searched_at").alias("last_at"))


def zero_result_searches(searches: DataFrame, wide: DataFrame) -> DataFrame:
    """``(title_text, searches)`` for texts that match no wide-table title.

    ``wide`` may be the wide table or any table holding its ``job_title``
    values (such as :func:`company_title_counts`).
    """
    hits = title_matches_of(searches, wide).select("title_text").distinct()
    counts = (searches.where(F.col("title_text").isNotNull()).groupBy("title_text")
              .agg(F.count_distinct("search_id").alias("searches")))
    return counts.join(hits, "title_text", "left_anti")


def search_batch_top_skills(searches: DataFrame, wide: DataFrame | None, k: int = BATCH_TOP_SKILLS_K,
                            per_title: DataFrame | None = None) -> DataFrame:
    """``(title_text, rank, skill, skill_count)``: top skills of every searched text.

    ``per_title`` may supply :func:`skill_counts_by_title` directly.
    """
    if per_title is None:
        per_title = skill_counts_by_title(wide)
    per_title = per_title.where(F.col("job_title").isNotNull())
    matched = title_matches_of(searches, per_title).join(per_title, "job_title")
    summed = matched.groupBy("title_text", "skill").agg(F.sum("skill_count").alias("skill_count"))
    ranked = top_k_per_group(summed, ["title_text"], [F.col("skill_count").desc(), F.col("skill")], k)
    return ranked.select("title_text", "rank", "skill", "skill_count")


def search_batch_company_counts(searches: DataFrame, wide: DataFrame | None, n: int = BATCH_TOP_COMPANIES_N,
                                per_title: DataFrame | None = None) -> DataFrame:
    """``(title_text, rank, company, job_count)``: top companies of every searched text.

    ``per_title`` may supply :func:`company_title_counts` directly.
    """
    if per_title is None:
        per_title = company_title_counts(wide)
    per_title = per_title.where(F.col("job_title").isNotNull())
    matched = title_matches_of(searches, per_title).join(per_title, "job_title")
    summed = matched.groupBy("title_text", "company").agg(F.sum("job_count").alias("job_count"))
    ranked = top_k_per_group(summed, ["title_text"],
                             [F.col("job_count").desc(), F.col("company").asc_nulls_last()], n)
    return ranked.select("title_text", "rank", "company", "job_count")


def search_batch_drilldown(searches: DataFrame, wide: DataFrame | None,
                           per_title: DataFrame | None = None) -> DataFrame:
    """``(title_text, company_choice, searches, total_postings)`` per asked pair.

    ``per_title`` may supply :func:`company_title_counts` directly.
    """
    pairs = (searches.where(F.col("title_text").isNotNull() & F.col("company_choice").isNotNull()
                            & (F.col("company_choice") != ""))
             .groupBy("title_text", "company_choice")
             .agg(F.count_distinct("search_id").alias("searches")))
    if per_title is None:
        per_title = company_title_counts(wide)
    per_title = (per_title.where(F.col("job_title").isNotNull() & F.col("company").isNotNull())
                 .withColumnRenamed("company", "company_choice"))
    matched = title_matches_of(pairs, per_title)
    totals = (pairs.select("title_text", "company_choice").join(matched, "title_text")
              .join(per_title, ["job_title", "company_choice"])
              .groupBy("title_text", "company_choice").agg(F.sum("job_count").alias("total_postings")))
    return (pairs.join(totals, ["title_text", "company_choice"], "left")
            .select("title_text", "company_choice", "searches",
                    F.coalesce("total_postings", F.lit(0)).cast("long").alias("total_postings")))


# Expected results.
_MATCH = "W.job_title LIKE '%' || s.title_text || '%'"
POPULAR_SEARCHES_SQL = (
    "SELECT title_text, count(DISTINCT search_id) AS searches, timezone('UTC', min(searched_at)) AS first_at, "
    "timezone('UTC', max(searched_at)) AS last_at FROM title_searches GROUP BY 1")
ZERO_RESULT_SEARCHES_SQL = with_wide(
    "SELECT title_text, count(DISTINCT search_id) AS searches FROM title_searches s WHERE title_text IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM W WHERE {_MATCH}) GROUP BY 1")
SEARCH_BATCH_TOP_SKILLS_SQL = with_wide(
    "SELECT title_text, rank, skill, skill_count FROM (SELECT title_text, skill, skill_count, "
    "CAST(row_number() OVER (PARTITION BY title_text ORDER BY skill_count DESC, skill) AS INTEGER) AS rank FROM ("
    "SELECT s.title_text, t.skill, count(*) AS skill_count FROM (SELECT DISTINCT title_text FROM title_searches "
    f"WHERE title_text IS NOT NULL) s JOIN W ON {_MATCH}, unnest(string_split(W.job_skills, ',')) AS t(skill) "
    f"GROUP BY 1, 2)) WHERE rank <= {BATCH_TOP_SKILLS_K}")
SEARCH_BATCH_COMPANY_COUNTS_SQL = with_wide(
    "SELECT title_text, rank, company, job_count FROM (SELECT title_text, company, job_count, "
    "CAST(row_number() OVER (PARTITION BY title_text ORDER BY job_count DESC, company NULLS LAST) AS INTEGER) "
    "AS rank FROM (SELECT s.title_text, W.company, count(*) AS job_count FROM (SELECT DISTINCT title_text "
    f"FROM title_searches WHERE title_text IS NOT NULL) s JOIN W ON {_MATCH} GROUP BY 1, 2)) "
    f"WHERE rank <= {BATCH_TOP_COMPANIES_N}")
SEARCH_BATCH_DRILLDOWN_SQL = with_wide(
    "SELECT s.title_text, s.company_choice, s.searches, CAST((SELECT count(*) FROM W WHERE "
    f"{_MATCH} AND W.company = s.company_choice) AS BIGINT) AS total_postings FROM ("
    "SELECT title_text, company_choice, count(DISTINCT search_id) AS searches FROM title_searches "
    "WHERE title_text IS NOT NULL AND company_choice IS NOT NULL AND company_choice <> '' GROUP BY 1, 2) s")
