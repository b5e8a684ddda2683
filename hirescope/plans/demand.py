"""Which skills employers ask for: week by week, and side by side for two companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import processing_day, title_matches
from hirescope.operators.ranking import top_k
from hirescope.operators.tokens import explode_skills
from hirescope.plans.dashboard import DEFAULT_TITLE
from hirescope.plans.sql import DAY_OF_TIME_SQL, like_contains, with_wide
from hirescope.plans.weighted import link_rows


def iso_week(day) -> F.Column:
    """ISO year and week of a day, such as ``2025-W01``; the year is that of the week's Thursday."""
    date = F.to_date(day)
    thursday = F.date_add(date, 3 - F.weekday(date))
    return F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear(date))


def skill_trend_by_week(adverts: DataFrame, title: str | None = DEFAULT_TITLE) -> DataFrame:
    """``(week, skill, skill_count, week_adverts)`` of adverts whose title holds ``title``.

    Weeks differ in size, so each row also tells how many matching adverts its week has.  Adverts without a
    processing day form the week NULL.
    """
    day = processing_day("last_processed_time")
    rows = adverts.where(title_matches("job_title", title)).select(F.when(day.isNotNull(), iso_week(day)).alias("week"), "job_skills")
    sizes = rows.groupBy(F.col("week").alias("of_week")).agg(F.count("*").alias("week_adverts"))
    counts = explode_skills(rows, keep=["week"]).groupBy("week", "skill").agg(F.count("*").alias("skill_count"))
    return (counts.join(sizes, F.col("week").eqNullSafe(F.col("of_week")))
            .select("week", "skill", "skill_count", "week_adverts"))


def largest_companies(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame, n: int = 2) -> list[str]:
    """Names of the ``n`` companies with most wide-table rows, ties by least name."""
    weights = link_rows(skill_lists, "lists").join(link_rows(summaries, "texts"), "job_link")
    counts = (postings.where(F.col("company").isNotNull()).select("job_link", "company").join(weights, "job_link")
              .groupBy("company").agg(F.sum(F.col("lists") * F.col("texts")).alias("rows")))
    return [r.company for r in top_k(counts, n, [F.col("rows").desc(), F.col("company")]).collect()]


def company_skill_overlap(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame,
                          a: str | None = None, b: str | None = None) -> DataFrame:
    """``(skill, company_a, company_b, share_a, share_b)`` of skills that both companies ask for.

    A share is the part of a company's links, among those with a skill list and a summary, whose list holds
    the skill.  One not given is the company with most postings besides the other.
    """
    if a is None or b is None:
        others = [c for c in largest_companies(postings, skill_lists, summaries, 3) if c not in (a, b)] + [None, None]
        a = others.pop(0) if a is None else a
        b = others.pop(0) if b is None else b
    links = (postings.where(F.col("company").isin(a, b)).select("job_link", "company").distinct()
             .join(summaries.select("job_link"), "job_link", "left_semi"))
    lists = links.join(skill_lists.select("job_link", "job_skills"), "job_link")
    links_of = lambda name: F.count_distinct(F.when(F.col("company") == F.lit(name), F.col("job_link")))
    totals = lists.agg(links_of(a).alias("all_a"), links_of(b).alias("all_b"))
    asked = explode_skills(lists, keep=["job_link", "company"]).distinct().groupBy("company", "skill").agg(F.count("*").alias("links"))
    of = lambda name: F.max(F.when(F.col("company") == F.lit(name), F.col("links")))
    both = asked.groupBy("skill").agg(of(a).alias("a"), of(b).alias("b")).where("a is not null and b is not null")
    # The totals are a single row.
    return both.crossJoin(F.broadcast(totals)).select(
        "skill", F.lit(a).cast("string").alias("company_a"), F.lit(b).cast("string").alias("company_b"),
        (F.col("a") / F.col("all_a")).alias("share_a"), (F.col("b") / F.col("all_b")).alias("share_b"))


# Expected results.
SKILL_TREND_BY_WEEK_SQL = (
    "WITH r AS (SELECT strftime(CAST(" + DAY_OF_TIME_SQL.format(c="last_processed_time") + " AS DATE), '%G-W%V') AS week, "
    "job_skills FROM weekly_adverts WHERE job_title LIKE " + like_contains(DEFAULT_TITLE) + "), "
    "n AS (SELECT week, count(*) AS week_adverts FROM r GROUP BY week) "
    "SELECT r.week, t.skill, count(*) AS skill_count, any_value(n.week_adverts) AS week_adverts "
    "FROM r JOIN n ON r.week IS NOT DISTINCT FROM n.week, unnest(string_split(r.job_skills, ',')) AS t(skill) GROUP BY 1, 2")
COMPANY_SKILL_OVERLAP_SQL = with_wide(
    ", c AS (SELECT company, row_number() OVER (ORDER BY count(*) DESC, company) AS place FROM W "
    "WHERE company IS NOT NULL GROUP BY company QUALIFY place <= 2), "
    "n AS (SELECT place, company, count(DISTINCT job_link) AS links FROM W JOIN c USING (company) GROUP BY 1, 2), "
    "k AS (SELECT place, skill, count(DISTINCT job_link) AS links FROM W JOIN c USING (company), "
    "unnest(string_split(W.job_skills, ',')) AS t(skill) GROUP BY 1, 2) "
    "SELECT a.skill, x.company AS company_a, y.company AS company_b, a.links / x.links AS share_a, b.links / y.links AS share_b "
    "FROM k a JOIN k b USING (skill) JOIN n x ON x.place = a.place JOIN n y ON y.place = b.place WHERE a.place = 1 AND b.place = 2")
