"""Aggregate views of the wide table and the raw skill lists.

These answer the dashboard's questions for every title, company, country or
day at once.  All are built from partial (map-side) aggregates, so a value
that holds a large share of the rows -- one staffing agency, one popular
skill -- is reduced in each partition before it is shuffled.  Top-k per group
is taken over aggregated rows, where a group is as large as its number of
distinct items rather than its number of postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import normalize_skill, processing_day, skill_tokens, strict_date
from hirescope.operators.ranking import top_k_per_group
from hirescope.operators.tokens import count_skills, explode_skills, row_weight
from hirescope.plans.dashboard import DEFAULT_TITLE, matching_rows, skill_order
from hirescope.plans.sql import DAY_OF_TIME_SQL, like_contains, with_wide




def skill_counts_by_title(wide: DataFrame) -> DataFrame:
    """``(job_title, skill, skill_count)`` for every exact title.

    Summing the counts of the titles a search matches gives that search's
    skill counts, so this table can serve every title search.
    """
    return count_skills(wide.select("job_title", "job_skills"), by=["job_title"])


def normalized_skill_counts(wide: DataFrame, title: str | None = DEFAULT_TITLE) -> DataFrame:
    """``(skill, skill_count, posting_count)`` with trimmed, lower-cased skills.

    Tokens empty after trimming are dropped; ``posting_count`` counts distinct
    links whose list holds the skill.
    """
    rows = matching_rows(wide, title)
    rows = rows.select("job_link", "job_skills", row_weight(rows).alias("w"))
    tokens = explode_skills(rows, keep=["job_link", "w"])
    norm = tokens.select("job_link", "w", normalize_skill("skill").alias("skill")).where(F.col("skill") != "")
    return norm.groupBy("skill").agg(
        F.sum("w").cast("long").alias("skill_count"), F.count_distinct("job_link").alias("posting_count"))


def company_top_skills(wide: DataFrame, title: str | None = DEFAULT_TITLE, k: int = 10) -> DataFrame:
    """``(company, rank, skill, skill_count)``: each company's ``k`` leading skills."""
    rows = matching_rows(wide, title)
    counts = count_skills(rows.select("company", "job_skills", row_weight(rows).alias("w")), by=["company"])
    ranked = top_k_per_group(counts, ["company"], skill_order(), k)
    return ranked.select("company", "rank", "skill", "skill_count")


def country_top_skills(wide: DataFrame, k: int = 20) -> DataFrame:
    """``(search_country, rank, skill, skill_count)``: each country's ``k`` leading skills."""
    counts = count_skills(wide.select("search_country", "job_skills", row_weight(wide).alias("w")),
                          by=["search_country"])
    ranked = top_k_per_group(counts, ["search_country"], skill_order(), k)
    return ranked.select("search_country", "rank", "skill", "skill_count")


def distinct_skill_sets(wide: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``(skills, rows)``: the distinct token set of each wide row, with row counts.

    Lists repeat across rows (re-scrapes, agency templates), so co-occurrence
    work is done once per distinct list and weighted by how often it occurs.
    """
    lists = (wide.where(F.col("job_skills").isNotNull())
             .groupBy("job_skills").agg(F.count("*").alias("rows")))
    return token_sets(lists, keep_empty)


def token_sets(lists: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``(skills, rows)`` from ``(job_skills, rows)``: sorted distinct tokens per list."""
    tokens = F.sort_array(F.array_distinct(skill_tokens("job_skills")))
    if not keep_empty:
        tokens = F.array_remove(tokens, "")
    return lists.select(tokens.alias("skills"), "rows")


def skill_pairs(sets: DataFrame) -> DataFrame:
    """``(skill_a, skill_b, together)`` from weighted sorted token sets.

    Each set emits the pairs of its own tokens (``a < b``) with its weight;
    the pairs are summed with a partial aggregate.
    """
    pairs = F.flatten(F.transform(
        "skills",
        lambda a, i: F.transform(F.slice("skills", i + 2, F.greatest(F.size("skills") - i - 1, F.lit(0))),
                                 lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    exploded = sets.where(F.size("skills") > 1).select(F.explode(pairs).alias("p"), "rows")
    return (exploded.groupBy(F.col("p.skill_a").alias("skill_a"), F.col("p.skill_b").alias("skill_b"))
            .agg(F.sum("rows").alias("together")))


def skill_cooccurrence(wide: DataFrame) -> DataFrame:
    """``(skill_a, skill_b, together)``: wide rows listing both raw skills.

    Within one row a token counts once; ``skill_a < skill_b`` by code point.
    """
    return skill_pairs(distinct_skill_sets(wide))


def location_counts(wide: DataFrame) -> DataFrame:
    """``(search_country, search_city, job_count, company_count)``."""
    return wide.groupBy("search_country", "search_city").agg(
        F.sum(row_weight(wide)).cast("long").alias("job_count"), F.count_distinct("company").alias("company_count"))


def title_level_type_mix(wide: DataFrame) -> DataFrame:
    """``(job_title, job_level, job_type, job_count, share)`` of each title's rows."""
    counts = wide.groupBy("job_title", "job_level", "job_type").agg(
        F.sum(row_weight(wide)).cast("long").alias("job_count"))
    total = F.sum("job_count").over(Window.partitionBy("job_title"))
    return counts.withColumn("share", F.col("job_count") / total)


def daily_posting_counts(wide: DataFrame) -> DataFrame:
    """``(last_processed_day, job_count, company_count, title_count)``."""
    return wide.groupBy("last_processed_day").agg(
        F.sum(row_weight(wide)).cast("long").alias("job_count"),
        F.count_distinct("company").alias("company_count"),
        F.count_distinct("job_title").alias("title_count"))


def first_seen_lag(wide: DataFrame) -> DataFrame:
    """``(lag_days, job_count)``: days from first sighting to processing day."""
    lag = F.datediff(strict_date("last_processed_day"), strict_date("first_seen")).cast("int")
    return wide.groupBy(lag.alias("lag_days")).agg(F.sum(row_weight(wide)).cast("long").alias("job_count"))


def skill_posting_share(wide: DataFrame, title: str | None = DEFAULT_TITLE) -> DataFrame:
    """``(skill, posting_count, share)``: share of matching postings asking for a skill."""
    rows = matching_rows(wide, title).select("job_link", "job_skills")
    postings = rows.agg(F.count_distinct("job_link").alias("n"))
    tokens = explode_skills(rows, keep=["job_link"]).groupBy("skill").agg(
        F.count_distinct("job_link").alias("posting_count"))
    # ``postings`` is one row: broadcasting it is always bounded.
    return tokens.crossJoin(F.broadcast(postings)).select(
        "skill", "posting_count", (F.col("posting_count") / F.col("n")).alias("share"))


def hiring_concentration(wide: DataFrame) -> DataFrame:
    """``(job_title, job_count, company_count, top_company_share)`` per title."""
    per_company = (wide.where(F.col("job_title").isNotNull())
                   .groupBy("job_title", "company").agg(F.sum(row_weight(wide)).alias("n")))
    named = F.when(F.col("company").isNotNull(), F.col("n"))
    return per_company.groupBy("job_title").agg(
        F.sum("n").alias("job_count"),
        F.count("company").alias("company_count"),
        (F.coalesce(F.max(named), F.lit(0)) / F.sum("n")).alias("top_company_share"))


def company_title_counts(wide: DataFrame) -> DataFrame:
    """``(company, job_title, job_count)``: drill-down counts for all companies."""
    return wide.groupBy("company", "job_title").agg(F.count("*").alias("job_count"))


def daily_skill_counts(wide: DataFrame, title: str | None = DEFAULT_TITLE) -> DataFrame:
    """``(last_processed_day, skill, skill_count)`` for a title search."""
    rows = matching_rows(wide, title)
    return count_skills(rows.select("last_processed_day", "job_skills", row_weight(rows).alias("w")),
                        by=["last_processed_day"])


def posting_days(postings: DataFrame) -> DataFrame:
    """``(job_link, last_processed_time, last_processed_day)`` for every posting row."""
    return postings.select("job_link", "last_processed_time",
                           processing_day("last_processed_time").alias("last_processed_day"))


def skill_token_rows(skill_lists: DataFrame) -> DataFrame:
    """``(job_link, position, skill)``: every raw token with its 1-based place."""
    return explode_skills(skill_lists, keep=["job_link"], with_position=True).select(
        "job_link", "position", "skill")


def raw_skill_vocabulary(skill_lists: DataFrame) -> DataFrame:
    """``(skill, occurrences, lists)`` over all raw skill lists.

    ``lists`` counts list rows holding the token.  Each row gives all of its
    tokens and, marked apart, its distinct ones, so no row identity is needed
    and the work grows with the length of the list.
    """
    lists = skill_lists.select(skill_tokens("job_skills").alias("all"))
    mark = lambda tokens, once: F.transform(tokens, lambda t: F.struct(t.alias("skill"), F.lit(once).alias("once")))
    tokens = lists.select(F.inline(F.concat(mark(F.col("all"), False), mark(F.array_distinct("all"), True))))
    return tokens.groupBy("skill").agg(F.count(F.when(~F.col("once"), 1)).alias("occurrences"),
                                       F.count(F.when(F.col("once"), 1)).alias("lists"))


_T = like_contains(DEFAULT_TITLE)
_TOKENS = "unnest(string_split(W.job_skills, ','))"

# Expected results.
SKILL_COUNTS_BY_TITLE_SQL = with_wide(
    f"SELECT job_title, skill, count(*) AS skill_count FROM W, {_TOKENS} AS t(skill) GROUP BY job_title, skill")
NORMALIZED_SKILL_COUNTS_SQL = with_wide(
    "SELECT skill, count(*) AS skill_count, count(DISTINCT job_link) AS posting_count FROM ("
    "SELECT job_link, lower(regexp_replace(tok, '^[\\s\\x{85}\\p{Z}]+|[\\s\\x{85}\\p{Z}]+$', '', 'g')) AS skill "
    f"FROM W, {_TOKENS} AS t(tok) WHERE job_title LIKE {_T}) WHERE skill <> '' GROUP BY skill")
COMPANY_TOP_SKILLS_SQL = with_wide(
    "SELECT company, rank, skill, skill_count FROM (SELECT company, skill, skill_count, "
    "CAST(row_number() OVER (PARTITION BY company ORDER BY skill_count DESC, skill) AS INTEGER) AS rank FROM ("
    f"SELECT company, skill, count(*) AS skill_count FROM W, {_TOKENS} AS t(skill) WHERE job_title LIKE {_T} "
    "GROUP BY company, skill)) WHERE rank <= 10")
COUNTRY_TOP_SKILLS_SQL = with_wide(
    "SELECT search_country, rank, skill, skill_count FROM (SELECT search_country, skill, skill_count, "
    "CAST(row_number() OVER (PARTITION BY search_country ORDER BY skill_count DESC, skill) AS INTEGER) AS rank "
    f"FROM (SELECT search_country, skill, count(*) AS skill_count FROM W, {_TOKENS} AS t(skill) "
    "GROUP BY search_country, skill)) WHERE rank <= 20")
SKILL_COOCCURRENCE_SQL = with_wide(
    "SELECT a.tok AS skill_a, b.tok AS skill_b, count(*) AS together FROM "
    f"(SELECT DISTINCT rid, tok FROM (SELECT row_number() OVER () AS rid, job_skills FROM W) W, {_TOKENS} AS t(tok)) a "
    f"JOIN (SELECT DISTINCT rid, tok FROM (SELECT row_number() OVER () AS rid, job_skills FROM W) W, {_TOKENS} AS t(tok)) b "
    "ON a.rid = b.rid AND a.tok < b.tok GROUP BY 1, 2")
LOCATION_COUNTS_SQL = with_wide(
    "SELECT search_country, search_city, count(*) AS job_count, count(DISTINCT company) AS company_count "
    "FROM W GROUP BY 1, 2")
TITLE_LEVEL_TYPE_MIX_SQL = with_wide(
    "SELECT job_title, job_level, job_type, job_count, job_count / sum(job_count) OVER (PARTITION BY job_title) "
    "AS share FROM (SELECT job_title, job_level, job_type, count(*) AS job_count FROM W GROUP BY 1, 2, 3)")
DAILY_POSTING_COUNTS_SQL = with_wide(
    "SELECT last_processed_day, count(*) AS job_count, count(DISTINCT company) AS company_count, "
    "count(DISTINCT job_title) AS title_count FROM W GROUP BY 1")
_DATE = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({c} AS DATE) END"
FIRST_SEEN_LAG_SQL = with_wide(
    "SELECT CAST(" + _DATE.format(c="last_processed_day") + " - " + _DATE.format(c="first_seen")
    + " AS INTEGER) AS lag_days, count(*) AS job_count FROM W GROUP BY 1")
SKILL_POSTING_SHARE_SQL = with_wide(
    f"SELECT skill, count(DISTINCT job_link) AS posting_count, count(DISTINCT job_link) / "
    f"(SELECT count(DISTINCT job_link) FROM W WHERE job_title LIKE {_T}) AS share "
    f"FROM W, {_TOKENS} AS t(skill) WHERE job_title LIKE {_T} GROUP BY skill")
HIRING_CONCENTRATION_SQL = with_wide(
    "SELECT job_title, sum(n) AS job_count, count(company) AS company_count, "
    "coalesce(max(CASE WHEN company IS NOT NULL THEN n END), 0) / sum(n) AS top_company_share FROM ("
    "SELECT job_title, company, count(*) AS n FROM W WHERE job_title IS NOT NULL GROUP BY 1, 2) GROUP BY 1")
COMPANY_TITLE_COUNTS_SQL = with_wide(
    "SELECT company, job_title, count(*) AS job_count FROM W GROUP BY 1, 2")
DAILY_SKILL_COUNTS_SQL = with_wide(
    f"SELECT last_processed_day, skill, count(*) AS skill_count FROM W, {_TOKENS} AS t(skill) "
    f"WHERE job_title LIKE {_T} GROUP BY 1, 2")
POSTING_DAYS_SQL = (
    "SELECT job_link, last_processed_time, " + DAY_OF_TIME_SQL.format(c="last_processed_time")
    + " AS last_processed_day FROM job_postings")
SKILL_TOKENS_SQL = (
    "SELECT job_link, CAST(generate_subscripts(string_split(job_skills, ','), 1) AS INTEGER) AS position, "
    "unnest(string_split(job_skills, ',')) AS skill FROM job_skill_lists")
RAW_SKILL_VOCABULARY_SQL = (
    "SELECT skill, count(*) AS occurrences, count(DISTINCT rid) AS lists FROM ("
    "SELECT row_number() OVER () AS rid, job_skills FROM job_skill_lists) s, "
    "unnest(string_split(s.job_skills, ',')) AS t(skill) GROUP BY skill")
