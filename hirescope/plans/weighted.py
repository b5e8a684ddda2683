"""Dashboard counts straight from the raw tables, without multiplying rows.

A wide-table row is one combination of a posting row, a skill-list row and a
summary row of the same link, so a link repeated in all three tables yields
``postings x lists x summaries`` wide rows.  Counting over those rows equals
counting each posting (or skill-list) row once with a weight: the number of
rows the *other* tables hold for its link.  Link counts are aggregated first
(one row per link), so every join below has one row per link on one side
and a heavily repeated link never expands; the results equal the same
queries over the wide table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import processing_day, skill_tokens, title_matches
from hirescope.operators.ranking import rank_small, top_k, top_k_per_group, with_position
from hirescope.operators.tokens import explode_skills
from hirescope.plans.dashboard import DEFAULT_TITLE, TOP_COMPANIES_N, TOP_SKILLS_K, company_order, skill_order
from hirescope.schema import WIDE_COLUMNS


def link_rows(df: DataFrame, alias: str) -> DataFrame:
    """``(job_link, alias)``: rows per non-NULL link."""
    return df.where(F.col("job_link").isNotNull()).groupBy("job_link").agg(F.count("*").alias(alias))


def weighted_company_counts(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame,
                            title: str | None = DEFAULT_TITLE) -> DataFrame:
    """``(company, job_count)`` as over the wide table, unordered."""
    weights = link_rows(skill_lists, "lists").join(link_rows(summaries, "texts"), "job_link")
    rows = postings.where(title_matches("job_title", title)).select("job_link", "company")
    return (rows.join(weights, "job_link").groupBy("company")
            .agg(F.sum(F.col("lists") * F.col("texts")).alias("job_count")))


def weighted_skill_counts(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame,
                          title: str | None = DEFAULT_TITLE) -> DataFrame:
    """``(skill, skill_count)`` as over the wide table, unordered."""
    matching = link_rows(postings.where(title_matches("job_title", title)), "posts")
    weights = matching.join(link_rows(summaries, "texts"), "job_link").select(
        "job_link", (F.col("posts") * F.col("texts")).alias("w"))
    lists = skill_lists.where(F.col("job_link").isNotNull()).select("job_link", "job_skills")
    tokens = explode_skills(lists.join(weights, "job_link"), keep=["w"])
    return tokens.groupBy("skill").agg(F.sum("w").alias("skill_count"))


def top_skills(postings, skill_lists, summaries, title=DEFAULT_TITLE, k: int = TOP_SKILLS_K) -> DataFrame:
    return top_k(weighted_skill_counts(postings, skill_lists, summaries, title), k, skill_order())


def skill_weights(postings, skill_lists, summaries, title=DEFAULT_TITLE, k: int = TOP_SKILLS_K) -> DataFrame:
    top = top_skills(postings, skill_lists, summaries, title, k)
    largest = F.max("skill_count").over(Window.partitionBy(F.lit(0)))
    return top.withColumn("weight", F.col("skill_count").cast("double") / largest).orderBy(*skill_order())


def company_counts(postings, skill_lists, summaries, title=DEFAULT_TITLE) -> DataFrame:
    return weighted_company_counts(postings, skill_lists, summaries, title).orderBy(*company_order())


def top_companies(postings, skill_lists, summaries, title=DEFAULT_TITLE, n: int = TOP_COMPANIES_N) -> DataFrame:
    first = top_k(weighted_company_counts(postings, skill_lists, summaries, title), n, company_order())
    return rank_small(first, company_order()).select("rank", "company", "job_count").orderBy("rank")


def company_choices(postings, skill_lists, summaries, title=DEFAULT_TITLE) -> DataFrame:
    counts = weighted_company_counts(postings, skill_lists, summaries, title)
    return with_position(counts, company_order()).select("position", "company").orderBy("position")


def company_total(postings, skill_lists, summaries, title=DEFAULT_TITLE, company: str | None = None) -> DataFrame:
    counts = weighted_company_counts(postings.where(F.col("company") == F.lit(company)), skill_lists, summaries, title)
    return counts.agg(F.coalesce(F.sum("job_count"), F.lit(0)).cast("long").alias("total_postings")).select(
        F.lit(company).cast("string").alias("company"), "total_postings")


def leading_company(postings, skill_lists, summaries, title=DEFAULT_TITLE) -> str | None:
    counts = weighted_company_counts(postings.where(F.col("company").isNotNull()), skill_lists, summaries, title)
    row = top_k(counts, 1, company_order()).first()
    return row["company"] if row else None


def wide_row_weights(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(job_link, posts, texts)`` for links present in all three tables."""
    return link_rows(postings, "posts").join(link_rows(summaries, "texts"), "job_link").join(
        link_rows(skill_lists, "lists").select("job_link"), "job_link")


def skill_sets(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(job_skills, rows)``: wide rows per non-NULL skill list, counted by weight."""
    weights = link_rows(postings, "posts").join(link_rows(summaries, "texts"), "job_link")
    lists = skill_lists.where(F.col("job_link").isNotNull() & F.col("job_skills").isNotNull())
    return (lists.select("job_link", "job_skills").join(weights, "job_link")
            .groupBy("job_skills").agg(F.sum(F.col("posts") * F.col("texts")).alias("rows")))


def skill_counts_by_title(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(job_title, skill, skill_count)`` as over the wide table."""
    titled = (postings.where(F.col("job_link").isNotNull()).groupBy("job_link", "job_title")
              .agg(F.count("*").alias("posts")))
    weights = titled.join(link_rows(summaries, "texts"), "job_link").select(
        "job_link", "job_title", (F.col("posts") * F.col("texts")).alias("w"))
    lists = skill_lists.where(F.col("job_link").isNotNull()).select("job_link", "job_skills")
    tokens = explode_skills(lists.join(weights, "job_link"), keep=["job_title", "w"])
    return tokens.groupBy("job_title", "skill").agg(F.sum("w").alias("skill_count"))


def company_title_counts(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(company, job_title, job_count)`` as over the wide table."""
    grouped = (postings.where(F.col("job_link").isNotNull()).groupBy("job_link", "company", "job_title")
               .agg(F.count("*").alias("posts")))
    weights = link_rows(skill_lists, "lists").join(link_rows(summaries, "texts"), "job_link")
    return (grouped.join(weights, "job_link").groupBy("company", "job_title")
            .agg(F.sum(F.col("posts") * F.col("lists") * F.col("texts")).alias("job_count")))


def posting_rows(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """Posting columns, ``last_processed_day`` and ``w``: each posting row of a
    joined link, weighted by the wide rows it stands for (lists x summaries)."""
    weights = link_rows(skill_lists, "lists").join(link_rows(summaries, "texts"), "job_link").select(
        "job_link", (F.col("lists") * F.col("texts")).alias("w"))
    rows = postings.where(F.col("job_link").isNotNull()).withColumn(
        "last_processed_day", processing_day("last_processed_time"))
    return rows.join(weights, "job_link")


def skill_rows(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame, by=()) -> DataFrame:
    """``(*by, job_link, job_skills, w)``: skill-list rows weighted by wide rows.

    Postings are grouped per link and ``by`` values (posting columns or
    ``last_processed_day``), and each list row of the link is weighted by the
    link's postings with those values x its summaries.  Keep ``job_title``
    in ``by`` when the rows will be filtered by a title search.

    The joins name their method: a table of links looks small by the size of its compressed file, and sending it to
    every task would first gather all links on the driver.
    """
    rows = postings.where(F.col("job_link").isNotNull())
    if "last_processed_day" in by:
        rows = rows.withColumn("last_processed_day", processing_day("last_processed_time"))
    grouped = rows.groupBy("job_link", *by).agg(F.count("*").alias("posts"))
    weights = grouped.join(link_rows(summaries, "texts").hint("merge"), "job_link").select(
        "job_link", *by, (F.col("posts") * F.col("texts")).alias("w"))
    lists = skill_lists.where(F.col("job_link").isNotNull()).select("job_link", "job_skills")
    return lists.join(weights.hint("merge"), "job_link").select(*by, "job_link", "job_skills", "w")


def wide_column_values(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(column_name, value, w)``: every wide-table cell, counted by weight.

    Posting columns (and the derived day) come from posting rows weighted by
    lists x summaries of their link, ``job_skills`` from list rows weighted by
    postings x summaries, ``job_summary`` from summary rows weighted by
    postings x lists.  Summing ``w`` per value gives the cell counts of the
    wide table without building it.
    """
    posts, lists, texts = (link_rows(postings, "posts"), link_rows(skill_lists, "lists"),
                           link_rows(summaries, "texts"))
    posting_cols = [c for c in WIDE_COLUMNS if c not in ("job_skills", "job_summary")]
    p = (posting_rows(postings, skill_lists, summaries).select(*posting_cols, "w")
         .unpivot(["w"], posting_cols, "column_name", "value"))
    s = (skill_lists.where(F.col("job_link").isNotNull()).join(posts.join(texts, "job_link"), "job_link")
         .select(F.lit("job_skills").alias("column_name"), F.col("job_skills").alias("value"),
                 (F.col("posts") * F.col("texts")).alias("w")))
    m = (summaries.where(F.col("job_link").isNotNull()).join(posts.join(lists, "job_link"), "job_link")
         .select(F.lit("job_summary").alias("column_name"), F.col("job_summary").alias("value"),
                 (F.col("posts") * F.col("lists")).alias("w")))
    return p.select("column_name", "value", "w").unionByName(s).unionByName(m)


def skills_per_row_quantiles(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame,
                             quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """``(quantile, tokens_at)``: tokens per wide row (0 for a NULL list), exact.

    List rows are weighted by the wide rows they stand for and summed per
    token count; the quantile is the least count whose cumulative weight
    reaches ``quantile`` x total.  After the aggregate there is one row per
    distinct list length, so the final ordering is small.
    """
    weights = link_rows(postings, "posts").join(link_rows(summaries, "texts"), "job_link")
    rows = skill_lists.where(F.col("job_link").isNotNull()).join(weights, "job_link")
    tokens = F.when(F.col("job_skills").isNull(), F.lit(0)).otherwise(F.size(skill_tokens("job_skills")))
    per_count = rows.groupBy(tokens.alias("tokens")).agg(F.sum(F.col("posts") * F.col("texts")).alias("n"))
    ordered = Window.orderBy("tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = per_count.select("tokens", F.sum("n").over(ordered).alias("upto"),
                                  F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"))
    return quantiles_from_cumulative(cumulative, quantiles)


def quantiles_from_cumulative(cumulative: DataFrame, quantiles) -> DataFrame:
    """Least ``tokens`` whose cumulative weight ``upto`` reaches each quantile of ``total``."""
    marks = cumulative.sparkSession.createDataFrame([(float(q),) for q in quantiles], "quantile double")
    # ``marks`` holds one row per requested quantile.
    hits = (F.broadcast(marks).crossJoin(cumulative)
            .where(F.col("upto") >= F.col("quantile") * F.col("total")))
    return (hits.groupBy("quantile").agg(F.min("tokens").cast("long").alias("tokens_at"))
            .orderBy("quantile"))


def company_postings(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame,
                     title: str | None = DEFAULT_TITLE, company: str | None = None, n: int = 100,
                     salts: int = 64) -> DataFrame:
    """The first ``n`` detail rows of a company's matching wide rows, bounded work.

    Wide rows are ordered by link, the posting's detail columns, then the
    skill list; a link's summaries only repeat rows.  So the first ``n``
    rows use only the first ``n`` matching postings (among links present in
    all three tables), at most ``n`` links, and each link's first ``n`` skill
    lists, each repeated at most ``n`` times.  Skill lists are cut per link
    in two steps (per salted slice, then per link), so a link with very many
    lists is never sorted by one task.  Nothing here grows with the tables.
    """
    posting_cols = ["job_title", "job_location", "job_level", "job_type", "last_processed_day"]
    texts = link_rows(summaries, "texts")
    listed = link_rows(skill_lists, "lists").select("job_link")
    rows = (postings.where(title_matches("job_title", title) & (F.col("company") == F.lit(company)))
            .withColumn("last_processed_day", processing_day("last_processed_time"))
            .join(listed, "job_link").join(texts, "job_link"))
    order = [F.col(c).asc_nulls_last() for c in ["job_link"] + posting_cols]
    first_posts = top_k(rows.select("job_link", *posting_cols, "texts"), n, order)
    links = first_posts.select("job_link").distinct()
    lists = (skill_lists.where(F.col("job_link").isNotNull()).select("job_link", "job_skills")
             .join(F.broadcast(links), "job_link")  # at most ``n`` links
             .withColumn("_salt", F.pmod(F.xxhash64("job_skills"), F.lit(salts))))
    skill_order_ = [F.col("job_skills").asc_nulls_last()]
    per_slice = top_k_per_group(lists, ["job_link", "_salt"], skill_order_, n, "_r1")
    per_link = top_k_per_group(per_slice.drop("_r1"), ["job_link"], skill_order_, n, "_r2")
    combos = first_posts.join(per_link.select("job_link", "job_skills"), "job_link")
    repeated = combos.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least("texts", F.lit(n)))))
    detail = ["job_title", "job_location", "job_level", "job_type", "last_processed_day", "job_skills"]
    full_order = [F.col(c).asc_nulls_last() for c in ["job_link"] + detail]
    return top_k(repeated, n, full_order).select(*detail)
