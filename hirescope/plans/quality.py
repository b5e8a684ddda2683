"""Checks of the raw job tables before and around the three-way join.

The join silently drops postings without a skill list or summary, drops
lists and summaries of unknown links, and multiplies rows of links that are
repeated.  These jobs make each of those effects visible.  All of them are
aggregates over link counts, so no job materialises the wide table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import processing_day
from hirescope.plans.sql import DAY_OF_TIME_SQL, with_wide
from hirescope.schema import POSTING_COLUMNS, WIDE_COLUMNS

TABLE_NAMES = ["job_postings", "job_skill_lists", "job_summaries"]


def link_counts(df: DataFrame) -> DataFrame:
    """``(job_link, rows)`` for the non-NULL links of a table."""
    return df.where(F.col("job_link").isNotNull()).groupBy("job_link").agg(F.count("*").alias("rows"))


def join_coverage_report(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per input table: rows, NULL links, distinct and repeated links, and the
    links and wide rows that survive the join (the same in every row)."""
    tables = dict(zip(TABLE_NAMES, [postings, skill_lists, summaries]))
    counts = {name: link_counts(df) for name, df in tables.items()}
    joined = (counts["job_postings"].withColumnRenamed("rows", "p")
              .join(counts["job_skill_lists"].withColumnRenamed("rows", "s"), "job_link")
              .join(counts["job_summaries"].withColumnRenamed("rows", "m"), "job_link")
              .agg(F.count("*").alias("joined_links"),
                   F.coalesce(F.sum(F.col("p") * F.col("s") * F.col("m")), F.lit(0)).cast("long").alias("wide_rows")))
    per_table = []
    for name, df in tables.items():
        rows = df.agg(F.count("*").alias("row_count"),
                      F.count(F.when(F.col("job_link").isNull(), 1)).alias("null_link_rows"))
        links = counts[name].agg(F.count("*").alias("distinct_links"),
                                 F.count(F.when(F.col("rows") > 1, 1)).alias("repeated_links"))
        per_table.append(rows.crossJoin(links).select(F.lit(name).alias("table_name"), "*"))
    # Every side of these cross joins is a single aggregate row.
    return reduce(DataFrame.unionByName, per_table).crossJoin(F.broadcast(joined))


def duplicate_link_report(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(table_name, job_link, row_count, distinct_rows)`` for repeated links.

    Rows are told apart by a digest, so advert texts are not shuffled.
    """
    out = []
    for name, df in zip(TABLE_NAMES, [postings, skill_lists, summaries]):
        whole = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)
        out.append(df.where(F.col("job_link").isNotNull()).groupBy("job_link")
                   .agg(F.count("*").alias("row_count"), F.count_distinct(whole).alias("distinct_rows"))
                   .where(F.col("row_count") >= 2)
                   .select(F.lit(name).alias("table_name"), "job_link", "row_count", "distinct_rows"))
    return reduce(DataFrame.unionByName, out)


def orphan_links(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(table_name, job_link, rows)``: list and summary rows of unknown links.

    NULL links never join, so they are orphans too (one group per table).
    """
    known = postings.select("job_link").where(F.col("job_link").isNotNull()).distinct()
    out = []
    for name, df in [("job_skill_lists", skill_lists), ("job_summaries", summaries)]:
        counts = df.groupBy("job_link").agg(F.count("*").alias("rows"))
        out.append(counts.join(known, "job_link", "left_anti")
                   .select(F.lit(name).alias("table_name"), "job_link", "rows"))
    return reduce(DataFrame.unionByName, out)


def quarantine_reason() -> F.Column:
    return (F.when(F.col("job_link").isNull(), F.lit("null_link"))
            .when(processing_day("last_processed_time").isNull(), F.lit("bad_time"))
            .when(F.col("job_title").isNull(), F.lit("null_title")))


def split_postings(postings: DataFrame):
    """``(clean, quarantined)``: postings that can be joined, and the rest with a reason.

    The first failing check names the reason: NULL link, no processing day,
    NULL title.  Every input row lands in exactly one of the two.
    """
    tagged = postings.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).select(*POSTING_COLUMNS)
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*POSTING_COLUMNS, "reason")
    return clean, quarantined


def write_quarantine(postings: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean postings table and the quarantine table (both replaced)."""
    clean, quarantined = split_postings(postings)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)


def wide_table_profile(wide: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """``(column_name, null_count, empty_count, distinct_count)`` per wide column.

    The table is unpivoted to ``(column_name, value)`` and counted per value
    first, so each column's distinct values are found by a partial aggregate.
    Values of 64 or more characters are counted by their digest, which has 64.
    ``cells`` may supply weighted ``(column_name, value, w)`` cells directly
    (see :func:`hirescope.plans.weighted.wide_column_values`).
    """
    if cells is None:
        cells = (wide.select(*[F.col(c).cast("string") for c in WIDE_COLUMNS])
                 .unpivot([], WIDE_COLUMNS, "column_name", "value").withColumn("w", F.lit(1)))
    value = F.when(F.char_length("value") < 64, F.col("value")).otherwise(F.sha2("value", 256))
    per_value = cells.groupBy("column_name", value.alias("value")).agg(F.sum("w").alias("n"))
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).cast("long").alias("empty_count"),
        F.count("value").alias("distinct_count"))


def unparseable_times(postings: DataFrame) -> DataFrame:
    """``(last_processed_time, rows)``: non-NULL time texts that give no day."""
    bad = postings.where(F.col("last_processed_time").isNotNull()
                         & processing_day("last_processed_time").isNull())
    return bad.groupBy("last_processed_time").agg(F.count("*").alias("rows"))


def summary_exact_duplicates(summaries: DataFrame) -> DataFrame:
    """``(job_link, job_summary, canonical_link, copies)`` for byte-identical texts.

    Texts are grouped by their SHA-256 digest, so the shuffle that finds the
    least link and the number of links per text carries 32 bytes per row
    instead of the advert text.
    """
    rows = summaries.where(F.col("job_link").isNotNull() & F.col("job_summary").isNotNull()
                           & (F.col("job_summary") != ""))
    pairs = (rows.withColumn("_h", F.sha2("job_summary", 256))
             .groupBy("job_link", "_h").agg(F.first("job_summary").alias("job_summary")))
    stats = pairs.groupBy("_h").agg(F.min("job_link").alias("canonical_link"), F.count("*").alias("copies"))
    return pairs.join(stats, "_h").select("job_link", "job_summary", "canonical_link", "copies")


def summary_flag_mismatch(postings: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(job_link, flags, has_summary)`` where ``got_summary`` disagrees with the data."""
    flags = (postings.where(F.col("job_link").isNotNull()).groupBy("job_link")
             .agg(F.array_sort(F.collect_set("got_summary")).alias("flags")))
    has = (summaries.where(F.col("job_link").isNotNull() & F.col("job_summary").isNotNull())
           .select("job_link").distinct().withColumn("has_summary", F.lit(True)))
    joined = flags.join(has, "job_link", "left").fillna(False, ["has_summary"])
    disagree = ((F.array_contains("flags", "t") & ~F.col("has_summary"))
                | (F.array_contains("flags", "f") & F.col("has_summary")))
    return joined.where(disagree).select("job_link", "flags", "has_summary")


# Expected results.
_LINKS = "SELECT job_link, count(*) AS n FROM {t} WHERE job_link IS NOT NULL GROUP BY 1"
JOIN_COVERAGE_REPORT_SQL = (
    "WITH j AS (SELECT count(*) AS joined_links, CAST(coalesce(sum(p.n * s.n * m.n), 0) AS BIGINT) AS wide_rows "
    f"FROM ({_LINKS.format(t='job_postings')}) p JOIN ({_LINKS.format(t='job_skill_lists')}) s USING (job_link) "
    f"JOIN ({_LINKS.format(t='job_summaries')}) m USING (job_link)) "
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
        f"(SELECT count(*) FROM {t} WHERE job_link IS NULL) AS null_link_rows, "
        f"(SELECT count(DISTINCT job_link) FROM {t}) AS distinct_links, "
        f"(SELECT count(*) FROM ({_LINKS.format(t=t)}) WHERE n > 1) AS repeated_links, "
        "(SELECT joined_links FROM j) AS joined_links, (SELECT wide_rows FROM j) AS wide_rows"
        for t in TABLE_NAMES))
DUPLICATE_LINK_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, job_link, count(*) AS row_count, count(DISTINCT {t}) AS distinct_rows "
    f"FROM {t} WHERE job_link IS NOT NULL GROUP BY job_link HAVING count(*) >= 2" for t in TABLE_NAMES)
ORPHAN_LINKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, job_link, count(*) AS rows FROM {t} x WHERE NOT EXISTS "
    f"(SELECT 1 FROM job_postings p WHERE p.job_link = x.job_link) GROUP BY job_link"
    for t in ["job_skill_lists", "job_summaries"])
_DAY = DAY_OF_TIME_SQL.format(c="last_processed_time")
QUARANTINE_BAD_POSTINGS_SQL = (
    "SELECT * FROM (SELECT *, CASE WHEN job_link IS NULL THEN 'null_link' WHEN " + _DAY + " IS NULL THEN 'bad_time' "
    "WHEN job_title IS NULL THEN 'null_title' END AS reason FROM job_postings) WHERE reason IS NOT NULL")
WIDE_TABLE_PROFILE_SQL = with_wide(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} = '') AS empty_count, count(DISTINCT {c}) AS distinct_count FROM W"
    for c in WIDE_COLUMNS))
UNPARSEABLE_TIMES_SQL = (
    "SELECT last_processed_time, count(*) AS rows FROM job_postings WHERE last_processed_time IS NOT NULL "
    "AND " + _DAY + " IS NULL GROUP BY 1")
SUMMARY_EXACT_DUPLICATES_SQL = (
    "WITH p AS (SELECT DISTINCT job_link, job_summary FROM job_summaries WHERE job_link IS NOT NULL "
    "AND job_summary IS NOT NULL AND job_summary <> '') SELECT job_link, job_summary, "
    "min(job_link) OVER (PARTITION BY job_summary) AS canonical_link, "
    "count(*) OVER (PARTITION BY job_summary) AS copies FROM p")
SUMMARY_FLAG_MISMATCH_SQL = (
    "WITH f AS (SELECT job_link, list_sort(list_distinct(list(got_summary))) AS flags FROM job_postings "
    "WHERE job_link IS NOT NULL GROUP BY 1), h AS (SELECT DISTINCT job_link FROM job_summaries "
    "WHERE job_summary IS NOT NULL) SELECT f.job_link, f.flags, h.job_link IS NOT NULL AS has_summary "
    "FROM f LEFT JOIN h USING (job_link) WHERE (list_contains(f.flags, 't') AND h.job_link IS NULL) "
    "OR (list_contains(f.flags, 'f') AND h.job_link IS NOT NULL)")
