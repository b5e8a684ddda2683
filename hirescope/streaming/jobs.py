"""Structured Streaming jobs over arriving job-advert data.

Sources are folders that receive new files (Parquet here; any file format
works).  Every job keeps its progress in a checkpoint folder and writes its
result with ``foreachBatch`` into a keyed table (see
:mod:`hirescope.operators.keyed`), each micro-batch into a folder of its own:
one replayed after a failure replaces its own rows.  Stopping a job and
starting it again with the same checkpoint therefore neither loses nor
double-counts rows.  ``available_now`` runs process what has arrived and
stop, which is how a scheduled incremental load uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from hirescope.functions import parse_instant
from hirescope.operators.keyed import ensure_table, read_keyed, write_batch
from hirescope.operators.search import match_with_index, title_index
from hirescope.operators.tokens import explode_skills
from hirescope.operators.versions import read_postings_table, upsert_postings
from hirescope.schema import POSTINGS_SCHEMA, SKILL_LISTS_SCHEMA

SKILL_COUNT_SCHEMA = StructType([StructField("skill", StringType()), StructField("skill_count", LongType())])
HOURLY_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
                            StructField("job_count", LongType())])
ANSWER_SCHEMA = StructType([StructField("search_id", LongType()), StructField("title_text", StringType()),
                            StructField("matching_postings", LongType()), StructField("top_skill", StringType())])
SEARCH_SCHEMA = StructType([StructField("search_id", LongType()), StructField("searched_at", TimestampType()),
                            StructField("title_text", StringType()), StructField("company_choice", StringType())])


def read_arrivals(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = 1,
                  glob: str | None = None) -> DataFrame:
    """Stream of rows from Parquet files landing under ``source``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append", available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(mode)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def postings_upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True, files_per_batch: int | None = 1):
    """Keep ``table`` holding the newest version of every posting seen so far.

    Each micro-batch is merged by ``job_link`` with the version order of
    :mod:`hirescope.operators.versions`, so a late row still replaces an
    older version however late it comes, and no streaming state is kept
    beyond the table itself.
    """
    ensure_table(spark, table, POSTINGS_SCHEMA)
    stream = read_arrivals(spark, source, POSTINGS_SCHEMA, files_per_batch)
    return _run(stream, lambda batch, batch_id: upsert_postings(table, batch, batch_id), checkpoint,
                available_now=available_now)


def skill_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = 1):
    """Running occurrence count of every raw skill token in arriving skill lists.

    The counts live in the streaming state store (one row per distinct
    token); each micro-batch's changed totals replace their rows in ``table``.
    """
    ensure_table(spark, table, SKILL_COUNT_SCHEMA)
    stream = read_arrivals(spark, source, SKILL_LISTS_SCHEMA, files_per_batch)
    counts = explode_skills(stream).groupBy("skill").agg(F.count("*").alias("skill_count"))
    return _run(counts, lambda batch, batch_id: write_batch(table, batch_id, batch, SKILL_COUNT_SCHEMA),
                checkpoint, mode="update", available_now=available_now)


def hourly_postings_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True, files_per_batch: int | None = 1):
    """Postings per UTC hour of processing time, late rows included.

    No watermark is set because rows may arrive arbitrarily late; the state
    holds one row per hour that has postings, which stays small.
    """
    ensure_table(spark, table, HOURLY_SCHEMA)
    stream = read_arrivals(spark, source, POSTINGS_SCHEMA, files_per_batch)
    instant = parse_instant("last_processed_time")
    hours = (stream.select(instant.alias("t")).where(F.col("t").isNotNull())
             .groupBy(F.window("t", "1 hour")).agg(F.count("*").alias("job_count"))
             .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     "job_count"))
    return _run(hours, lambda batch, batch_id: write_batch(table, batch_id, batch, HOURLY_SCHEMA),
                checkpoint, mode="update", available_now=available_now)


def answer_searches(searches: DataFrame, title_rows: DataFrame, title_skills: DataFrame,
                    index: DataFrame | None = None, frequency: DataFrame | None = None) -> DataFrame:
    """``(search_id, title_text, matching_postings, top_skill)`` for a set of searches.

    ``title_rows`` is ``(job_title, rows)`` and ``title_skills`` is
    ``(job_title, skill, skill_count)`` of the wide table; a search sums them
    over the titles it matches.  ``index`` and ``frequency`` are a prebuilt
    title gram index (built from ``title_rows`` when not given).
    """
    one = searches.dropDuplicates(["search_id"])
    if index is None or frequency is None:
        index, frequency = title_index(title_rows.select("job_title"))
    matched = match_with_index(one.select("title_text"), index, frequency)
    postings = (matched.join(title_rows, "job_title").groupBy("title_text")
                .agg(F.sum("rows").alias("matching_postings")))
    skills = (matched.join(title_skills, "job_title").groupBy("title_text", "skill")
              .agg(F.sum("skill_count").alias("n"))
              .groupBy("title_text")
              .agg(F.min_by("skill", F.struct(-F.col("n"), F.col("skill"))).alias("top_skill")))
    return (one.join(postings, "title_text", "left").join(skills, "title_text", "left")
            .select("search_id", "title_text",
                    F.coalesce("matching_postings", F.lit(0)).cast("long").alias("matching_postings"),
                    "top_skill"))


def search_answers_stream(spark: SparkSession, source: str, wide: DataFrame | None, table: str, checkpoint: str,
                          work: str, available_now: bool = True, title_rows: DataFrame | None = None,
                          title_skills: DataFrame | None = None):
    """Answer arriving dashboard searches against a fixed wide table.

    The per-title aggregates of the wide table -- ``title_rows(job_title,
    rows)`` and ``title_skills(job_title, skill, skill_count)``, taken from
    ``wide`` unless given -- and its title gram index are computed once and
    stored under ``work``; each micro-batch only looks up its own texts.
    Answers are keyed by ``search_id``, so a search logged twice, in the same
    or a later batch, keeps one answer.
    """
    if title_rows is None:
        title_rows = wide.groupBy("job_title").agg(F.count("*").alias("rows"))
    if title_skills is None:
        title_skills = (explode_skills(wide.select("job_title", "job_skills"), keep=["job_title"])
                        .groupBy("job_title", "skill").agg(F.count("*").alias("skill_count")))
    title_rows.where(F.col("job_title").isNotNull()).write.mode("overwrite").parquet(f"{work}/title_rows")
    title_skills.where(F.col("job_title").isNotNull()).write.mode("overwrite").parquet(f"{work}/title_skills")
    title_rows = spark.read.parquet(f"{work}/title_rows")
    title_skills = spark.read.parquet(f"{work}/title_skills")
    index, frequency = title_index(title_rows.select("job_title"))
    index.write.mode("overwrite").parquet(f"{work}/title_index")
    frequency.write.mode("overwrite").parquet(f"{work}/gram_frequency")
    index = spark.read.parquet(f"{work}/title_index")
    frequency = spark.read.parquet(f"{work}/gram_frequency")
    ensure_table(spark, table, ANSWER_SCHEMA)
    stream = read_arrivals(spark, source, SEARCH_SCHEMA)

    def handle(batch, batch_id):
        write_batch(table, batch_id, answer_searches(batch, title_rows, title_skills, index, frequency), ANSWER_SCHEMA)
    return _run(stream, handle, checkpoint, available_now=available_now)


def read_skill_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, SKILL_COUNT_SCHEMA, ["skill"])


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, HOURLY_SCHEMA, ["window_start"])


def read_answers(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, ANSWER_SCHEMA, ["search_id"])


def read_current_postings(spark: SparkSession, table: str) -> DataFrame:
    return read_postings_table(spark, table)
