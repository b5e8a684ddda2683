"""Incremental load of delivered archives, each exactly once.

Exports arrive as rows of ``(path, modification_time, length, content)`` --
the ``binaryFile`` layout -- in files landing under a source folder, and are
taken in modification-time order.  Each micro-batch unpacks only archives
that the ledger of loaded archive paths does not hold yet, joins the three
CSV files of each archive within that archive, and writes the resulting wide
rows to ``wide/batch=<id>``.  A replayed batch rewrites its own folder and
ledger entry, the stream checkpoint remembers which files were taken, and
the ledger stops an archive delivered again in a later file from loading
twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from hirescope.plans.wide import build_wide_table
from hirescope.schema import WIDE_SCHEMA, WIDE_COLUMNS
from hirescope.sources.archives import FOLDER_PREFIX, ingest_archives
from hirescope.sources.csvfiles import load_kind
from hirescope.streaming.jobs import _run, read_arrivals

EXPORT_SCHEMA = StructType([
    StructField("path", StringType()), StructField("modification_time", TimestampType()),
    StructField("length", LongType()), StructField("content", BinaryType()),
])
LEDGER_SCHEMA = StructType([StructField("path", StringType()), StructField("batch", LongType())])


def _archive_of_file() -> F.Column:
    return F.regexp_extract("_file", f"/{FOLDER_PREFIX}([0-9a-f]{{16}})/", 1)


def load_batch(spark: SparkSession, exports: DataFrame, work: str, batch_id: int) -> None:
    """Unpack and load one batch of new archives into ``wide/batch=<id>``."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{work}/loaded")
    done = ledger.where(F.col("batch") != batch_id).select("path")
    fresh = exports.join(done, "path", "left_anti")
    landing = f"{work}/landing/{uuid.uuid4().hex}"
    ingest_archives(spark, fresh, landing, f"{work}/_reports/batch={batch_id}")
    postings, skills, summaries = (
        load_kind(spark, landing, name, with_file=True).withColumn("_archive", _archive_of_file()).drop("_file")
        for name in ("job_postings.csv", "job_skills.csv", "job_summary.csv"))
    wide = build_wide_table(postings, skills, summaries, within=["_archive"])
    wide.write.mode("overwrite").parquet(f"{work}/wide/batch={batch_id}")
    fresh.select("path").write.mode("overwrite").parquet(f"{work}/loaded/batch={batch_id}")


def archive_ingest_stream(spark: SparkSession, source: str, work: str, checkpoint: str,
                          glob: str | None = None, available_now: bool = True):
    """Run the incremental load over export files landing under ``source``."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").partitionBy("batch").parquet(f"{work}/loaded")
    (spark.createDataFrame([], StructType(list(WIDE_SCHEMA.fields) + [StructField("batch", LongType())]))
     .write.mode("ignore").partitionBy("batch").parquet(f"{work}/wide"))
    stream = read_arrivals(spark, source, EXPORT_SCHEMA, glob=glob)
    return _run(stream, lambda batch, batch_id: load_batch(spark, batch, work, batch_id), checkpoint,
                available_now=available_now)


def read_loaded_wide(spark: SparkSession, work: str) -> DataFrame:
    """All wide rows appended so far."""
    schema = StructType(list(WIDE_SCHEMA.fields) + [StructField("batch", LongType())])
    return spark.read.schema(schema).parquet(f"{work}/wide").select(*WIDE_COLUMNS)
