"""The wide table, kept complete while postings, skill lists and summaries arrive as three streams.

The streams are joined as they are: Spark keeps rows that may still find partners in the checkpoint's state store,
and the file sink lists each finished micro-batch once, so a stop at any point neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.plans.wide import build_wide_table
from hirescope.schema import POSTINGS_SCHEMA, SKILL_LISTS_SCHEMA, SUMMARIES_SCHEMA, WIDE_SCHEMA
from hirescope.streaming.jobs import read_arrivals

# Keeps waiting rows on the executors' disks with a copy in the checkpoint folder, instead of in their memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def wide_table_stream(spark: SparkSession, postings: str, skill_lists: str, summaries: str, table: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int | None = None):
    """Append each wide row to the Parquet table ``table`` once the last of its three parts has landed.

    Parts may arrive in any order and any time apart, so no row is ever given up and the state grows with the
    tables.  Rows without a ``job_link`` can have no partners and are not kept.  The session must name
    ``ROCKSDB`` as its state store (``spark.sql.streaming.stateStore.providerClass``) where that state exceeds memory.
    """
    parts = [read_arrivals(spark, source, schema, files_per_batch).where("job_link is not null") for source, schema in
             ((postings, POSTINGS_SCHEMA), (skill_lists, SKILL_LISTS_SCHEMA), (summaries, SUMMARIES_SCHEMA))]
    writer = build_wide_table(*parts).writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_wide_stream(spark: SparkSession, table: str) -> DataFrame:
    """All rows that finished micro-batches have added."""
    return spark.read.schema(WIDE_SCHEMA).parquet(table)
