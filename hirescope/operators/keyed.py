"""Tables with one current row per key, kept as plain Parquet folders, one for each batch.

A batch writes its rows to ``<table>/batch=<number>`` and touches no other folder, so a batch that runs again after a
stop replaces its own rows only.  Readers take all folders and let Spark pick each key's current row.  When a table
has grown many folders, an ordinary job (:func:`rewrite_keyed`) writes its current rows to a new table, on which
later batches go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _stored_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch", LongType())])


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty keyed table at ``path`` unless one is there."""
    spark.createDataFrame([], _stored_schema(schema)).write.mode("ignore").partitionBy("batch").parquet(path)


def read_keyed(spark: SparkSession, path: str, schema: StructType, key: list[str], order: Column | None = None) -> DataFrame:
    """The current row of every key: the greatest by ``order``, or else the one of the latest batch."""
    rows = spark.read.schema(_stored_schema(schema)).parquet(path)
    newest = rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in key]).agg(
        F.max_by(F.struct(*schema.fieldNames()), F.col("batch") if order is None else order).alias("_row"))
    return newest.select("_row.*")


def write_batch(path: str, batch_id: int, rows: DataFrame, schema: StructType) -> None:
    """Store ``rows``, at most one per key, as batch ``batch_id``.

    Without an order between rows, a later batch must have a larger number.
    """
    rows.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def rewrite_keyed(spark: SparkSession, path: str, new_path: str, schema: StructType, key: list[str], order: Column | None = None) -> None:
    """Write the current rows of the table at ``path`` as one batch of a new table, numbered as the latest one."""
    latest = spark.read.schema(_stored_schema(schema)).parquet(path).agg(F.max("batch")).first()[0]
    write_batch(new_path, latest or 0, read_keyed(spark, path, schema, key, order), schema)
