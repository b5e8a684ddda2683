"""The load: delivered archives or extracted CSV files to a registered wide serving table.

Each run unpacks into a folder of its own, writes a complete new version of the serving files and only then moves
the table to it.  A load can therefore be stopped at any point and started again, or simply run twice, and ends
with the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hirescope.plans.wide import DEFAULT_OUTPUT_FILES, build_skewed_wide_table, write_wide_table
from hirescope.sources.archives import ingest_archives, unpack_folder
from hirescope.sources.catalog import register_wide_table
from hirescope.sources.csvfiles import KINDS, files_named, load_kind

SERVING_TABLE = "job_adverts_wide"


def load_raw_tables(spark: SparkSession, folder: str, names: dict[str, str] | None = None):
    """``(postings, skill_lists, summaries)`` read from the CSV files under ``folder``; ``names`` as below."""
    return tuple(load_kind(spark, folder, kind, name=(names or {}).get(kind)) for kind in KINDS)


def _publish(spark: SparkSession, raw, work: str, table: str, files: int) -> DataFrame:
    write_wide_table(build_skewed_wide_table(*raw), f"{work}/wide", files)
    return register_wide_table(spark, table, f"{work}/wide")


def csv_folder_to_serving_table(spark: SparkSession, folder: str, work: str, postings: str = "job_postings.csv",
                                skill_lists: str = "job_skills.csv", summaries: str = "job_summary.csv",
                                table: str = SERVING_TABLE, files: int = DEFAULT_OUTPUT_FILES) -> DataFrame:
    """Read the CSV files of the three given names at any depth under ``folder``, join, write and register.

    Files of other names are ignored.  A name without any file raises an error.  ``work`` gets ``wide/``, the
    serving files.  Returns the registered table.
    """
    names = dict(zip(KINDS, (postings, skill_lists, summaries)))
    missing = [name for name in names.values() if files_named(spark, folder, name).isEmpty()]
    if missing:
        raise FileNotFoundError(f"no file called {' or '.join(missing)} under {folder}")
    return _publish(spark, load_raw_tables(spark, folder, names), work, table, files)


def zip_folder_to_serving_table(spark: SparkSession, folder: str, work: str, table: str = SERVING_TABLE,
                                files: int = DEFAULT_OUTPUT_FILES) -> DataFrame:
    """Unpack every ``.zip`` file in ``folder``, read, join, write and register; returns the registered table.

    Archives and their members may be larger than memory.  ``work`` gets a ``landing-<id>/`` and a
    ``report-<id>/`` folder for each run, and ``wide/``, the serving files.
    """
    run = uuid.uuid4().hex
    landing = f"{work}/landing-{run}"
    unpack_folder(spark, folder, landing, f"{work}/report-{run}", [name for name, (_, multiline) in KINDS.items() if multiline])
    return _publish(spark, load_raw_tables(spark, landing), work, table, files)


def archive_to_serving_table(spark: SparkSession, exports: DataFrame, work: str,
                             table: str = SERVING_TABLE, files: int = DEFAULT_OUTPUT_FILES) -> DataFrame:
    """The same load for archives that come as rows (path, content)."""
    run = uuid.uuid4().hex
    landing = f"{work}/landing-{run}"
    ingest_archives(spark, exports, landing, f"{work}/report-{run}")
    return _publish(spark, load_raw_tables(spark, landing), work, table, files)
