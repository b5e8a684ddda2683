"""The serving table: a catalog name over the current version of the wide table's Parquet files.

A published folder holds one sub-folder for each version and two kinds of notes: ``_current`` names the newest
complete version, and ``_tables/`` has one note for each table registered over the folder.  A new version is
written beside the others; then the tables move to it.  A reader by name therefore finds the old or the new rows
at any moment.  Older versions stay, as queries may still read them; remove them once none does.
"""

from __future__ import annotations

import time
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hirescope.schema import WIDE_COLUMNS, WIDE_SCHEMA
from hirescope.sources.files import locate, read_note, write_note


def current_version(path: str) -> str:
    """The folder of the newest complete version below ``path``, or ``path`` itself if it holds plain files."""
    version = read_note(f"{path}/_current")
    return f"{path}/{version}" if version else path


def _registered_tables(path: str) -> list[str]:
    filesystem, local = locate(path)
    notes = filesystem.get_file_info(fs.FileSelector(f"{local}/_tables", allow_not_found=True))
    return [note.base_name for note in notes if not note.base_name.startswith("_")]


def _point_to(spark: SparkSession, name: str, folder: str) -> None:
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def _location(spark: SparkSession, name: str) -> str:
    return next((r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "Location"), "")


def publish_version(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as a new version below ``path`` and move the tables registered over ``path`` to it."""
    spark = rows.sparkSession
    version = f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{path}/{version}")
    write_note(f"{path}/_current", version)
    for name in _registered_tables(path):
        # A table of that name may be gone by now, or have moved to another folder.
        if spark.catalog.tableExists(name) and locate(_location(spark, name))[1].startswith(locate(path)[1]):
            _point_to(spark, name, f"{path}/{version}")
    return f"{path}/{version}"


def register_wide_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name the ``*.parquet`` files of the current version under ``path`` as table ``name``; copy nothing.

    The schema is declared (16 nullable strings), not inferred.  Registration
    checks the files' own columns first and fails when a declared column is
    missing, since Parquet would otherwise read it as NULL.  Registering again
    points the table to ``path`` without dropping it, so it can be read at any
    time, and refreshes its cached file listing.  Files are never touched.
    """
    folder = current_version(path)
    found = set(spark.read.option("pathGlobFilter", "*.parquet").parquet(folder).columns)
    missing = [c for c in WIDE_COLUMNS if c not in found]
    if missing:
        raise ValueError(f"wide-table files at {path} lack columns: {', '.join(missing)}")
    known = [c.name for c in spark.catalog.listColumns(name)] if spark.catalog.tableExists(name) else []
    if known == WIDE_COLUMNS:
        _point_to(spark, name, folder)
    else:
        if known:
            spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": name})
        spark.catalog.createTable(name, path=folder, source="parquet", schema=WIDE_SCHEMA, pathGlobFilter="*.parquet")
        spark.catalog.refreshTable(name)
    write_note(f"{path}/_tables/{name}", "")
    return spark.table(name)
