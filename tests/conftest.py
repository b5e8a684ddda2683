"""Shared fixtures: one local Spark session and DuckDB expected results."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from hirescope.session import get_session

TABLES = ["job_postings", "job_skill_lists", "job_summaries", "raw_exports", "title_searches", "weekly_adverts", "advert_sightings"]


def data_dir(name: str) -> str:
    """A folder of test tables: sf0.001, sf0.01, sf0.1 or odd."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = get_session("hirescope-tests", master="local[*]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirescope-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str):
    return [tuple(r) for r in duck(folder).execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = norm_rows(actual), norm_rows(expected)
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)
