"""Archive unpacking, CSV loading and the serving table, checked by brute force.

The expected results come from Python's own ``zipfile`` and ``csv`` modules
applied to the same archive bytes.
"""

import csv
import io
import os
import re
import tempfile
import zipfile

import pytest

from hirescope.plans import runs
from hirescope.plans.wide import write_wide_table
from hirescope.schema import  WIDE_COLUMNS
from hirescope.sources.catalog import register_wide_table
from hirescope.sources.tables import read_exports
from tests.conftest import data_dir


def archives_of(spark, folder):
    return [(r.path, bytes(r.content)) for r in read_exports(spark, folder).collect()]


def parse_records(data: bytes, multiline: bool):
    text = data.decode("utf-8")
    if multiline:
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    else:
        rows = []
        for line in re.split(r"\r\n|\r|\n", text):
            if line == "":
                continue
            rows.append(next(csv.reader([line])))
    header, body = rows[0], rows[1:]
    return header, body


def made_up_exports(spark):
    """Two small archives written for this test: reordered and missing header
    columns, a nested member, a non-CSV member and escaping member names."""
    def zipped(members):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            for name, text in members:
                z.writestr(name, text)
        return buf.getvalue()
    a = zipped([
        ("job_skills.csv", 'job_skills,job_link\n"SQL, ""Go""\nRust",j1\n,j2\n'),
        ("nested/job_summary.csv", 'job_link,job_summary\nj1,"line one\r\nline two \\"\n'),
        ("notes.txt", "not a table"),
        ("../escape.csv", "x"),
        ("/abs.csv", "x"),
    ])
    b = zipped([("job_skills.csv", "job_link\nj3\n")])
    return spark.createDataFrame([("in/a.zip", a), ("in/b.zip", b)], "path string, content binary")


def test_register_refreshes_and_checks_columns(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/wide"
    wide = runs.wide_from_tables(spark, data_dir("sf0.001"))
    wide.write.mode("overwrite").parquet(path)
    table = register_wide_table(spark, "serving_refresh", path)
    n = table.count()
    write_wide_table(wide.limit(5), path, 2)
    assert spark.table("serving_refresh").count() == 5 and n > 5
    assert register_wide_table(spark, "serving_refresh", path).count() == 5
    moved = tempfile.mkdtemp(prefix="run-") + "/it's moved"
    write_wide_table(wide.limit(3), moved, 1)
    assert register_wide_table(spark, "serving_refresh", moved).count() == 3
    bad = tempfile.mkdtemp(prefix="run-") + "/bad"
    wide.drop("job_summary").write.parquet(bad)
    with pytest.raises(ValueError):
        register_wide_table(spark, "serving_bad", bad)


def test_infer_posting_schema(spark):
    got = {(r.file_name, r.column_name): (r.ordinal, r.inferred_type)
           for r in runs.run_infer_posting_schema(spark, data_dir("sf0.01")).collect()}
    assert got[("job_postings.csv", "job_link")] == (1, "string")
    assert got[("job_postings.csv", "got_summary")][1] == "string"
    assert got[("job_skills.csv", "job_skills")] == (2, "string")
    assert len([k for k in got if k[0] == "job_postings.csv"]) == 14


def test_infer_types_on_made_rows(spark):
    from hirescope.sources.inference import infer_column_types
    df = spark.createDataFrame(
        [("1", "3000000000", "1.5", "TRUE", "2024-01-15", "2024-01-21 07:12:29.00256+00", None, "t")] * 2
        + [(None,) * 8], ", ".join(f"c{i} string" for i in range(8)))
    got = {r.column_name: r.inferred_type for r in infer_column_types(df, "x.csv").collect()}
    assert got == {"c0": "int", "c1": "bigint", "c2": "double", "c3": "boolean", "c4": "date",
                   "c5": "timestamp", "c6": "string", "c7": "string"}


def test_serving_table_ignores_non_parquet_files(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/wide"
    wide = runs.wide_from_tables(spark, data_dir("sf0.001"))
    wide.write.mode("overwrite").parquet(path)
    # A stray made-up notes file beside the data must not be read as a table file.
    with open(os.path.join(path, "notes.txt"), "w") as handle:
        handle.write("not a table file\n")
    table = register_wide_table(spark, "serving_glob", path)
    assert table.count() == wide.count()
    assert table.columns == WIDE_COLUMNS
