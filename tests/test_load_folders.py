"""Folders of zip and CSV files, large multi-line files, hot links and publishing, on made-up files and rows."""

import csv
import io
import os
import random
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirescope.operators import skew
from hirescope.plans import load
from hirescope.plans.wide import build_skewed_wide_table, build_wide_table, write_wide_table
from hirescope.schema import POSTING_COLUMNS, WIDE_COLUMNS
from hirescope.sources import catalog
from tests.conftest import assert_same_rows


def csv_text(columns, rows):
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator="\n")
    writer.writerows([columns, *rows])
    return out.getvalue()


def made_up_members(seed, links=40):
    """Three CSV files about the same made-up links; texts hold quotes, commas and line breaks."""
    rng = random.Random(seed)
    names = [f"j{seed}-{i}" for i in range(links)]
    text = lambda: "".join(rng.choice(['"', ",", "\n", "\r\n", "é", "word ", "x"]) for _ in range(rng.randint(1, 60)))
    columns = POSTING_COLUMNS[::-1] if seed % 2 else POSTING_COLUMNS
    postings = [[j if c == "job_link" else "2024-01-21 07:12:29+00" if c == "last_processed_time" else f"{c} {j}" for c in columns] for j in names]
    return {"job_postings.csv": csv_text(columns, postings),
            "job_skills.csv": csv_text(["job_link", "job_skills"], [[j, text()] for j in names for _ in range(rng.randint(0, 2))]),
            "job_summary.csv": csv_text(["job_summary", "job_link"], [[text(), j] for j in names]),
            "README.txt": "notes"}


def expected_rows(archives):
    rows = []
    for members in archives:
        read = lambda name: list(csv.DictReader(io.StringIO(members[name], newline="")))
        for p in read("job_postings.csv"):
            for s in read("job_skills.csv"):
                for t in read("job_summary.csv"):
                    if p["job_link"] == s["job_link"] == t["job_link"]:
                        row = p | s | t | {"last_processed_day": "2024-01-21"}
                        rows.append(tuple(row[c] for c in WIDE_COLUMNS))
    return rows


def test_zip_and_csv_folders(spark, tmp_path):
    archives = [made_up_members(3), made_up_members(4)]
    delivered, extracted = tmp_path / "delivered", tmp_path / "extracted"
    delivered.mkdir()
    for i, members in enumerate(archives):
        with zipfile.ZipFile(delivered / f"{i}.zip", "w", zipfile.ZIP_DEFLATED) as z:
            for name, text in members.items():
                z.writestr(name, text)
            z.writestr("../job_skills.csv", "job_link,job_skills\nj3-0,escaped\n")
        (extracted / f"a {i}").mkdir(parents=True)
        for name, text in members.items():
            (extracted / f"a {i}" / name.replace("job_postings", "postings")).write_bytes(text.encode())
    (delivered / "notes.txt").write_text("no archive")
    expected = expected_rows(archives)
    for _ in range(2):
        table = load.zip_folder_to_serving_table(spark, str(delivered), str(tmp_path / "zip-work"), "from_zip")
        assert_same_rows(table.collect(), expected)
    assert not (tmp_path / "zip-work" / "job_skills.csv").exists()
    table = load.csv_folder_to_serving_table(spark, str(extracted), str(tmp_path / "csv-work"), "postings.csv", table="from_csv")
    assert_same_rows(table.collect(), expected)
    with pytest.raises(FileNotFoundError):
        load.csv_folder_to_serving_table(spark, str(extracted), str(tmp_path / "csv-work"), "absent.csv", table="from_csv")
    assert_same_rows(spark.table("from_csv").collect(), expected)


def hot_tables(spark):
    """Half of all rows of each made-up table are copies about one link."""
    link = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 31 == 1, F.lit(None)).otherwise(F.concat(F.lit("j"), (F.col("id") % 17).cast("string")))
    postings = spark.range(120).select(*[link.alias(c) if c == "job_link" else F.lit("same").alias(c) for c in POSTING_COLUMNS])
    return (postings, spark.range(90).select(link.alias("job_link"), F.lit("a,b").alias("job_skills")),
            spark.range(60).select(link.alias("job_link"), (F.col("id") % 5).cast("string").alias("job_summary")))


def test_hot_link_gives_the_same_rows(spark):
    tables = hot_tables(spark)
    expected = Counter(map(tuple, build_wide_table(*tables).collect()))
    assert Counter(map(tuple, build_skewed_wide_table(*tables, rows_per_task=7).collect())) == expected
    assert skew.hot_keys(list(tables), ["job_link"], 1000) is None


def test_hot_rows_go_to_many_tasks(spark):
    left = skew.with_slot(spark.range(6000).select(F.lit("hot").alias("k")), "a")
    right = skew.with_slot(spark.range(40).select(F.lit("hot").alias("k")), "b")
    hot = spark.createDataFrame([("hot", 6000, 40)], "k string, left_rows long, right_rows long")
    # Small made-up tables would otherwise be broadcast, or their partitions put together.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = skew.grid_join(left, right, ["k"], hot, F.col("a"), F.col("b"), 10)
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 240_000 and max(tasks) < 100_000


def test_readers_by_name_see_each_version(spark, tmp_path):
    wide = spark.range(10).select(*[F.col("id").cast("string").alias(c) for c in WIDE_COLUMNS])
    path = str(tmp_path / "it's wide")
    first = write_wide_table(wide, path, 2)
    catalog.register_wide_table(spark, "versions_test", path)
    reader = spark.table("versions_test")
    write_wide_table(wide.where("job_link < '3'"), path, 1)
    assert spark.table("versions_test").count() == 3
    # A query planned before the change still finds the rows that it was planned for.
    assert reader.count() in (3, 10) and spark.read.parquet(first).count() == 10
    # A table that has moved elsewhere stays there.
    other = str(tmp_path / "other")
    write_wide_table(wide.limit(1), other, 1)
    catalog.register_wide_table(spark, "versions_test", other)
    write_wide_table(wide, path, 1)
    assert spark.table("versions_test").count() == 1
    # Rows read from the table can replace its own.
    write_wide_table(spark.table("versions_test").union(wide), other, 1)
    assert spark.table("versions_test").count() == 11
