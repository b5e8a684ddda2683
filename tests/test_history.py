"""Posting histories against plain Python and DuckDB."""

import random

import pytest
from pyspark.sql import functions as F

from hirescope.operators import history
from hirescope.schema import POSTING_COLUMNS
from hirescope.sources.tables import read_postings
from tests.conftest import assert_same_rows, data_dir, duck_rows


def plain_history(rows):
    """Histories of made-up rows whose times differ in the minute only."""
    at = POSTING_COLUMNS.index("last_processed_time")
    versions = {}
    rank = lambda row: tuple((v is not None, v or "") for v in row)
    for row in rows:
        if row[0] is not None and row[at] and row[at] != "junk":
            key = (row[0], row[at][:16])
            versions[key] = max(versions.get(key, row), row, key=rank)
    states = []
    for key in sorted(versions):
        row = versions[key]
        state = row[:at] + row[at + 1:]
        if not states or states[-1][0] != state:
            states.append((state, key, row))
    ends = [b[1][1] if b and b[1][0] == a[1][0] else None for a, b in zip(states, [*states[1:], None])]
    return [(*row, key[1], end) for (_, key, row), end in zip(states, ends)]


def test_shuffled_and_repeated_versions(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(1500):
        minute = rng.randint(0, 59)
        time = rng.choice([f"2024-01-21 07:{minute:02}:00+00", f"2024-01-21 07:{minute:02}:00Z", "junk", None] if rng.random() < 0.1 else [f"2024-01-21 07:{minute:02}:00+00"])
        values = {"job_link": rng.choice(["hot", "hot", "hot", "a", "b", None]), "last_processed_time": time, "got_ner": rng.choice(["t", None])}
        rows.append(tuple(values.get(c, "same") for c in POSTING_COLUMNS))
    rows += rows[:200]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in POSTING_COLUMNS)).repartition(5)
    minute = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm").alias(c)
    got = history.posting_history(table).select(*POSTING_COLUMNS, minute("valid_from"), minute("valid_to"))
    assert_same_rows(got.collect(), plain_history(rows))
    assert history.posting_history(table.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_postings(spark, folder):
    got = history.posting_history(read_postings(spark, data_dir(folder)))
    assert_same_rows(got.collect(), duck_rows(data_dir(folder), history.POSTING_HISTORY_SQL))
