"""The wide table from three streams that advance at their own pace; all rows are made up for the test."""

import random
import tempfile

from hirescope.plans.wide import build_wide_table
from hirescope.schema import POSTINGS_SCHEMA, SKILL_LISTS_SCHEMA, SUMMARIES_SCHEMA
from hirescope.streaming.wide import read_wide_stream, wide_table_stream
from tests.conftest import assert_same_rows
from tests.test_streaming import land, posting


def test_any_order_and_restarts(spark):
    rng = random.Random(3)
    link = lambda: rng.choice([*"abcdefg", None])
    tables = {"postings": ([posting(link(), "2024-01-20 10:00:00+00") for _ in range(12)], POSTINGS_SCHEMA),
              "lists": ([(link(), rng.choice(["SQL, Go", "", None])) for _ in range(12)], SKILL_LISTS_SCHEMA),
              "summaries": ([(link(), rng.choice(["text", None])) for _ in range(12)], SUMMARIES_SCHEMA)}
    work = tempfile.mkdtemp(prefix="run-")
    # The summaries come last and in one piece, the skill lists first.
    arrivals = [("lists", 0, 7), ("postings", 0, 5), ("lists", 7, 12), ("postings", 5, 12), ("summaries", 0, 12)]
    for name, (_, schema) in tables.items():
        land(spark, [], schema, f"{work}/{name}", 0)
    seen = []
    for i, (name, start, stop) in enumerate(arrivals, start=1):
        rows, schema = tables[name]
        land(spark, rows[start:stop], schema, f"{work}/{name}", i)
        if i in (2, 4, 5):
            wide_table_stream(spark, *(f"{work}/{n}/*" for n in tables), f"{work}/wide", f"{work}/checkpoint")
            seen.append(read_wide_stream(spark, f"{work}/wide").count())
    assert seen[:2] == [0, 0]
    expected = build_wide_table(*(spark.createDataFrame(rows, schema) for rows, schema in tables.values()))
    assert_same_rows([tuple(r) for r in read_wide_stream(spark, f"{work}/wide").collect()], [tuple(r) for r in expected.collect()])
