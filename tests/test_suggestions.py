"""Suggestions against comparing every text with every title."""

import random

import pytest
from pyspark.sql import functions as F

from hirescope.plans import runs, suggestions
from hirescope.plans.searches import zero_result_searches
from hirescope.sources.tables import read_searches
from tests.conftest import assert_same_rows, data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(text, titles):
    """The best of (title, rows) for a text."""
    return min(((distance(text.lower(), t.lower()), -n, t) for t, n in titles), default=(None, None, None))[::2]


def made_up_titles(rng):
    words = ["Data", "data", "Engineer", "engineer", "Nurse", "Senior", "Ärztin", "C++", "100%", "a_b", "護士"]
    return {" ".join(rng.choice(words) for _ in range(rng.randint(1, 4))): rng.randint(1, 3) for _ in range(150)}


def test_equals_comparing_everything(spark):
    rng = random.Random(8)
    titles = made_up_titles(rng)
    texts = ["zz", "x", "Ω", "q" * 90, "DATA ENGINEER!", "ÄRZTIN?", "'; DROP TABLE"]
    for title in rng.sample(sorted(titles), 60):
        edited = list(title)
        for _ in range(rng.randint(1, 12)):
            if rng.random() < 0.5 and len(edited) > 1:
                del edited[rng.randrange(len(edited))]
            edited.insert(rng.randint(0, len(edited)), rng.choice("xyzé "))
        texts.append("".join(edited))
    titled = spark.createDataFrame([(t, "c", n) for t, n in titles.items()] + [(None, "c", 9)], "job_title string, company string, job_count long")
    searches = spark.createDataFrame([(i, None, t, None) for i, t in enumerate([*texts, *texts[:5], None])],
                                     "search_id long, searched_at timestamp, title_text string, company_choice string")
    missed = [r.title_text for r in zero_result_searches(searches, titled).collect()]
    assert len(missed) > 50
    got = [tuple(r) for r in suggestions.search_suggestions(searches, titled).collect()]
    expected = []
    for text in missed:
        apart, title = closest(text, titles.items())
        expected.append((text, title, apart))
    assert_same_rows(got, expected)
    assert_same_rows(suggestions.search_suggestions(searches, titled.where("job_title is null")).collect(),
                     [(t, None, None) for t in {t for t in texts if t}])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_searches(spark, folder):
    folder = data_dir(folder)
    counts = runs.wide_from_tables(spark, folder).where("job_title is not null").groupBy("job_title").count().collect()
    got = runs.run_search_suggestions(spark, folder).collect()
    assert {r.title_text for r in got} == {r.title_text for r in runs.run_zero_result_searches(spark, folder).collect()}
    titles = spark.createDataFrame([tuple(r) for r in counts], "title string, n long")
    every = spark.createDataFrame([(r.title_text,) for r in got], "title_text string").crossJoin(titles)
    best = every.groupBy("title_text").agg(F.min(F.struct(F.levenshtein(F.lower("title_text"), F.lower("title")).alias("d"), -F.col("n"), "title")).alias("b"))
    assert_same_rows(got, best.select("title_text", "b.title", "b.d").collect())
