"""Sketch-based estimates checked against exact counts."""

import pytest

from hirescope.operators.sketches import approx_distinct, frequent_items
from hirescope.plans import runs
from hirescope.plans.sql import like_contains, with_wide
from tests.conftest import data_dir, duck_rows

T = like_contains("Data Engineer")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_companies_by_title(spark, folder):
    f = data_dir(folder)
    exact = dict(duck_rows(f, with_wide(
        "SELECT job_title, count(DISTINCT company) FROM W WHERE job_title IS NOT NULL GROUP BY 1")))
    got = dict((r[0], r[1]) for r in runs.run_approx_distinct_companies_by_title(spark, f).collect())
    assert set(got) == set(exact)
    for title, n in exact.items():
        if n <= 100:
            assert got[title] == n
        else:
            assert abs(got[title] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_skills_by_country(spark, folder):
    f = data_dir(folder)
    exact = dict(duck_rows(f, with_wide(
        "SELECT search_country, count(DISTINCT s) FROM W, unnest(string_split(W.job_skills, ',')) AS t(s) GROUP BY 1")))
    got = dict((r[0], r[1]) for r in runs.run_approx_distinct_skills(spark, f).collect())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] == n if n <= 100 else abs(got[key] - n) <= 0.05 * n


def test_hll_exact_up_to_hundred(spark):
    # Group g holds exactly g distinct values, each repeated three times.
    df = (spark.range(0, 100 * 100).selectExpr("id DIV 100 + 1 AS g", "CAST(id % 100 AS STRING) AS v")
          .where("CAST(v AS INT) < g").crossJoin(spark.range(3)).select("g", "v"))
    got = {r.g: r.e for r in approx_distinct(df, ["g"], df.v, "e").collect()}
    assert got == {g: g for g in range(1, 101)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_skills_bounds(spark, folder):
    f = data_dir(folder)
    exact = dict(duck_rows(f, with_wide(
        f"SELECT s, count(*) FROM W, unnest(string_split(W.job_skills, ',')) AS t(s) WHERE job_title LIKE {T} GROUP BY 1")))
    n = sum(exact.values())
    got = dict((r[0], r[1]) for r in runs.run_approx_top_skills(spark, f).collect())
    for skill, c in exact.items():
        if c >= 0.01 * n:
            assert skill in got
        if c < 0.005 * n:
            assert skill not in got
    for skill, est in got.items():
        assert abs(est - exact[skill]) <= 0.001 * n


def test_frequent_items_with_few_counters(spark):
    # A skewed made-up stream: one item holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "item string").repartition(7)
    got = {r.item: (r.estimate, r.total) for r in frequent_items(df, "item", k=50).collect()}
    total = 9000
    assert got["hot"][1] == total
    assert 3000 - total / 51 <= got["hot"][0] <= 3000
    for item, (est, _) in got.items():
        exact = 3000 if item == "hot" else sum(1 for i in range(6000) if f"v{i % 700}" == item)
        assert exact - total / 51 <= est <= exact


def test_weighted_frequent_items(spark):
    # Made-up weighted rows: "hot" stands for 3000 occurrences in total.
    rows = [("hot", 1000)] * 3 + [(f"v{i % 70}", 10) for i in range(600)]
    df = spark.createDataFrame(rows, "item string, w long").repartition(5)
    got = {r.item: (r.estimate, r.total) for r in frequent_items(df, "item", k=20, weight="w").collect()}
    total = 3000 + 6000
    assert got["hot"][1] == total and 3000 - total / 21 <= got["hot"][0] <= 3000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles(spark, folder):
    f = data_dir(folder)
    tokens = sorted(r[0] for r in duck_rows(f, with_wide(
        "SELECT CASE WHEN job_skills IS NULL THEN 0 ELSE len(string_split(job_skills, ',')) END FROM W")))
    lengths = sorted(r[0] for r in duck_rows(f, "SELECT length(job_summary) FROM job_summaries WHERE job_summary IS NOT NULL"))
    for job, values in [(runs.run_approx_skills_per_posting_quantiles, tokens),
                        (runs.run_approx_summary_length_quantiles, lengths)]:
        rows = job(spark, f).collect()
        assert [r[0] for r in rows] == [0.5, 0.9, 0.99]
        n = len(values)
        for q, v in rows:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
