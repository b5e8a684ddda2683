"""Pay and lifetime of repeatedly seen adverts: DuckDB, a dense solver and invented edge rows."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.plans import pay
from hirescope.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_rows

SCHEMA = ("sighting_id long, offer_id long, seen_on date, posted_on date, job_title string, company string, job_location string, "
          "search_position string, job_skills string, pay_low double, pay_high double, pay_period string")
DAY = datetime.date(2025, 2, 3)


def sighting(number, offer, week=0, low=None, high=None, period="year", position="Cook", skills=None, posted=None):
    """One invented sighting."""
    return (number, offer, DAY + datetime.timedelta(weeks=week), posted, "Cook", None, None, position, skills, low, high, period)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(pay.pay_by_position, pay.PAY_BY_POSITION_SQL), (pay.advert_survival, pay.ADVERT_SURVIVAL_SQL)])
def test_against_sql(spark, name, job, sql):
    got = job(read_table(spark, data_dir(name), "advert_sightings"))
    assert_same_rows([tuple(r) for r in got.collect()], duck_rows(data_dir(name), sql))


def test_yearly_pay_of_odd_amounts(spark):
    cases = [(10.0, 20.0, "hour", 31200.0), (0.0, 5.0, "month", 60.0), (-1.0, None, "year", None), (math.nan, 7.0, "year", 7.0),
             (7.0, math.inf, "year", 7.0), (7.0, 9.0, None, None), (7.0, 9.0, "Year", None), (9.0, 7.0, "year", 8.0)]
    rows = spark.createDataFrame([sighting(i, i, low=a, high=b, period=p) for i, (a, b, p, _) in enumerate(cases)], SCHEMA)
    got = {r.offer_id: r.pay for r in pay.offers_of(rows).collect()}
    assert got == {i: want for i, (*_, want) in enumerate(cases)}


def test_survival_of_late_entries(spark):
    rows = [sighting(1, 1, 0), sighting(2, 1, 1),                                       # closed after a week
            sighting(3, 2, 0, posted=DAY - datetime.timedelta(weeks=3)),                # first seen at three weeks
            sighting(4, 3, 0), sighting(5, 3, 4),                                       # still open
            sighting(6, 4, 1, posted=DAY + datetime.timedelta(weeks=9))]                # posted later than seen
    got = [tuple(r)[1:] for r in pay.advert_survival(spark.createDataFrame(rows, SCHEMA)).orderBy("age_weeks").collect()]
    assert got == [(0, 3, 1, pytest.approx(2 / 3)), (1, 2, 1, pytest.approx(1 / 3)), (3, 2, 1, pytest.approx(1 / 6))]


def test_skill_effects_against_dense_solution(spark):
    table = read_table(spark, data_dir("sf0.01"), "advert_sightings")
    paid = pay.offers_of(table).where("pay is not null").select("search_position", "pay", pay.offer_skills().alias("skills")).collect()
    traits = [{("position", r.search_position), *(("skill", s) for s in r.skills)} for r in paid]
    names = list(set().union(*traits))
    held = np.array([[1.0] + [n in own for n in names] for own in traits])
    exact = np.linalg.solve(held.T @ held + 10 * np.diag([0.0] + [1.0] * len(names)), held.T @ np.log([r.pay for r in paid]))[1:]
    want = [(n[1], int(c), math.exp(e)) for n, c, e in zip(names, held.sum(0)[1:], exact) if n[0] == "skill"]
    got = {r.skill: (r.offers, r.pay_factor) for r in pay.skill_pay_effect(table).collect()}
    assert len(got) == len(want)
    for skill, offers, factor in want:
        assert got[skill] == (offers, pytest.approx(factor, rel=1e-7))


def test_estimates_are_close_and_ignore_own_pay(spark):
    table = read_table(spark, data_dir("sf0.01"), "advert_sightings")
    got = {r.offer_id: r for r in pay.pay_estimates(table).collect()}
    assert len(got) == table.select("offer_id").distinct().count() and all(r.estimated_pay > 0 for r in got.values())
    stated = [r for r in got.values() if r.stated_pay]
    assert sum(abs(r.estimated_pay - r.stated_pay) <= 0.2 * r.stated_pay for r in stated) >= len(stated) / 2
    one = stated[0].offer_id
    raised = table.withColumn("pay_low", F.when(F.col("offer_id") == one, 9e6).otherwise(F.col("pay_low")))
    again = {r.offer_id: r for r in pay.pay_estimates(raised).collect()}
    assert again[one].stated_pay != got[one].stated_pay
    assert again[one].estimated_pay == pytest.approx(got[one].estimated_pay, rel=1e-9)


def test_estimates_from_very_few(spark):
    rows = spark.createDataFrame([sighting(1, 1, low=100.0), sighting(2, 2)], SCHEMA)
    got = {r.offer_id: r.estimated_pay for r in pay.pay_estimates(rows).collect()}
    assert got[1] is None and got[2] == pytest.approx(100.0)


def test_no_sightings(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (pay.pay_by_position, pay.advert_survival, pay.skill_pay_effect, pay.pay_estimates):
        assert job(none).collect() == []


def test_effects_send_no_table_through_the_driver(spark, monkeypatch):
    from hirescope.operators import ridge
    plans, store = [], ridge.materialize
    monkeypatch.setattr(ridge, "materialize", lambda df, label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df, label))
    # Values and traits made up for this test.
    rows = spark.createDataFrame([(i, float(i % 3), [f"t{i % 3}", "all"]) for i in range(9)], "row long, value double, traits array<string>")
    effects = ridge.ridge_effects(rows, 1.0)
    assert effects.count() == 4
    plans.append(effects._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)
