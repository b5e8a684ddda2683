"""Pay and lifetime of adverts that weekly scrapes see again and again.

An advert counts once, however often it was seen: its values are those of its last sighting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, functions as F

from hirescope.functions import normalize_skill, skill_tokens
from hirescope.operators.ridge import ridge_effects
from hirescope.session import materialize

VALUES = ["job_title", "company", "job_location", "search_position", "job_skills", "pay_low", "pay_high", "pay_period"]
PERIODS_A_YEAR = {"year": 1, "month": 12, "hour": 2080}
FOLDS = 5
FEATURES = 1 << 15

OFFERS_SQL = """
WITH offers AS (
  SELECT *, CASE pay_period WHEN 'year' THEN 1 WHEN 'month' THEN 12 WHEN 'hour' THEN 2080 END
            * CASE WHEN low IS NULL THEN high WHEN high IS NULL THEN low ELSE (low + high) / 2 END AS pay
  FROM (SELECT *, CASE WHEN pay_low > 0 AND isfinite(pay_low) THEN pay_low END AS low,
                  CASE WHEN pay_high > 0 AND isfinite(pay_high) THEN pay_high END AS high,
                  min(seen_on) OVER (PARTITION BY offer_id) AS first_seen, min(posted_on) OVER (PARTITION BY offer_id) AS posted,
                  row_number() OVER (PARTITION BY offer_id ORDER BY seen_on DESC, sighting_id DESC) AS n
        FROM advert_sightings)
  WHERE n = 1)
"""
PAY_BY_POSITION_SQL = OFFERS_SQL + """
, shares AS (SELECT search_position, pay, cume_dist() OVER (PARTITION BY search_position, pay IS NULL ORDER BY pay) AS share FROM offers)
SELECT search_position, count(*) AS offers, count(pay) AS offers_with_pay,
       min(pay) FILTER (share >= 0.25) AS pay_q1, min(pay) FILTER (share >= 0.5) AS pay_median, min(pay) FILTER (share >= 0.75) AS pay_q3
FROM shares GROUP BY 1
"""
ADVERT_SURVIVAL_SQL = OFFERS_SQL + """
, aged AS (SELECT search_position, (first_seen - least(posted, first_seen)) // 7 AS young, (seen_on - least(posted, first_seen)) // 7 AS old,
                  seen_on < (SELECT max(seen_on) FROM advert_sightings) AS closed FROM offers)
, counted AS (SELECT e.search_position, e.old AS age_weeks,
                     (SELECT count(*) FROM aged a WHERE a.search_position IS NOT DISTINCT FROM e.search_position
                                                    AND e.old BETWEEN a.young AND a.old) AS at_risk, count(*) AS closed
              FROM aged e WHERE e.closed GROUP BY 1, 2)
SELECT search_position, CAST(age_weeks AS INTEGER) AS age_weeks, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY search_position ORDER BY age_weeks) AS open_share
FROM counted
"""


def yearly_pay() -> Column:
    """Stated pay in a year: the mean of both amounts or the only one; NULL without an amount above 0 or a known period."""
    low, high = (F.when((F.col(c) > 0) & (F.col(c) < float("inf")), F.col(c)) for c in ("pay_low", "pay_high"))
    periods = reduce(lambda rest, p: rest.when(F.col("pay_period") == p, F.lit(PERIODS_A_YEAR[p])), PERIODS_A_YEAR, F)
    return F.coalesce((low + high) / 2, low, high) * periods


def offers_of(sightings: DataFrame) -> DataFrame:
    """One row per advert: the values of its last sighting, its yearly ``pay``, and when it was opened, first and last seen."""
    last = F.max_by(F.struct(*VALUES), F.struct("seen_on", "sighting_id"))
    offers = sightings.groupBy("offer_id").agg(last.alias("last"), F.min("seen_on").alias("first_seen"), F.max("seen_on").alias("last_seen"),
                                               F.min("posted_on").alias("posted"))
    return offers.select("offer_id", "last.*", "first_seen", "last_seen", F.least("posted", "first_seen").alias("opened")).withColumn("pay", yearly_pay())


def pay_by_position(sightings: DataFrame) -> DataFrame:
    """Offers, offers with pay and the quartiles of yearly pay for each searched position.

    Equal amounts are counted before any position's amounts are put in order, so a frequent position costs no more
    than its number of different amounts.
    """
    amounts = offers_of(sightings).groupBy("search_position", "pay").agg(F.count("*").alias("offers"))
    position = Window.partitionBy("search_position", F.isnull("pay"))
    reached = amounts.withColumn("reached", F.sum("offers").over(position.orderBy("pay"))).withColumn("all", F.sum("offers").over(position))
    quartile = lambda q: F.min(F.when(4 * F.col("reached") >= q * F.col("all"), F.col("pay")))
    return reached.groupBy("search_position").agg(
        F.sum("offers").alias("offers"), F.coalesce(F.sum(F.when(F.isnotnull("pay"), F.col("offers"))), F.lit(0)).alias("offers_with_pay"),
        quartile(1).alias("pay_q1"), quartile(2).alias("pay_median"), quartile(3).alias("pay_q3"))


def advert_survival(sightings: DataFrame) -> DataFrame:
    """Share of a position's adverts still open at each age in weeks at which one was closed (Kaplan-Meier).

    An advert bears on the ages between its first and last sighting only: those open before the first scrape are not
    counted for weeks nobody watched, and those still open at the end are not taken for closed.
    """
    end = sightings.agg(F.max("seen_on").alias("end"))
    weeks = lambda day: F.floor(F.datediff(day, "opened") / 7).cast("int")
    aged = offers_of(sightings).join(F.broadcast(end)).select(
        "search_position", weeks("first_seen").alias("young"), weeks("last_seen").alias("old"), (F.col("last_seen") < F.col("end")).cast("long").alias("closed"))
    event = lambda age, change, closed: F.struct(age.alias("age_weeks"), F.lit(change).cast("long").alias("change"), closed.alias("closed"))
    none = F.lit(0).cast("long")
    events = aged.select("search_position", F.inline(F.array(
        event(F.col("young"), 1, none), event(F.col("old"), 0, F.col("closed")), event(F.col("old") + 1, -1, none))))
    by_age = Window.partitionBy("search_position").orderBy("age_weeks")
    ages = (events.groupBy("search_position", "age_weeks").agg(F.sum("change").alias("change"), F.sum("closed").alias("closed"))
            .withColumn("at_risk", F.sum("change").over(by_age)).where("closed > 0"))
    left = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_age)
    return ages.select("search_position", "age_weeks", "at_risk", "closed", left.alias("open_share"))


def offer_skills() -> Column:
    """Distinct skills of ``job_skills``, stripped and lower-cased; an empty array for none."""
    skills = F.array_distinct(F.transform(skill_tokens("job_skills"), normalize_skill))
    return F.coalesce(F.filter(skills, lambda s: s != ""), F.array().cast("array<string>"))


def skill_pay_effect(sightings: DataFrame, penalty: float = 10.0) -> DataFrame:
    """``(skill, offers, pay_factor)``: how pay changes with each skill when position and all other skills are equal.

    Fits the logarithm of yearly pay by ridge regression over positions and skills.
    """
    paid = offers_of(sightings).where("pay is not null").select("offer_id", F.log("pay").alias("value"), "search_position", offer_skills().alias("skills"))
    trait = lambda kind, name: F.struct(F.lit(kind).alias("kind"), name.alias("name"))
    traits = F.concat(F.array(trait("position", F.col("search_position"))), F.transform("skills", lambda s: trait("skill", s)))
    effects = ridge_effects(paid.select(F.col("offer_id").alias("row"), "value", traits.alias("traits")), penalty)
    return effects.where("trait.kind = 'skill'").select(F.col("trait.name").alias("skill"), F.col("rows").alias("offers"), F.exp("effect").alias("pay_factor"))


def pay_estimates(sightings: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``(offer_id, stated_pay, estimated_pay)``: what adverts with similar words, place, company and skills pay.

    Adverts are dealt into folds by their id, and each fold is judged by a model of the others, so an advert's own pay
    never bears on its estimate.  Where the other folds state no pay, it is the geometric mean over all other adverts.
    """
    words = lambda column, kind: F.transform(F.split(F.lower(F.coalesce(column, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit(kind), w))
    whole = lambda column, kind: F.array(F.concat(F.lit(kind), F.coalesce(column, F.lit(""))))
    terms = F.concat(words("job_title", "title "), whole("search_position", "position "), whole("company", "company "), whole("job_location", "place "),
                     whole(F.substring_index("job_location", ", ", -1), "region "), F.transform(offer_skills(), lambda s: F.concat(F.lit("skill "), s)))
    offers = offers_of(sightings).select("offer_id", "pay", F.log("pay").alias("label"), terms.alias("terms"),
                                         F.pmod(F.xxhash64("offer_id"), F.lit(folds)).cast("int").alias("fold"))
    offers = materialize(HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True).transform(offers).drop("terms"), "pay-features")
    stated = {r["fold"]: (r["n"], r["total"]) for r in offers.groupBy("fold").agg(F.count("label").alias("n"), F.sum("label").alias("total")).collect()}
    n, total = sum(n for n, _ in stated.values()), sum(total or 0.0 for _, total in stated.values())
    judged = []
    for fold in sorted(stated):
        own, others = offers.where(F.col("fold") == fold), n - stated[fold][0]
        if others:
            model = LinearRegression(regParam=2.0 / others, standardization=False, solver="l-bfgs", maxIter=50)
            estimate = F.col("prediction")
            own = model.fit(offers.where((F.col("fold") != fold) & F.isnotnull("label"))).transform(own)
        else:
            rest = n - F.isnotnull("label").cast("int")
            estimate = F.when(rest > 0, (total - F.coalesce("label", F.lit(0.0))) / rest)
        judged.append(own.select("offer_id", F.col("pay").alias("stated_pay"), F.exp(estimate).alias("estimated_pay")))
    if not judged:
        return offers.select("offer_id", F.col("pay").alias("stated_pay"), F.col("pay").alias("estimated_pay"))
    return reduce(DataFrame.unionByName, judged)
