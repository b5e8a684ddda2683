"""Suggested job levels: agreement with stated ones, and independence from an advert's own."""

import pytest
from pyspark.sql import functions as F

from hirescope.plans import level_audit, runs
from hirescope.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_most_adverts_of_each_level_agree(spark, folder):
    audited = runs.run_job_level_audit(spark, data_dir(folder))
    assert audited.count() == read_table(spark, data_dir(folder), "weekly_adverts").where("job_level is not null").count()
    shares = audited.groupBy("job_level").agg(F.avg((F.col("job_level") == F.col("suggested_level")).cast("int")).alias("share")).collect()
    assert len(shares) == 2 and all(r.share >= 0.75 for r in shares)


def test_own_level_has_no_influence(spark):
    adverts = read_table(spark, data_dir("sf0.001"), "weekly_adverts")
    before = {r.advert_id: r.suggested_level for r in level_audit.job_level_audit(adverts).collect()}
    some = sorted(before)[:3]
    for advert in some:
        other = F.when(F.col("advert_id") == advert, F.lit("Made-up level")).otherwise(F.col("job_level"))
        after = level_audit.job_level_audit(adverts.withColumn("job_level", other)).where(F.col("advert_id") == advert).first()
        assert after.suggested_level == before[advert] and after.job_level == "Made-up level"


def test_few_adverts(spark):
    schema = "advert_id long, job_level string, job_title string, job_summary string"
    audit = lambda rows: {r.advert_id: r.suggested_level for r in level_audit.job_level_audit(spark.createDataFrame(rows, schema)).collect()}
    assert audit([]) == {} and audit([(1, "A", "x", None)]) == {1: None}
    found = audit([(i, "A", None, None) for i in range(12)] + [(99, None, "x", "y")])
    assert set(found) == set(range(12)) and set(found.values()) == {"A"}
