"""Skill rules against counting every set of skills."""

import itertools
import random

from hirescope.plans import rules, runs
from hirescope.sources.tables import read_job_tables
from tests.conftest import assert_same_rows, data_dir


def all_rules(sets, min_share, min_confidence):
    count = lambda skills: sum(skills <= own for own in sets)
    names = sorted(set().union(*sets))
    for size in range(1, len(names)):
        for given in itertools.combinations(names, size):
            for name in set(names) - set(given):
                both = count({*given, name})
                if both and both / len(sets) >= min_share and both / count(set(given)) >= min_confidence:
                    yield ",".join(given), name, both, both / count(set(given)), both / count(set(given)) / (count({name}) / len(sets))


def test_made_up_sets(spark):
    rng = random.Random(5)
    sets = [set(rng.sample("abcdef", rng.randint(0, 5))) for _ in range(50)]
    links = spark.createDataFrame([(sorted(s),) for s in sets], "skills array<string>")
    for share, confidence in ((0.02, 0.5), (0.14, 0.6)):
        got = rules.skill_rules(links, share, confidence)
        assert_same_rows([tuple(r) for r in got.collect()], list(all_rules(sets, share, confidence)))
    assert rules.skill_rules(links.limit(0)).collect() == []


def test_sets_counted_in_parts(spark, monkeypatch):
    """Counts add up over adverts that come in several batches and over sets that come in several packs."""
    rng = random.Random(6)
    sets = [set(rng.sample("abcdé", rng.randint(0, 5))) for _ in range(40)]
    links = spark.createDataFrame([(sorted(s),) for s in sets], "skills array<string>").repartition(3)
    monkeypatch.setattr(rules, "PACK", 3)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        got = {tuple(r.skills): r.links for r in rules.frequent_sets(links, len(sets), 0.1).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    every = [c for n in range(1, 6) for c in itertools.combinations("abcdé", n)]
    counts = {c: sum(set(c) <= s for s in sets) for c in every}
    assert got == {c: n for c, n in counts.items() if n >= 4}


def test_stored_links(spark):
    folder = data_dir("sf0.001")
    sets = [set(r.skills) for r in rules.wide_link_skills(*read_job_tables(spark, folder)).collect()]
    got = runs.run_skill_rules(spark, folder).collect()
    assert got and len({(r.given_skills, r.next_skill) for r in got}) == len(got)
    for r in got:
        given = set(r.given_skills.split(","))
        holding = sum(given <= s for s in sets)
        assert r.links == sum({*given, r.next_skill} <= s for s in sets) >= 0.02 * len(sets) and r.confidence == r.links / holding >= 0.5
