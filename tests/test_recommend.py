"""Similar postings against comparing every pair, on made-up and stored tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from hirescope.plans import recommend, runs
from hirescope.sources.tables import read_job_tables
from tests.conftest import data_dir


def exact_lists(skills, k=10):
    names = sorted(skills)
    place = {s: i for i, s in enumerate(sorted(set().union(*skills.values())))}
    held = np.zeros((len(names), len(place)))
    for i, name in enumerate(names):
        held[i, [place[s] for s in skills[name]]] = 1
    shared = held @ held.T
    size = held.sum(1)
    likeness = shared / np.maximum(size[:, None] + size - shared, 1)
    np.fill_diagonal(likeness, 0)
    return names, likeness, -np.sort(-likeness, axis=1)[:, :k]


def check_lists(rows, skills, least_share):
    names, likeness, exact = exact_lists(skills)
    place = {name: i for i, name in enumerate(names)}
    found = np.zeros_like(exact)
    seen = set()
    for link, rank, other, similarity in rows:
        assert link != other and (link, other) not in seen and (link, rank) not in seen
        seen |= {(link, other), (link, rank)}
        assert similarity == likeness[place[link], place[other]]
        found[place[link], rank - 1] = similarity
    # Ranks have no gaps, and similarities fall.
    assert (np.diff(found, axis=1) <= 0).all()
    wanted = exact > 0
    assert (found[wanted] >= 0.9 * exact[wanted] - 1e-12).mean() >= least_share


def test_made_up_links(spark):
    rng = random.Random(2)
    skill = lambda: rng.choice(["SQL", " sql", "Go", "c", *map(str, range(12))])
    lists = [(f"j{i}", ",".join(skill() for _ in range(rng.randint(0, 6)))) for i in range(60)]
    lists += [(f"same{i:02}", "only, these ,THESE") for i in range(30)] + [("alone", "unlike any"), ("j1", "twice,,sql"), (None, "a"), ("j2", None), ("gone", "sql")]
    links = sorted({j for j, _ in lists if j and j != "gone"})
    table = spark.createDataFrame([(j,) for j in links for _ in range(2)], "job_link string")
    got = recommend.similar_postings(table, spark.createDataFrame(lists, "job_link string, job_skills string"), table.distinct())
    skills = {j: {s.strip().lower() for k, text in lists if k == j for s in (text or "").split(",") if s.strip()} for j in links}
    check_lists([tuple(r) for r in got.collect()], {j: s for j, s in skills.items() if s}, 1.0)


def test_stored_links(spark):
    folder = data_dir("sf0.01")
    skills = {r.job_link: set(r.skills) for r in recommend.link_skills(*read_job_tables(spark, folder)).where(F.size("skills") > 0).collect()}
    check_lists([tuple(r) for r in runs.run_similar_postings(spark, folder).collect()], skills, 0.99)


def test_empty_tables(spark):
    postings, lists, summaries = (t.limit(0) for t in read_job_tables(spark, data_dir("sf0.001")))
    assert recommend.similar_postings(postings, lists, summaries).collect() == []
