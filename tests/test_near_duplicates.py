"""Near-duplicate targets against exact all-pairs Jaccard in plain Python."""

import re
from collections import defaultdict

import pytest

from hirescope.operators.near_duplicates import near_duplicate_targets
from hirescope.sources.tables import read_summaries
from tests.conftest import data_dir

GAP = re.compile(r"\s+")


def python_sets(rows):
    sets, texts = defaultdict(set), defaultdict(set)
    for link, text in rows:
        if link is None or not text:
            continue
        texts[link].add(text)
        words = [w for w in GAP.split(text.lower()) if w]
        for i in range(len(words) - 4):
            sets[link].add(" ".join(words[i:i + 5]))
    return sets, texts


def check(targets, rows):
    sets, texts = python_sets(rows)
    assert set(targets) == set(texts)
    index = defaultdict(set)
    for link, s in sets.items():
        for sh in s:
            index[sh].add(link)
    def sim(a, b):
        if not sets.get(a) and not sets.get(b):
            return 1.0 if texts[a] == texts[b] else 0.0
        if not sets.get(a) or not sets.get(b):
            return 0.0
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    for x, d in targets.items():
        assert d == x or (d < x and sim(x, d) >= 0.7), (x, d)
        if sets.get(x):
            near = {y for sh in sets[x] for y in index[sh]}
        else:
            near = {y for y in texts if not sets.get(y) and texts[y] == texts[x]}
        for y in near:
            if y < d:
                assert sim(x, y) < 0.9, (x, y, d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_targets_meet_similarity_rules(spark, folder):
    summaries = read_summaries(spark, data_dir(folder))
    rows = [(r.job_link, r.job_summary) for r in summaries.collect()]
    targets = {r.job_link: r.dup_of for r in near_duplicate_targets(summaries).collect()}
    check(targets, rows)


def test_made_up_texts(spark):
    # Advert texts made up for this test: a template, light edits, short and empty texts.
    base = "we are hiring a data engineer to build pipelines in spark and sql for our team"
    rows = [
        ("a9", base), ("a1", base + " today"), ("a5", base.replace("team", "group")),
        ("b1", "completely different text about nursing shifts in the night ward every week"),
        ("c1", "short text"), ("c2", "short text"), ("c3", "Short text"),
        ("d1", None), (None, base), ("e1", ""),
    ]
    summaries = spark.createDataFrame(rows, "job_link string, job_summary string")
    targets = {r.job_link: r.dup_of for r in near_duplicate_targets(summaries).collect()}
    check(targets, rows)
    assert targets["a9"] == "a1" and targets["c2"] == "c1" and targets["c3"] == "c3" and targets["b1"] == "b1"


def test_clusters_follow_targets(spark):
    from hirescope.plans.duplicates import duplicate_summary_clusters
    summaries = read_summaries(spark, data_dir("sf0.01"))
    targets = {r.job_link: r.dup_of for r in near_duplicate_targets(summaries).collect()}
    clusters = {r.job_link: (r.cluster, r.cluster_size) for r in duplicate_summary_clusters(summaries).collect()}
    assert set(clusters) == set(targets)
    for link, target in targets.items():
        assert clusters[link][0] == clusters[target][0] <= target
    sizes = defaultdict(int)
    for c, _ in clusters.values():
        sizes[c] += 1
    assert all(size == sizes[c] for c, size in clusters.values())


def test_steps_do_not_grow_with_a_family(spark, monkeypatch):
    from hirescope.operators import near_duplicates
    stored, store = [], near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", lambda df, label: stored.append(label) or store(df, label))
    # Adverts made up for this test: one template, of which every advert replaces another tenth.
    steps = []
    for size in (2, 30):
        rows = [(f"l{i:02}", " ".join(f"own{i}x{w}" if w // 20 == i % 10 else f"word{w}" for w in range(200))) for i in range(size)]
        targets = near_duplicate_targets(spark.createDataFrame(rows, "job_link string, job_summary string"))
        check({r.job_link: r.dup_of for r in targets.collect()}, rows)
        steps.append(len(stored))
        stored.clear()
    assert steps[0] == steps[1]


def test_pointers_are_followed_in_few_rounds(spark, monkeypatch):
    from hirescope.plans import duplicates
    stored, store = [], duplicates.materialize
    monkeypatch.setattr(duplicates, "materialize", lambda df, label: stored.append(label) or store(df, label))
    # Made-up links, each pointing at the one before it; one more pair stands apart.
    rows = [(f"l{i:02}", f"l{i - 1:02}") for i in range(1, 33)] + [("z9", "z1")]
    ends = duplicates.follow_pointers(spark.createDataFrame(rows, "job_link string, dup_of string")).collect()
    assert {tuple(r) for r in ends} == {(a, "z1" if a == "z9" else "l00") for a, _ in rows}
    assert len(stored) <= 7
