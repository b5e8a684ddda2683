"""Skill families and centrality against plain-Python graph code."""

from collections import defaultdict

import numpy as np
import pytest

from hirescope.operators.graph import connected_components, pagerank
from hirescope.plans import runs
from hirescope.plans.sql import with_wide
from tests.conftest import data_dir, duck_rows

EDGES_SQL = with_wide(
    "SELECT a.t, b.t, count(*) FROM (SELECT DISTINCT rid, t FROM (SELECT row_number() OVER () AS rid, job_skills "
    "FROM W) w, unnest(string_split(w.job_skills, ',')) AS u(t) WHERE t <> '') a JOIN (SELECT DISTINCT rid, t FROM "
    "(SELECT row_number() OVER () AS rid, job_skills FROM W) w, unnest(string_split(w.job_skills, ',')) AS u(t) "
    "WHERE t <> '') b ON a.rid = b.rid AND a.t < b.t GROUP BY 1, 2 HAVING count(*) >= 5")
NODES_SQL = with_wide("SELECT DISTINCT t FROM W, unnest(string_split(W.job_skills, ',')) AS u(t) WHERE t <> ''")


def python_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def python_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        linked = out > 0
        flow += (r[linked] / out[linked]) @ w[linked]
        new = (1 - d) / n + d * (flow + r[~linked].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    return {k: r[i] for k, i in idx.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_and_pagerank(spark, folder):
    f = data_dir(folder)
    nodes = [r[0] for r in duck_rows(f, NODES_SQL)]
    edges = duck_rows(f, EDGES_SQL)
    comp = {r.skill: r.component for r in runs.run_skill_graph_components(spark, f).collect()}
    assert comp == python_components(nodes, edges)
    score = {r.skill: r.score for r in runs.run_skill_pagerank(spark, f).collect()}
    ref = python_pagerank(nodes, edges)
    assert set(score) == set(ref)
    assert abs(sum(score.values()) - 1.0) < 1e-9
    for k in ref:
        assert abs(score[k] - ref[k]) < 1e-9


def test_long_chain_and_isolated_nodes(spark):
    names = [f"s{i:03d}" for i in range(60)]
    nodes = spark.createDataFrame([(n,) for n in names + ["lonely"]], "node string")
    chain = [(names[i], names[i + 1], 1.0 + i % 3) for i in range(0, 40)] + [(names[45], names[50], 2.0)]
    edges = spark.createDataFrame(chain, "src string, dst string, weight double")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == python_components(names + ["lonely"], chain)
    pr = {r.node: r.score for r in pagerank(nodes, edges).collect()}
    ref = python_pagerank(names + ["lonely"], chain)
    for k in ref:
        assert abs(pr[k] - ref[k]) < 1e-9
