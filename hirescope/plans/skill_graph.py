"""The skill graph: raw skills linked by how often postings ask for them together.

Nodes are the distinct non-empty raw tokens of the wide table.  Two skills
are linked when at least ``min_weight`` wide rows list both; the edge weight
is that number of rows.  Families of skills are the graph's connected
components, and a skill's centrality is its weighted PageRank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.graph import connected_components, pagerank
from hirescope.plans.profiles import distinct_skill_sets, skill_pairs

MIN_WEIGHT = 5


def skill_graph(wide: DataFrame, min_weight: int = MIN_WEIGHT, sets: DataFrame | None = None):
    """``(nodes, edges)``: ``nodes(node)`` and ``edges(src, dst, weight)`` with src < dst.

    ``sets`` may supply the weighted token sets ``(skills, rows)`` directly
    (non-empty tokens only); otherwise they are taken from ``wide``.
    """
    if sets is None:
        sets = distinct_skill_sets(wide, keep_empty=False)
    nodes = sets.select(F.explode("skills").alias("node")).distinct()
    edges = (skill_pairs(sets).where(F.col("together") >= min_weight)
             .select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"),
                     F.col("together").cast("double").alias("weight")))
    return nodes, edges


def skill_graph_components(wide: DataFrame | None, min_weight: int = MIN_WEIGHT,
                           sets: DataFrame | None = None) -> DataFrame:
    """``(skill, component)``: component named by its least skill by code point."""
    nodes, edges = skill_graph(wide, min_weight, sets)
    return connected_components(nodes, edges).select(F.col("node").alias("skill"), "component")


def skill_pagerank(wide: DataFrame | None, min_weight: int = MIN_WEIGHT, damping: float = 0.85,
                   sets: DataFrame | None = None) -> DataFrame:
    """``(skill, score)``: weighted PageRank of every skill; scores sum to 1."""
    nodes, edges = skill_graph(wide, min_weight, sets)
    return pagerank(nodes, edges, damping).select(F.col("node").alias("skill"), "score")
