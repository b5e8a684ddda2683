"""Iterative graph algorithms on DataFrames of nodes and weighted edges.

Both algorithms run as a loop of DataFrame joins and aggregates, one Spark
job per few rounds; only a convergence figure (one number) returns to the
driver between rounds.  State is written as a working table in the session's
checkpoint folder every few rounds so that the lineage stays short and a lost executor
recomputes at most those rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import materialize



def undirected(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` with every edge in both directions."""
    return edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(node, component)``: each node labelled by the least node of its component.

    Min-label propagation with shortcutting: every round a node takes the
    least label among itself and its neighbours, then the label's own label
    (pointer jumping), which roughly halves the remaining distance per round.
    """
    both = materialize(undirected(edges).select("src", "dst"), "graph_edges")
    labels = materialize(nodes.select(F.col("node"), F.col("node").alias("label")), "graph_labels")
    for round_no in range(1, max_rounds + 1):
        seen = (both.join(labels.withColumnRenamed("node", "src"), "src")
                .select(F.col("dst").alias("node"), "label")
                .unionByName(labels)
                .groupBy("node").agg(F.min("label").alias("label")))
        jumped = (seen.join(seen.select(F.col("node").alias("label"), F.col("label").alias("hop")), "label", "left")
                  .select("node", F.least("label", F.coalesce("hop", "label")).alias("label")))
        updated = materialize(jumped, "graph_labels")
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components have not settled after {max_rounds} rounds")
    return labels.withColumnRenamed("label", "component")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 1000, rounds_per_stage: int = 10) -> DataFrame:
    """``(node, score)``: weighted PageRank of an undirected graph.

    A walker follows an edge with probability ``damping``, choosing among a
    node's edges in proportion to their weight, and otherwise (and always from
    a node without edges) jumps to a node chosen uniformly.  Scores sum to 1.

    Nodes without edges receive no flow, so they all share one score and
    their total mass follows a scalar recurrence kept on the driver.  A round
    then reads the previous scores once (flow along edges), so rounds are
    unrolled ``rounds_per_stage`` at a time between working tables, and the
    loop stops when the scores moved less than ``tol`` (L1) over those rounds.
    """
    both = undirected(edges)
    out = both.groupBy("src").agg(F.sum("weight").alias("out"))
    moves = materialize(both.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")),
                        "graph_moves")
    allnodes = materialize(nodes.select("node").distinct(), "graph_nodes")
    n = allnodes.count()
    if n == 0:
        return allnodes.select("node", F.lit(0.0).alias("score"))
    linked_nodes = materialize(moves.select(F.col("src").alias("node")).distinct(), "graph_linked")
    lonely = n - linked_nodes.count()
    teleport = (1.0 - damping) / n
    # Only linked nodes are carried: in an undirected graph each of them
    # receives flow, and every node without edges holds the same score ``base``.
    ranks = materialize(linked_nodes.select("node", F.lit(1.0 / n).alias("score")), "graph_ranks")
    base = 1.0 / n
    dangling = lonely / n
    done = 0
    while done < max_rounds:
        current, start_base = ranks, base
        for _ in range(rounds_per_stage):
            base = teleport + damping * dangling / n
            current = (moves.join(current.select(F.col("node").alias("src"), "score"), "src")
                       .groupBy("dst").agg(F.sum(F.col("score") * F.col("p")).alias("flow"))
                       .select(F.col("dst").alias("node"),
                               (F.lit(base) + F.lit(damping) * F.col("flow")).alias("score")))
            dangling = lonely * base
            done += 1
        current = materialize(current, "graph_ranks")
        moved = (current.join(ranks.withColumnRenamed("score", "old"), "node")
                 .agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0)
        delta = moved + lonely * abs(base - start_base)
        ranks = current
        if delta < tol:
            break
    isolated = allnodes.join(linked_nodes, "node", "left_anti").select("node", F.lit(base).alias("score"))
    return ranks.unionByName(isolated)
