"""Gradient-boosted trees with monotonic constraints, fitted on a bounded table and kept as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Nodes of all trees: inner nodes send a row left where its feature is at most the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of a feature matrix."""
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                small = rows[each, self.feature[node]] <= self.threshold[node]
                node = np.where(small, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, directions: list[int], trees: int = 60, depth: int = 4,
        rate: float = 0.2, bins: int = 64, penalty: float = 1.0, least: float = 1.0) -> Trees:
    """Fit boosted trees to 0/1 labels by second-order splits over quantile bins.

    ``directions`` has one entry per feature: 1 if the score may only rise with it, -1 if it may only
    fall, 0 if it is free.  ``least`` is the smallest sum of second derivatives a child may have.  With
    no rows the model answers 0.5; with one class it answers near that class.
    """
    n, width = rows.shape
    mean = min(max((labels.sum() + 0.5) / (n + 1), 1e-6), 1 - 1e-6)
    base = float(np.log(mean / (1 - mean)))
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.empty(0)
             for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)], 1) if n else np.empty((0, width), int)
    nodes: list[list[float]] = []
    roots = []
    total = np.full(n, base)

    def grow(members: np.ndarray, low: float, high: float, level: int) -> int:
        """Add the node of some rows, whose value must lie between the bounds, and all nodes below it."""
        g, h = gradient[members], curvature[members]
        weight = lambda a, b: np.clip(-a / (b + penalty), low, high)
        gain_of = lambda a, b, v: -(a * v + 0.5 * (b + penalty) * v * v)
        value = float(weight(g.sum(), h.sum()))
        here = len(nodes)
        nodes.append([0, np.inf, here, here, value * rate])
        if level == depth or not len(members):
            return here
        best = (1e-9, -1, 0, 0.0, 0.0)
        for f in range(width):
            if not len(edges[f]):
                continue
            size = len(edges[f]) + 1
            ga = np.cumsum(np.bincount(binned[members, f], g, size))[:-1]
            ha = np.cumsum(np.bincount(binned[members, f], h, size))[:-1]
            gb, hb = g.sum() - ga, h.sum() - ha
            va, vb = weight(ga, ha), weight(gb, hb)
            gain = gain_of(ga, ha, va) + gain_of(gb, hb, vb) - gain_of(g.sum(), h.sum(), value)
            allowed = (ha >= least) & (hb >= least) & (directions[f] * (vb - va) >= 0)
            k = int(np.argmax(np.where(allowed, gain, -np.inf)))
            if allowed[k] and gain[k] > best[0]:
                best = (gain[k], f, k, va[k], vb[k])
        _, f, k, va, vb = best
        if f < 0:
            return here
        small = binned[members, f] <= k
        middle = (va + vb) / 2
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
        (la, ha), (lb, hb) = bounds[directions[f]]
        left = grow(members[small], la, ha, level + 1)
        right = grow(members[~small], lb, hb, level + 1)
        nodes[here][:4] = [f, edges[f][k], left, right]
        return here

    for _ in range(trees if n else 0):
        chance = 1 / (1 + np.exp(-total))
        gradient, curvature = chance - labels, chance * (1 - chance)
        root = grow(np.arange(n), -np.inf, np.inf, 0)
        roots.append(root)
        one = _as_trees(nodes, [root], depth, 0.0)
        score = one.score(rows)
        total += np.log(score / (1 - score))
    return _as_trees(nodes, roots, depth, base if n else 0.0)


def _as_trees(nodes: list[list[float]], roots: list[int], depth: int, base: float) -> Trees:
    table = np.array(nodes, float).reshape(-1, 5)
    return Trees(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int),
                 table[:, 4], np.array(roots, int), depth, base)
