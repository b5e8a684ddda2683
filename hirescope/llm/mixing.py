"""Mixing overlapping sources to target weights, with documents repeated where a source is too small.

Documents are first summed by the set of sources that they belong to.  A minimum-cost flow over these sums
routes words to the sources' quotas; each further repetition of a document costs more than the one before.
Which documents serve the last, partial repetition is settled by a seeded hash.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window, functions as F

from hirescope.session import materialize

REPEAT_COSTS = (0, 1, 3)
MAX_PATTERNS = 100_000
WORD_BREAK = "[ \\t-\\r]+"


def word_count(text):
    """Number of words between spaces, tabs and line breaks; 0 for a null."""
    return F.coalesce(F.size(F.filter(F.split(text, WORD_BREAK), lambda w: w != "")), F.lit(0)).cast("long")


def share_quotas(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Split the sum of all sizes by weight, none above ``most`` times its size; the rest share any excess."""
    quotas, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            quotas[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(quotas[i] for i in full)
        free -= full
    return quotas


def route(patterns: list[tuple[list[int], int]], quotas: list[int], costs: tuple[int, ...] = REPEAT_COSTS) -> list[int]:
    """Words to take from each pattern so that the quotas fill as far as they can at the least repetition cost.

    A pattern is the list of its sources and the words of its documents; ``costs`` has one entry for each
    time that a document may be taken.  Successive shortest paths over arcs (to, capacity, cost, reverse).
    """
    n, sink = len(patterns), len(patterns) + len(quotas) + 1
    arcs: list[list[list[int]]] = [[] for _ in range(sink + 1)]

    def connect(a: int, b: int, capacity: int, cost: int) -> None:
        arcs[a].append([b, capacity, cost, len(arcs[b])])
        arcs[b].append([a, 0, -cost, len(arcs[a]) - 1])

    for p, (sources, size) in enumerate(patterns):
        for cost in costs:
            connect(0, p + 1, size, cost)
        for s in sources:
            connect(p + 1, n + 1 + s, size * len(costs), 0)
    for s, quota in enumerate(quotas):
        connect(n + 1 + s, sink, quota, 0)
    height = [0] * (sink + 1)
    while True:
        far, came = [float("inf")] * (sink + 1), [None] * (sink + 1)
        far[0], queue = 0, [(0, 0)]
        while queue:
            d, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for k, (b, capacity, cost, _) in enumerate(arcs[a]):
                if capacity and d + cost + height[a] - height[b] < far[b]:
                    far[b], came[b] = d + cost + height[a] - height[b], (a, k)
                    heapq.heappush(queue, (far[b], b))
        if came[sink] is None:
            break
        height = [h + min(f, far[sink]) for h, f in zip(height, far)]
        path, b = [], sink
        while b:
            a, k = came[b]
            path.append(arcs[a][k])
            b = a
        flow = min(arc[1] for arc in path)
        for arc in path:
            arc[1] -= flow
            arcs[arc[0]][arc[3]][1] += flow
    # What an entry arc carries stands on its reverse arc.
    return [sum(arc[1] for arc in arcs[p + 1] if arc[0] == 0) for p in range(n)]


def mix_documents(docs: DataFrame, quotas: dict[str | None, float], seed: int = 0) -> DataFrame:
    """How often each document is taken so that every source comes near its quota of words.

    ``docs`` has doc_id, size (words) and sources, the array of sources of which the document counts for
    any one.  Adds ``repeats``, from 0 to 3, to all columns of ``docs``.  Whole documents are taken, in the order
    of a seeded hash, and one more document closes what gap is left.  The same rows and seed give the same
    mix, and repeated rows are taken alike.  The sums by set of sources go through the driver, at most
    ``MAX_PATTERNS`` of them.
    """
    spark, columns = docs.sparkSession, docs.columns
    every = docs.withColumns({
        "pattern": F.to_json(F.sort_array(F.array_distinct("sources"))),
        "place": F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 1)})
    docs = materialize(every.select("doc_id", "size", "sources", "pattern", "place"), "mixing-sizes")
    sums = docs.groupBy("pattern").agg(F.sum("size").alias("size"), F.first("sources").alias("sources")).limit(MAX_PATTERNS + 1).collect()
    if len(sums) > MAX_PATTERNS:
        raise ValueError(f"documents belong to over {MAX_PATTERNS} different sets of sources")
    names = {name: i for i, name in enumerate(quotas)}
    taken = route([([names[s] for s in set(r.sources) if s in names], r["size"]) for r in sums],
                  [round(q) for q in quotas.values()])
    plan = spark.createDataFrame(
        [(r.pattern, t // r["size"] if r["size"] else 0, t % r["size"] if r["size"] else 0) for r, t in zip(sums, taken)],
        "pattern string, whole long, rest long")
    # The last repetition takes the documents up to some place in hash order.  That place lies in the first
    # of 65536 equal ranges whose running sum passes the rest, and only this range is looked at one by one.
    sized = docs.join(F.broadcast(plan.where("rest > 0")), "pattern").where("size > 0")
    band = F.shiftright("place", 47)
    running = F.sum("size").over(Window.partitionBy("pattern").orderBy("band"))
    edge = (sized.groupBy("pattern", "rest", band.alias("band")).agg(F.sum("size").alias("size"))
            .withColumn("until", running).where("until > rest and until - size <= rest")
            .select("pattern", "band", (F.col("rest") - F.col("until") + F.col("size")).alias("room")))
    edge = materialize(edge, "mixing-edges")
    inside = F.sum("size").over(Window.partitionBy("pattern").orderBy("place", "doc_id"))
    last = (sized.withColumn("band", band).join(F.broadcast(edge), ["pattern", "band"]).withColumn("until", inside)
            .groupBy("pattern").agg(F.max(F.when(F.col("until") <= F.col("room"), F.col("place"))).alias("place"),
                                    F.max(F.when(F.col("until") <= F.col("room"), F.col("until"))).alias("used")))
    cut = materialize(edge.join(last, "pattern").select(
        "pattern", F.coalesce("place", F.shiftleft("band", 47) - 1).alias("cut"),
        (F.col("room") - F.coalesce("used", F.lit(0))).alias("gap")), "mixing-cuts")
    apart = F.struct(F.abs(F.col("size") - F.col("gap")).alias("apart"), F.col("place").alias("place"))
    closing = (sized.join(F.broadcast(cut), "pattern").where("place > cut and size < 2 * gap")
               .groupBy("pattern").agg(F.min(apart)["place"].alias("extra")))
    plan = plan.join(cut, "pattern", "left").join(closing, "pattern", "left")
    more = (F.col("rest") > 0) & ((F.col("place") <= F.col("cut")) | (F.col("place") == F.col("extra")))
    repeats = F.col("whole") + F.coalesce(more, F.lit(False)).cast("long")
    return every.join(F.broadcast(materialize(plan, "mixing-plan")), "pattern").select(*columns, repeats.alias("repeats"))


def mix_by_source(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """Mix all ``docs`` (doc_id, text, source) to as many words as they have, sources sharing them by weight.

    Sources in order of their code points, null last, take the weights in turn.  A source's target is at
    most three times its size; the excess is shared again by weight.  ``taken`` is the number of words that
    the mix takes from a document, repeats included; null and blank texts have none.  ``row`` holds the
    whole row of ``docs``.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    sums = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(sums) > MAX_PATTERNS:
        raise ValueError(f"documents have over {MAX_PATTERNS} sources")
    sums.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = share_quotas([r["size"] for r in sums], [weights[i % len(weights)] for i in range(len(sums))])
    mixed = mix_documents(sized.withColumn("sources", F.array("source")), {r.source: t for r, t in zip(sums, targets)}, seed)
    table = docs.sparkSession.createDataFrame(
        [(r.source, r["size"], t) for r, t in zip(sums, targets)], "name string, source_size long, target double")
    return (mixed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats", "row"))


def mixed_rows(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_by_source`` takes it."""
    mixed = mix_by_source(docs, weights, seed).where("repeats > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))).select("row.*")
