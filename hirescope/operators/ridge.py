"""Ridge regression over sets of traits, with one number for each of any number of traits.

The traits' numbers are rows of a table, not a vector on the driver, and conjugate gradients find the exact solution:
each round joins them to the rows that have the traits and sums the answers up again.  All joins are sort-merge
joins: a table sent to every task would pass through the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirescope.session import materialize

MAX_ROUNDS = 1000


def ridge_effects(rows: DataFrame, penalty: float, tolerance: float = 1e-8) -> DataFrame:
    """``(trait, rows, effect)`` for ``rows`` (row, value, traits), traits being distinct within a row.

    A row's value is modelled as a constant plus the effects of its traits.  The result minimises the squared errors
    plus ``penalty`` (above 0) times the squared effects; the constant is free.  Rounds end once the gradient has
    shrunk to ``tolerance`` of its first length.
    """
    rows = materialize(rows, "ridge-rows")
    size, mean = rows.agg(F.count("*"), F.avg("value")).first()
    held = rows.select("row", (F.col("value") - F.lit(mean or 0.0)).alias("value"), F.explode("traits").alias("trait"))
    sums = materialize(held.groupBy("trait").agg(F.count("*").alias("rows"), F.sum("value").alias("left"))
                       .withColumn("id", F.monotonically_increasing_id()), "ridge-traits")
    links = materialize(held.select("row", "trait").join(sums.select("trait", "id").hint("merge"), "trait").select("row", "id"), "ridge-links")

    # The constant is taken out by centring, which leaves this much of a trait's own square.
    scale = F.col("rows") * (1 - F.col("rows") / F.lit(max(size, 1))) + penalty
    state = sums.select("id", "rows", F.lit(0.0).alias("effect"), "left", (F.col("left") / scale).alias("step"))
    first = None
    # The sum over all rows of their traits' steps, kept up from the traits alone.
    total = state.agg(F.sum(F.col("rows") * F.col("step"))).first()[0] or 0.0
    for _ in range(MAX_ROUNDS):
        reached = links.join(state.select("id", "step").hint("merge"), "id").groupBy("row").agg(
            (F.sum("step") - total / max(size, 1)).alias("reached"), F.collect_list("id").alias("ids"))
        answer = reached.select("reached", F.explode("ids").alias("id")).groupBy("id").agg(F.sum("reached").alias("answer"))
        state = materialize(state.join(answer.hint("merge"), "id").withColumn("answer", F.col("answer") + penalty * F.col("step")), "ridge-round")
        now, along, across, beyond, total_left, total_answer = state.agg(
            F.sum(F.col("left") ** 2 / scale), F.sum(F.col("step") * F.col("answer")),
            F.sum(F.col("left") * F.col("answer") / scale), F.sum(F.col("answer") ** 2 / scale),
            F.sum(F.col("rows") * F.col("left") / scale), F.sum(F.col("rows") * F.col("answer") / scale)).first()
        first = first or now
        if not now or now <= first * tolerance ** 2:
            return state.join(sums.select("id", "trait").hint("merge"), "id").select("trait", "rows", "effect")
        length = now / along
        turn = max(now - 2 * length * across + length ** 2 * beyond, 0.0) / now
        total = total_left - length * total_answer + turn * total
        left = F.col("left") - length * F.col("answer")
        state = state.select("id", "rows", (F.col("effect") + length * F.col("step")).alias("effect"), left.alias("left"),
                             (left / scale + turn * F.col("step")).alias("step"))
    raise RuntimeError(f"no solution within {MAX_ROUNDS} rounds")
