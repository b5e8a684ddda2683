"""The most similar sets of every set, without comparing all pairs.

Sets are put into several orders.  Each order draws a random number for every item and sorts the sets by their items'
numbers, the least first: like words in a dictionary, sets that share many items often stand close together.  A set
is compared with its nearest neighbours in each order only, so the work per set is the same however common an item
is, and no item is ever a join key.  Similarities of the pairs compared are exact; a very similar set is missed only
if it is far away in all orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ORDERS, REACH = 24, 30
ROWS_PER_TASK = 200_000


def _neighbours(numbers: pa.ListArray, k: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sets in order: places of a set and of one of its ``k`` most similar neighbours, and their similarity."""
    size = np.diff(numbers.offsets.to_numpy())
    n = len(size)
    item = numbers.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(n), size)
    by_item = np.lexsort((row, item))
    item, row = item[by_item], row[by_item]
    # Two sets at a distance d share as many items as there are pairs of entries of one item d rows apart.
    shared = np.zeros(n * (reach + 1), np.int64)
    for step in range(1, min(reach, len(row) - 1) + 1):
        apart = row[step:] - row[:-step]
        pair = (item[step:] == item[:-step]) & (apart <= reach)
        if not pair.any():
            break
        shared += np.bincount(row[:-step][pair] * (reach + 1) + apart[pair], minlength=len(shared))
    shared = shared.reshape(n, reach + 1)
    likeness = np.zeros((n, 2 * reach + 1))
    for d in range(1, min(reach, n - 1) + 1):
        both = size[:-d] + size[d:] - shared[:-d, d]
        likeness[:-d, reach + d] = likeness[d:, reach - d] = shared[:-d, d] / np.maximum(both, 1)
    best = np.argpartition(-likeness, min(k, 2 * reach) - 1, axis=1)[:, :k]
    found = np.take_along_axis(likeness, best, 1)
    at, which = np.nonzero(found)
    return at, at + best[at, which] - reach, found[at, which]


def similar_sets(sets: DataFrame, k: int = 10, orders: int = ORDERS, reach: int = REACH) -> DataFrame:
    """Up to ``k`` other sets that share an item with each of ``sets`` (name, items), most similar first.

    ``items`` must be distinct arrays of distinct strings, and ``name`` a distinct integer.  Returns name and
    similar, an array of (likeness, name).  Likeness is the number of shared items by the number of all.
    """
    # Few bytes make much work here, so tasks are sized by their rows.
    tasks = max(sets.sparkSession.sparkContext.defaultParallelism, sets.count() * orders // ROWS_PER_TASK)
    numbers = F.array_sort(F.transform("items", lambda item: F.xxhash64(item, "order")))
    ordered = (sets.withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(orders)))).select("order", numbers.alias("numbers"), "name")
               .repartitionByRange(tasks, "order", "numbers").sortWithinPartitions("order", "numbers"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            # The last rows of a batch are compared again with the first ones of the next.
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            held = table.slice(max(len(table) - reach, 0)).to_batches()[0] if len(table) else None
            if len(table) < 2:
                continue
            name = table["name"].chunk(0)
            numbers = table["numbers"].chunk(0)
            at, other, likeness = _neighbours(pa.ListArray.from_arrays(numbers.offsets, numbers.values), k, reach)
            yield pa.RecordBatch.from_arrays([name.take(pa.array(at)), name.take(pa.array(other)), pa.array(likeness)], ["name", "other", "likeness"])

    pairs = ordered.mapInArrow(compare, "name long, other long, likeness double").where("name != other")
    # A set has k neighbours from each order, or twice that where batches meet.
    found = pairs.groupBy("name").agg(F.collect_set(F.struct((-F.col("likeness")).alias("apart"), "other")).alias("found"))
    nearest = F.slice(F.array_sort("found"), 1, k)
    return found.select("name", F.transform(nearest, lambda f: F.struct((-f["apart"]).alias("likeness"), f["other"].alias("name"))).alias("similar"))
