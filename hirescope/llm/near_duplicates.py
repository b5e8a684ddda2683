"""Near-duplicate documents: banded MinHash candidates, pruned by posterior similarity and verified exactly.

Documents with equal shingle sets count as one set.  Sets that share a band of their signatures, directly or
through others, form a family.  Within a family, signatures are compared a batch at a time: a pair is
dropped once the chance that it is similar enough, given the matches so far, falls below a chosen miss
probability.  The pairs that survive are verified on their full shingle sets.  A set is no longer compared
with those already connected to it, so large groups of copies need few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hirescope.llm import bytetext
from hirescope.llm.components import connected_components
from hirescope.session import materialize

SHINGLE, BANDS, ROWS, BATCH = 5, 24, 4, 16
LEAST_PERCENT = 75
MISS = 1e-5
# Shingles of one block of a family: what a task holds at a time.
BLOCK_SHINGLES = 2_000_000
# Size of the filter that every task gets to tell which texts may have a family.  Its rows just fit 8 MB, beyond
# which Spark doubles the memory of a broadcast table.
FILTER_BITS = 60_000_000
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _least_matches(size: int, least: float, miss: float) -> int:
    """Fewest matches in ``size`` hashes with which a pair is similar enough with a chance over ``miss``.

    With all similarities equally likely beforehand, that chance is a sum of binomial terms.
    """
    total = 0.0
    for k in range(size + 1):
        total += comb(size + 1, k) * least**k * (1 - least) ** (size + 1 - k)
        if total >= miss:
            return k
    return size


NEEDED = [_least_matches(n, LEAST_PERCENT / 100, MISS) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For row ranges of a text column: number of rows, and every shingle's hash and row, in row order."""
    data, offsets = bytetext.text_bytes(column)
    for a, b in bytetext.blocks(offsets):
        _, _, word, row = bytetext.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower=True)
        yield b - a, *bytetext.shingles(word, row, SHINGLE)


def _set_keys(rows: int, value: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set of values, and a hash of the set that does not depend on order."""
    value, row = bytetext.distinct(value, row)
    order = np.argsort(row, kind="stable")
    value, row = value[order], row[order]
    size, key = np.bincount(row, minlength=rows), np.zeros(rows, np.uint64)
    if len(row):
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        key[row[first]] = np.add.reduceat(bytetext.mix(value ^ np.uint64(0x5851F42D4C957F2D)), first)
    return size, bytetext.mix(key + size.astype(np.uint64)).view(np.int64)


def signatures(rows: int, value: np.ndarray, row: np.ndarray) -> np.ndarray:
    """MinHash signature of every row, from hashes in row order; a row without any has zeros."""
    out = np.zeros((rows, BANDS * ROWS), np.uint64)
    if len(row):
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        for k, factor in enumerate(_FACTORS):
            out[row[first], k] = np.minimum.reduceat(value * factor, first)
    return out


def _describe(docs: DataFrame) -> DataFrame:
    """Set key, set size and band keys of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows, value, row in shingle_sets(batch.column("text")):
                size, key = _set_keys(rows, value, row)
                signature = signatures(rows, value, row).reshape(rows, BANDS, ROWS)
                band = np.zeros((rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    band = bytetext.mix(band * np.uint64(0x2545F4914F6CDD1D) + signature[:, :, k])
                lists = pa.ListArray.from_arrays(np.arange(0, rows * BANDS + 1, BANDS, dtype=np.int32), pa.array(band.view(np.int64).reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, rows), batch.column("row_id").slice(at, rows), pa.array(key),
                     pa.array(size.astype(np.int64)), lists], ["doc_id", "row_id", "set_key", "n_shingles", "bands"])
                at += rows

    return docs.mapInArrow(describe, "doc_id long, row_id long, set_key long, n_shingles long, bands array<long>")


def _sift(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_id`` may stand in ``wanted``: all that do and, by chance, some others.

    One bit for each hash value fits every task at any number of rows, where the ids themselves do not.  Others
    pass at about the ratio of wanted rows to ``FILTER_BITS``, so a join still has to follow.
    """
    place = F.pmod("row_id", F.lit(FILTER_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = (wanted.select(bucket.alias("bucket"), bit.alias("bit")).repartition("bucket")
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substr("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(bits), (bucket == F.col("bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def _load_sets(docs: DataFrame) -> DataFrame:
    """Signature and sorted shingle hashes of every document, as bytes."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, value, row in shingle_sets(batch.column("text")):
                _, key = _set_keys(rows, value, row)
                signature = (signatures(rows, value, row) >> np.uint64(48)).astype(np.uint16)
                bounds = np.searchsorted(row, np.arange(rows + 1))
                sets = [np.unique(value[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array([s.tobytes() for s in signature], pa.binary()), pa.array(sets, pa.binary())],
                    ["set_key", "signature", "shingles"])

    return docs.mapInArrow(load, "set_key long, signature binary, shingles binary")


class Sets:
    """Signatures and shingle sets of some rows, to compare one of them with many."""

    def __init__(self, signature: list[bytes], shingles: list[bytes]):
        self.signature = np.frombuffer(b"".join(signature), np.uint16).reshape(-1, BANDS * ROWS)
        self.sets = [np.frombuffer(s, np.uint64) for s in shingles]
        self.size = np.array([len(s) for s in self.sets], np.int64)

    def linked(self, signature: np.ndarray, own: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` whose similarity to the given set reaches ``LEAST_PERCENT``."""
        small, large = np.minimum(self.size[others], len(own)), np.maximum(self.size[others], len(own))
        others = others[100 * small >= LEAST_PERCENT * large]
        matches = np.zeros(len(others), np.int64)
        for k, needed in enumerate(NEEDED):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (self.signature[others, part] == signature[part]).sum(1)
            alive = matches >= needed
            others, matches = others[alive], matches[alive]
        if not len(others):
            return others
        size = self.size[others]
        every = np.concatenate([self.sets[i] for i in others])
        found = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
        shared = np.add.reduceat(found.astype(np.int64), np.cumsum(size) - size)
        return others[100 * shared >= LEAST_PERCENT * (size + len(own) - shared)]


LINKS = "a long, b long"


def _link_block(table: pa.Table) -> pa.Table:
    """Link every set of one block of a family to the first set that a chain of similar ones leads to.

    ``whole`` tells that the block is all of its family, so that these links are its components.
    """
    sets = Sets(table["signature"].to_pylist(), table["shingles"].to_pylist())
    key, rest = table["set_key"].to_numpy(), np.arange(table.num_rows)
    root = rest.copy()
    while len(rest):
        first, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = sets.linked(sets.signature[one], sets.sets[one], rest)
            if len(near):
                root[near] = first
                reached += near.tolist()
                rest = rest[~np.isin(rest, near)]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": key[linked], "b": key[root[linked]], "whole": table["blocks"].to_numpy()[linked] == 1})


def _link_asked(table: pa.Table) -> pa.Table:
    """Links from each asked set to the other components that it is similar to, one for each component."""
    sets = Sets(table["signature"].to_pylist(), table["shingles"].to_pylist())
    key, component, asked = (table[c].to_numpy(zero_copy_only=False) for c in ("set_key", "component", "asked"))
    stored, links = np.flatnonzero(~asked), []
    for one in np.flatnonzero(asked):
        near = sets.linked(sets.signature[one], sets.sets[one], stored[component[stored] != component[one]])
        links += [(key[one], key[i]) for i in near[np.unique(component[near], return_index=True)[1]]]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _ask(members: DataFrame, asked: DataFrame) -> DataFrame:
    """Compare the ``asked`` members with every block of their families, both in parts that fit a task."""
    parts = asked.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("set_key", F.lit(1)), "parts")
    span = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["family", "block", "part", "set_key", "component", "signature", "shingles"]
    stored = members.join(parts, "family").withColumn("part", span("parts")).select(*columns, F.lit(False).alias("asked"))
    asking = asked.drop("block").join(parts, "family").withColumn("part", part).withColumn("block", span("blocks"))
    return (stored.unionByName(asking.select(*columns, F.lit(True).alias("asked")))
            .groupBy("family", "block", "part").applyInArrow(_link_asked, LINKS))


def _link_large_families(members: DataFrame, links: DataFrame, pivots: int = 32) -> DataFrame:
    """All links of families of several blocks, given those within blocks.

    A few members of each family's largest component are compared with all blocks first, which joins what
    the blocks hold of that component.  Then every set outside of it is compared with all blocks: a missing
    link has at least one end there.
    """
    def labelled() -> DataFrame:
        found = connected_components(links).withColumnRenamed("node", "set_key")
        rows = members.join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
        sizes = rows.groupBy("family", "component").agg(F.count("*").alias("n"))
        main = sizes.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
        return materialize(rows.join(main, "family"), "duplicate-families")

    rows = labelled()
    few = rows.where("component = main").groupBy("family").agg(F.expr(f"slice(sort_array(collect_set(pmod(xxhash64(set_key), 65536))), 1, {pivots})").alias("chosen"))
    chosen = rows.where("component = main").join(few, "family").where("array_contains(chosen, pmod(xxhash64(set_key), 65536))").drop("chosen")
    links = materialize(links.unionByName(_ask(rows, chosen)), "duplicate-links")
    rows = labelled()
    return materialize(links.unionByName(_ask(rows, rows.where("component != main"))), "duplicate-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every row of ``docs`` (doc_id, text) under links of similarity 0.75 or more.

    ``component_id`` is the least doc_id that a chain of links reaches, ``kept`` whether it is the row's own.
    Texts with fewer than five words are one shingle.  Null and blank texts have none and stand alone.
    ``row_id`` is the hash of doc_id and text.  Repeated rows share their component, and rows without doc_id are kept only if nothing else is linked.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), "text")
    described = materialize(_describe(docs), "duplicate-sets")
    whole = described.where("n_shingles > 0")
    sets = whole.groupBy("set_key").agg(F.min("row_id").alias("row_id"), F.first("n_shingles").alias("n_shingles"))
    buckets = whole.select("set_key", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b")).where("a < b")
    families = connected_components(buckets.join(shared.select("bucket", "a"), "bucket").select("a", F.col("set_key").alias("b")))
    families = materialize(families.select(F.col("node").alias("set_key"), F.col("component").alias("family")).join(sets, "set_key"), "duplicate-families")
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = families.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
    # Repeated rows share their row_id; one of them is enough, as each set must be loaded once.
    # They are dropped after the join, so that only texts with a family are sorted for it.
    texts = _sift(docs, families).join(families.select("row_id"), "row_id").dropDuplicates(["row_id"]).select("text")
    members = materialize(_load_sets(texts).join(members.drop("row_id"), "set_key"), "duplicate-members")
    links = materialize(members.groupBy("family", "block").applyInArrow(_link_block, LINKS + ", whole boolean"), "duplicate-links")
    roots = links.where("whole").select(F.col("a").alias("set_key"), F.col("b").alias("root"))
    large = members.where("blocks > 1")
    if not large.isEmpty():
        found = connected_components(_link_large_families(large, links.where("not whole").select("a", "b")))
        roots = roots.unionByName(found.select(F.col("node").alias("set_key"), F.col("component").alias("root")))
    ids = described.select("doc_id", "row_id", "n_shingles", "set_key").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    least = ids.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return (ids.join(least, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"), "row_id")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one for each, with all their columns.

    Null and blank texts are no duplicates of each other.  Of repeated rows one stays.
    """
    kept = near_duplicates(docs).where("kept").select("row_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_id")).join(kept, "row_id")
    number = F.row_number().over(Window.partitionBy("row_id").orderBy("row_id"))
    return rows.withColumn("number", number).where("number = 1").select("row.*")
