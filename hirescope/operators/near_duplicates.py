"""Near-duplicate advert texts: MinHash buckets, leaders and exact verification.

Each link's texts become a set of word 5-shingles (words are maximal runs of
non-white-space, lower-cased), stored as sorted 32-bit hashes.  A MinHash signature
of ``BANDS * ROWS`` values is cut into bands; links whose band values agree
share a bucket.  With 20 bands of 5 rows, a pair with Jaccard similarity 0.9
shares a bucket with probability above 0.99999998.

Candidates are never formed as all pairs of a bucket.  First every link is
compared with the least link of each of its buckets, and the least one with
similarity >= ``tight`` becomes its leader; a link without any leads itself.
Then it is compared with the leaders of the other links in its buckets, as far as
they are smaller than the least near copy found so far.  Jaccard distance is a metric, so where two links
have a similarity of 0.9, the leader of one (``tight`` = 0.8) has at least 0.7
(``accept``) with the other: no such link is ever skipped, and each link ends with the
least one or a smaller near copy.  A family of copies has few leaders however many
links it has, so the work grows with the number of links, in a fixed number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import materialize

SHINGLE_WORDS = 5
BANDS = 20
ROWS = 5
ACCEPT = 0.7
TIGHT = 0.8
WORD_GAP = r"(?U)\s+"
# Shingles hashed at a time, to bound a task's memory.
BLOCK = 1 << 20


def link_texts(summaries: DataFrame) -> DataFrame:
    """``(job_link, job_summary)``: distinct non-empty texts with a link."""
    return (summaries.where(F.col("job_link").isNotNull() & F.col("job_summary").isNotNull()
                            & (F.col("job_summary") != ""))
            .select("job_link", "job_summary").dropDuplicates())


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(job_link, k1, k2, shingles)`` from word hashes: a text's distinct shingles as sorted unsigned 32-bit integers."""
    factors = np.random.default_rng(3).integers(1, 2**63, size=SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        words = batch.column("words")
        found = []
        for row in range(len(words)):
            hashes = words[row].values.to_numpy().view(np.uint64)
            n = max(len(hashes) - SHINGLE_WORDS + 1, 0)
            found.append(np.unique((_mix(sum(hashes[i:i + n] * factors[i] for i in range(SHINGLE_WORDS))) >> np.uint64(32))
                                   .astype(np.uint32)).tobytes())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("job_link", "k1", "k2")), pa.array(found, pa.binary())],
                                         ["job_link", "k1", "k2", "shingles"])


def _signed(bands: int, rows: int, seed: int):
    """Joins the texts of each link, which follow one another, and adds the link's buckets, one for each band."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(1, 2**63, size=(bands * rows, 1), dtype=np.uint64) | np.uint64(1)
    shifts = rng.integers(0, 2**63, size=(bands * rows, 1), dtype=np.uint64)
    places = rng.integers(1, 2**63, size=(bands, rows), dtype=np.uint64) | np.uint64(1)

    def buckets(shingles: np.ndarray) -> np.ndarray:
        least = np.full(bands * rows, 2**64 - 1, np.uint64)
        hashes = _mix(shingles.astype(np.uint64) + np.uint64(1))
        for at in range(0, len(hashes), BLOCK // (bands * rows)):
            least = np.minimum(least, (hashes[at:at + BLOCK // (bands * rows)] * factors + shifts).min(axis=1))
        keys = (_mix(least).reshape(bands, rows) * places).sum(axis=1, dtype=np.uint64)
        return _mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)

    def record(links: list[str], sets: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate([buckets(s) for s in sets])
        ends = np.arange(0, len(keys) + 1, bands, dtype=np.int32)
        return pa.RecordBatch.from_arrays([pa.array(links, pa.string()), pa.array([s.tobytes() for s in sets], pa.binary()),
                                           pa.ListArray.from_arrays(ends, pa.array(keys))], ["job_link", "shingles", "buckets"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, parts, links, sets = None, [], [], []
        for batch in batches:
            for name, shingles in zip(batch.column("job_link").to_pylist(), batch.column("shingles")):
                if name != link and parts:
                    links.append(link)
                    sets.append(parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts)))
                    parts = []
                link = name
                parts.append(np.frombuffer(shingles.as_py(), np.uint32))
                if len(parts) > 64:
                    parts = [np.unique(np.concatenate(parts))]
            if links:
                yield record(links, sets)
                links, sets = [], []
        if parts:
            yield record([link], [np.unique(np.concatenate(parts))])
    return run


def text_shingles(texts: DataFrame) -> DataFrame:
    """``(job_link, k1, k2, shingles)`` for each of ``texts``: two hashes of the whole text and its shingles.

    Texts of fewer than five words have none.  The texts are split into words once and not stored.
    """
    words = F.transform(F.filter(F.split(F.lower("job_summary"), WORD_GAP), lambda w: w != ""), lambda w: F.xxhash64(w))
    keys = [F.xxhash64(F.lit(i), "job_summary").alias(f"k{i}") for i in (1, 2)]
    hashed = texts.select("job_link", *keys, words.alias("words")).mapInArrow(
        _shingles, "job_link string, k1 bigint, k2 bigint, shingles binary")
    return materialize(hashed, "near_dup_shingles")


def shingle_sets(hashed: DataFrame, bands: int = BANDS, rows: int = ROWS, seed: int = 7) -> DataFrame:
    """``(id, job_link, shingles, buckets)`` for each link of ``hashed`` (job_link, shingles), whose texts have shingles.

    Ids ascend with the links by code point.
    """
    ordered = hashed.select("job_link", "shingles").repartitionByRange("job_link").sortWithinPartitions("job_link")
    signed = ordered.mapInArrow(_signed(bands, rows, seed), "job_link string, shingles binary, buckets array<bigint>")
    return materialize(signed.withColumn("id", F.monotonically_increasing_id()), "near_dup_sets")


def _likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sims = []
        for a, b in zip(batch.column("shingles"), batch.column("others")):
            a, b = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
            both = np.sort(np.concatenate([a, b]))
            shared = np.count_nonzero(both[1:] == both[:-1])
            sims.append(shared / (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("other"), pa.array(sims, pa.float64())], ["id", "other", "sim"])


def jaccard(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(id, other, sim)``: exact Jaccard similarity of the shingle sets of ``pairs`` (id, other).

    One link may be the other of a great many; its pairs are split over several tasks where they outgrow one.
    """
    own = pairs.join(sets.select("id", "shingles").hint("merge"), "id")
    others = sets.select(F.col("id").alias("other"), F.col("shingles").alias("others"))
    return own.join(others.hint("merge"), "other").select("id", "other", "shingles", "others").mapInArrow(
        _likeness, "id bigint, other bigint, sim double")


def near_pairs(sets: DataFrame, accept: float, tight: float) -> DataFrame:
    """``(id, other)``: smaller near copies of links, among them the least one that each must have."""
    members = materialize(sets.select("id", F.explode("buckets").alias("bucket")), "near_dup_buckets")
    least = members.groupBy("bucket").agg(F.min("id").alias("other"), F.count("*").alias("m")).where("m > 1").drop("m")
    firsts = materialize(members.join(least.hint("merge"), "bucket").where("other < id").groupBy("id")
                         .agg(F.array_sort(F.collect_set("other")).alias("others")), "near_dup_firsts")
    # Nearly always the least of them is near enough, and the others need no comparison.
    close = materialize(jaccard(firsts.select("id", F.col("others")[0].alias("other")), sets), "near_dup_round")
    rest = firsts.join(close.where(F.col("sim") >= tight).select("id").hint("merge"), "id", "left_anti")
    further = rest.select("id", F.explode(F.slice("others", 2, BANDS)).alias("other"))
    close = close.unionByName(materialize(jaccard(further, sets), "near_dup_round"))

    # A link needs no comparison with leaders above the least near copy that it has already.
    led = close.where(F.col("sim") >= accept).groupBy("id").agg(
        F.min(F.when(F.col("sim") >= tight, F.col("other"))).alias("leader"), F.min("other").alias("target"))
    led = materialize(sets.select("id", "buckets").join(led.hint("merge"), "id", "left")
                      .select("id", F.coalesce("leader", "id").alias("leader"), F.coalesce("target", "id").alias("target"),
                              F.explode("buckets").alias("bucket")), "near_dup_leaders")
    several = led.groupBy("bucket").agg(F.min("leader").alias("lo"), F.max("target").alias("hi")).where("lo < hi").select("bucket")
    led = materialize(led.join(several.hint("merge"), "bucket", "left_semi"), "near_dup_leaders")
    leaders = led.select("bucket", F.col("leader").alias("other")).distinct()
    pairs = led.join(leaders.hint("merge"), "bucket").where("other < target").select("id", "other").distinct()
    pairs = pairs.join(close.select("id", "other").hint("merge"), ["id", "other"], "left_anti")
    close = close.unionByName(materialize(jaccard(pairs, sets), "near_dup_round"))
    return close.where(F.col("sim") >= accept).select("id", "other")


def near_duplicate_targets(summaries: DataFrame, accept: float = ACCEPT, tight: float = TIGHT) -> DataFrame:
    """``(job_link, dup_of)``: the least link found with similarity >= ``accept``.

    ``dup_of`` is the link itself when no smaller near copy is found.  Links
    whose texts all have fewer than five words compare by identical text.
    """
    texts = text_shingles(link_texts(summaries))
    sets = shingle_sets(texts.where(F.length("shingles") > 0))

    # Links without shingles: similarity 1 only with a link of identical texts.
    short = texts.where(F.length("shingles") == 0).join(sets.select("job_link").hint("merge"), "job_link", "left_anti")
    # A link's set of distinct texts is fingerprinted by an order-independent
    # XOR of two seeded 64-bit text hashes and the set size, so no link's texts
    # are ever gathered into one value.
    short_key = (short.groupBy("job_link")
                 .agg(F.bit_xor("k1").alias("k1"), F.bit_xor("k2").alias("k2"), F.count("*").alias("k3")))
    keys = ["k1", "k2", "k3"]
    short_target = short_key.join(short_key.groupBy(*keys).agg(F.min("job_link").alias("dup_of")), keys)

    least = near_pairs(sets, accept, tight).groupBy("id").agg(F.min("other").alias("other"))
    names = sets.select("id", "job_link")
    found = (names.join(least.hint("merge"), "id", "left")
             .join(names.select(F.col("id").alias("other"), F.col("job_link").alias("dup_of")).hint("merge"), "other", "left"))
    return (found.select("job_link", F.coalesce("dup_of", "job_link").alias("dup_of"))
            .unionByName(short_target.select("job_link", "dup_of")))
