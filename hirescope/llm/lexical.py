"""Exact ranked search of a set of queries over all documents, pruned by hashed sketches of each document.

A document's impact of a term grows with the term's occurrences and shrinks with the document's length.  Its
sketch keeps the greatest impact of the terms hashed to each place, so looking up a query's terms there gives a
score that the document cannot exceed.  One matrix product looks up all queries in a block of documents.  Documents
are then scored exactly, by falling bound, until no bound reaches the last place of the query's list.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from hirescope.llm import bytetext
from hirescope.llm.wordids import number_words, word_edges
from hirescope.operators.ranking import top_k_per_group

PLACES = 512
QUERIES_AT_ONCE = 1024
TEXT_AT_ONCE = 1 << 22
SCORED_AT_ONCE = 64
NO_ID = -2**63
MERGE_GROUPS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN = np.zeros(256, bool)
_BETWEEN[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


@dataclass
class QueryBlock:
    """Some queries: their keys, all their terms, and each query's distinct terms as numbers into these."""

    keys: list
    terms: pa.Array
    own: list[np.ndarray]
    weight: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    texts: int = 0
    words: int = 0


def _term_numbers(data: np.ndarray, offsets: np.ndarray):
    """Number and row of every term, and the distinct terms.  Only A to Z are lower-cased."""
    data = _LOWER[data]
    start, end = word_edges(data, offsets, _BETWEEN)
    number, terms = number_words(data, start, end)
    return number, np.searchsorted(offsets, start, "right") - 1, terms


def query_blocks(queries: Iterable[tuple[object, str]]) -> Iterator[QueryBlock]:
    """Blocks of at most 1,024 (key, text) queries; one without terms is left out."""
    queries = iter(queries)
    while some := list(islice(queries, QUERIES_AT_ONCE)):
        data, offsets = bytetext.text_bytes(pa.array([text for _, text in some], pa.string()))
        number, row, terms = _term_numbers(data, offsets)
        own = [np.unique(number[row == i]) for i in range(len(some))]
        if len(terms):
            yield QueryBlock([key for (key, _), o in zip(some, own) if len(o)], terms, [o for o in own if len(o)])


def _occurrences(text: pa.Array, terms: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of rows: first row, terms of each row, and row, number and count of the given terms, by row and number."""
    data, offsets = bytetext.text_bytes(text)
    for a, b in bytetext.blocks(offsets, TEXT_AT_ONCE):
        number, row, found = _term_numbers(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        asked = pc.index_in(found, value_set=terms).fill_null(-1).to_numpy(zero_copy_only=False)[number] if len(found) else number
        known = asked >= 0
        pair, count = np.unique(row[known] * len(terms) + asked[known], return_counts=True)
        yield a, np.bincount(row, minlength=b - a), pair // len(terms), pair % len(terms), count


def weigh_terms(docs: DataFrame, block: QueryBlock) -> None:
    """Count texts, words and the texts that hold each term over all ``docs``, and weigh the terms by rarity."""
    terms = block.terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, n, _, term, _ in _occurrences(batch.column("text"), terms):
                holding[:-2] += np.bincount(term, minlength=len(terms))
                holding[-2:] += np.count_nonzero(n), n.sum()
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holding[some])], ["term", "n"])

    holding = np.zeros(len(terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        holding[row.term] = row.n
    block.texts, block.words = map(int, holding[-2:])
    block.weight = np.array([math.floor(1000 * math.log((2 * block.texts + 2) / (2 * n + 1))) for n in holding[:-2].tolist()], np.int64)


def _best(score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc, -score))[:k]
    return score[order], doc[order]


def _search_partition(batches: Iterator[pa.RecordBatch], block: QueryBlock, k: int) -> tuple[list, list]:
    """The ``k`` best documents of a partition for every query: scores and ids."""
    n_terms = len(block.terms)
    place = (bytetext.mix(np.arange(n_terms, dtype=np.uint64) + np.uint64(1)) % np.uint64(PLACES)).astype(np.int64)
    lookup = np.zeros((PLACES, len(block.keys)))
    for i, own in enumerate(block.own):
        np.add.at(lookup[:, i], place[own], block.weight[own])
    scores = [np.empty(0, np.int64) for _ in block.keys]
    ids = [np.empty(0, np.int64) for _ in block.keys]
    least = np.ones(len(block.keys))
    for batch in batches:
        doc_id = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        for first, n, row, term, count in _occurrences(batch.column("text"), block.terms):
            if not len(row):
                continue
            length = 50 + 50 * n * block.texts // block.words
            impact = 1_000_000_000 * count // (1000 * count + 20 * length[row])
            sketch = np.zeros((len(n), PLACES))
            np.maximum.at(sketch, (row, place[term]), impact)
            bound = sketch @ lookup
            pair = row * n_terms + term
            for i in np.flatnonzero(bound.max(0) >= least):
                likely = np.flatnonzero(bound[:, i] >= least[i])
                likely = likely[np.argsort(-bound[likely, i], kind="stable")]
                own = block.own[i]
                for at in range(0, len(likely), SCORED_AT_ONCE):
                    if bound[likely[at], i] < least[i]:
                        break
                    some = likely[at:at + SCORED_AT_ONCE]
                    wanted = some[:, None] * n_terms + own
                    spot = np.minimum(np.searchsorted(pair, wanted), len(pair) - 1)
                    score = (np.where(pair[spot] == wanted, impact[spot], 0) * block.weight[own]).sum(1)
                    scores[i], ids[i] = _best(np.r_[scores[i], score[score > 0]], np.r_[ids[i], doc_id[first + some[score > 0]]], k)
                    if len(scores[i]) == k:
                        least[i] = scores[i][-1]
    return scores, ids


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that answer each of ``queries`` (item_id, text) best.

    Returns item_id, rank, doc_id and score; equal scores are ordered by doc_id, and only scores above 0 count.
    Queries are taken in blocks of 1,024, each of which reads all documents twice: to weigh its terms and to search.
    Every partition keeps ``k`` documents a query, which are merged in two steps.  A null or empty text has no
    terms; such a query has no rows.  Rows of ``queries`` with the same item_id are one query.  Repeated
    documents each take a rank, and one without an id comes first among equals.
    """
    spark = docs.sparkSession
    key_type = queries.schema["item_id"].dataType
    found = spark.createDataFrame([], f"item_id {key_type.simpleString()}, doc_id long, score long, part int")
    docs = docs.select("doc_id", "text")
    texts = queries.groupBy("item_id").agg(F.array_join(F.collect_list("text"), "\n"))
    for block in query_blocks(map(tuple, texts.toLocalIterator())):
        weigh_terms(docs, block)
        shared = spark.sparkContext.broadcast(block)

        def compute(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            scores, ids = _search_partition(batches, shared.value, k)
            query = np.repeat(np.arange(len(scores)), [len(s) for s in scores])
            doc_id = np.concatenate(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(doc_id, mask=doc_id == NO_ID), pa.array(np.concatenate(scores))], ["query", "doc_id", "score"])

        keys = spark.createDataFrame(list(enumerate(block.keys)), f"query long, item_id {key_type.simpleString()}")
        best = docs.mapInArrow(compute, "query long, doc_id long, score long").withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
        found = found.unionByName(best.join(F.broadcast(keys), "query").drop("query"))
    order = [F.desc("score"), F.asc("doc_id")]
    found = top_k_per_group(found, ["item_id", "part"], order, k)
    return top_k_per_group(found, ["item_id"], order, k).select("item_id", "rank", "doc_id", "score")
