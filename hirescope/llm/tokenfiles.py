"""Token-id files: blocks of documents in a compact byte-aligned code, written and read by Spark.

A block holds the ids of consecutive documents.  Its ids are ranked by how often they occur in the block,
and each rank takes one to three bytes; separate control bytes say how many, for four ranks at a time.
A block carries its own table from ranks to ids, so it can be read alone:

    magic "IDS1"; documents, ids, table size (three uint32)
    per document: 1 if it has an id (uint8); doc_id (int64); number of ids (uint32)
    table: id of each rank (uint32); control bytes; data bytes
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from hirescope.llm import bytetext
from hirescope.llm.wordtable import WordTable, spread

MAGIC = b"IDS1"
BLOCK_TEXT_BYTES = 4 << 20
# Data bytes of the four ranks of each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """Code a block: ``ids`` of all its documents, of which each has ``counts``."""
    frequency = np.bincount(ids) if len(ids) else np.empty(0, np.int64)
    table = np.argsort(-frequency, kind="stable")[:np.count_nonzero(frequency)]
    rank_of = np.zeros(len(frequency), np.uint32)
    rank_of[table] = np.arange(len(table))
    ranks = rank_of[ids]
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8)
    return b"".join([MAGIC, np.array([len(counts), len(ids), len(table)], "<u4").tobytes(),
                     doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes(),
                     doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(), counts.astype("<u4").tobytes(),
                     table.astype("<u4").tobytes(), control.tobytes(), data.tobytes()])


def unpack(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The doc_ids, numbers of ids and ids that ``pack`` was given."""
    if block[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    n_docs, n_ids, n_table = np.frombuffer(block, "<u4", 3, 4).tolist()
    at = 16
    valid = np.frombuffer(block, np.uint8, n_docs, at)
    doc_ids = np.frombuffer(block, "<i8", n_docs, at := at + n_docs)
    counts = np.frombuffer(block, "<u4", n_docs, at := at + 8 * n_docs)
    table = np.frombuffer(block, "<u4", n_table, at := at + 4 * n_docs)
    control = np.frombuffer(block, np.uint8, -(-n_ids // 4), at := at + 4 * n_table)
    data = np.r_[np.frombuffer(block, np.uint8, offset=at + len(control)), np.zeros(2, np.uint8)].astype(np.uint32)
    size = LENGTHS[control].reshape(-1)[:n_ids]
    start = np.cumsum(size) - size
    ranks = data[start]
    for k in (1, 2):
        more = np.flatnonzero(size > k)
        ranks[more] |= data[start[more] + k] << np.uint32(8 * k)
    return pa.array(doc_ids, mask=valid == 0), counts.astype(np.int64), table[ranks] if n_ids else ranks


class UnitEncoder:
    """Encodes runs of white space and a word with the tokenizers library, many in one text."""

    def __init__(self, text: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(text)
        # A token of a byte-level vocabulary has one character for each byte that it stands for.
        self.bytes_of = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes_of[i] = len(token)

    def __call__(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units and the number of each.

        Units that begin with white space and end with a word split from their neighbours in any text,
        so they are encoded as parts of longer texts; the others are encoded one by one.
        """
        texts = [u.decode() for u in units]
        joins = np.array([t[0].isspace() and not t[-1].isspace() for t in texts], bool)
        joined = np.flatnonzero(joins)
        groups = np.array_split(joined, -(-len(joined) // 2000)) if len(joined) else []
        alone = np.flatnonzero(~joins)
        coded = self.tokenizer.encode_batch_fast(
            ["".join(map(texts.__getitem__, g.tolist())) for g in groups] + [texts[i] for i in alone],
            add_special_tokens=False)
        ids: list[np.ndarray] = [np.array(c.ids, np.int64) for c in coded]
        count, start = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        size = np.fromiter(map(len, units), np.int64, len(units))
        base = 0
        for group, own in zip([*groups, *alone[:, None]], ids):
            ends = np.searchsorted(np.cumsum(self.bytes_of[own]), np.cumsum(size[group])) + 1 if len(group) > 1 else np.array([len(own)])
            count[group] = np.diff(np.r_[0, ends])
            start[group] = base + np.r_[0, ends[:-1]]
            base += len(own)
        flat = np.concatenate(ids) if ids else np.empty(0, np.int64)
        return flat[spread(start, count)], count


@lru_cache(maxsize=2)
def _table(text: str) -> WordTable:
    return WordTable(UnitEncoder(text))


def encode_column(column: pa.Array, vocabulary: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about ``BLOCK_TEXT_BYTES`` of text with the ids of their texts and the number in each."""
    data, offsets = bytetext.text_bytes(column)
    for first, last in bytetext.blocks(offsets, BLOCK_TEXT_BYTES):
        part = data[offsets[first]:offsets[last]]
        start, end, row = bytetext.units(part, offsets[first:last + 1] - offsets[first])
        ids, count = _table(vocabulary).ids_of(part, start, end)
        yield first, last, ids, np.bincount(row, count, last - first).astype(np.int64)


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the blocks to ``folder`` as a table.

    Documents stand in ascending order of doc_id, nulls first, across the table's columns ``part`` and
    ``number``; rows with equal ids are ordered by their text's hash.  ``end_id`` ends each document, so a
    null or empty text has that id alone.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, ids, count in encode_column(batch.column("text"), vocabulary):
                ends = np.cumsum(count)
                block = pack(batch.column("doc_id").slice(first, last - first), count + 1, np.insert(ids, ends, end_id))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([number]), pa.array([block], pa.binary())], ["part", "number", "block"])
                number += 1

    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, "part long, number long, block binary").write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each stored document: its place among all ids, its number of ids, and their CRC-32.

    ``start`` counts the ids of all documents before it; the checksum is that of the ids as unsigned
    32-bit little-endian integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, block in zip(*(batch.column(c).to_pylist() for c in ("part", "number", "block"))):
                doc_ids, counts, ids = unpack(block)
                ends, raw = np.cumsum(counts), memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, part)), pa.array(np.full(n, number)), doc_ids, pa.array(ends - counts),
                     pa.array(counts), pa.array(sums, pa.int64())],
                    ["part", "number", "doc_id", "offset", "n_tokens", "ids_crc32"])

    docs = spark.read.parquet(folder).mapInArrow(
        decode, "part long, number long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return docs


def place_documents(docs: DataFrame) -> DataFrame:
    """Turn offsets within blocks into offsets among all ids: parts are summed first, then blocks in a part."""
    blocks = docs.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    blocks = blocks.select("part", "number", before(Window.partitionBy("part").orderBy("number")).alias("block_start"))
    return (docs.join(blocks, ["part", "number"]).join(parts, "part")
            .select("doc_id", (F.col("part_start") + F.col("block_start") + F.col("offset")).alias("start"),
                    "n_tokens", "ids_crc32"))
