"""Order-free document fingerprints: vectors hashed from paragraphs, added up modulo powers of two.

A paragraph's vector has 16 lanes modulo 2**64, drawn from the hash of the whole paragraph, and 512 lanes
modulo 2**16, each the signed count of the paragraph's distinct two-word runs that fall into it.  The first lanes
decide equality; the second estimate how much two documents share.  Adding or removing a paragraph is one
vector addition or subtraction.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hirescope.llm import bytetext

EXACT, COUNTS = 16, 512
_KEYS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, EXACT, dtype=np.uint64)


def _block_vectors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = len(offsets) - 1
    # Every line is a paragraph.  Line breaks are counted apart, so the order of lines never matters.
    cut = bytetext.merged(len(data), offsets, np.flatnonzero(data == 10) + 1)
    start, end = cut[:-1], cut[1:]
    breaks = data[end - 1] == 10
    whole = bytetext.whole_hash(data, start, end - breaks)
    owner = np.searchsorted(offsets, start, "right") - 1
    exact = np.zeros((rows, EXACT), np.uint64)
    if len(owner):
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        for k, key in enumerate(_KEYS):
            exact[owner[first], k] = np.add.reduceat(bytetext.mix(whole ^ key) + breaks * key, first)
    _, _, word, paragraph = bytetext.words(data, cut) if len(data) else (None, None, np.empty(0, np.uint64), np.empty(0, np.int64))
    run, of = bytetext.distinct(*bytetext.shingles(word, paragraph, 2))
    lane = owner[of] * COUNTS + (run >> np.uint64(55)).astype(np.int64)
    sign = 1.0 - 2.0 * (run & np.uint64(1)).astype(float)
    counts = np.bincount(lane, sign, rows * COUNTS).astype(np.int64).astype(np.uint16).reshape(rows, COUNTS)
    return exact, counts


def vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Both groups of lanes for every text of a column; a null or empty text has the zero vector."""
    data, offsets = bytetext.text_bytes(column)
    parts = [_block_vectors(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
             for a, b in bytetext.blocks(offsets)]
    if not parts:
        return np.empty((0, EXACT), np.uint64), np.empty((0, COUNTS), np.uint16)
    return tuple(np.concatenate(x) for x in zip(*parts))


def to_text(exact: np.ndarray, counts: np.ndarray) -> list[str]:
    """Base64 of each row's lanes, little-endian."""
    return [base64.b64encode(a.tobytes() + b.tobytes()).decode() for a, b in zip(exact, counts)]


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw, np.uint64, EXACT), np.frombuffer(raw, np.uint16, COUNTS, EXACT * 8)


def combine(fingerprint: str, other: str, remove: bool = False) -> str:
    """Fingerprint after the paragraphs of ``other`` are added to a document, or removed from it."""
    (a, b), (c, d) = from_text(fingerprint), from_text(other)
    return to_text((a - c if remove else a + c)[None], (b - d if remove else b + d)[None])[0]


def likeness(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of two-word runs, in paragraphs, that paired documents have in common, from 0 to 1.

    It is 1 exactly when the fingerprints are equal.
    """
    a, b = left[1].view(np.int16).astype(float), right[1].view(np.int16).astype(float)
    apart = (left[1] - right[1]).view(np.int16).astype(float)
    size = (a * a).sum(1) + (b * b).sum(1)
    share = np.clip(1 - (apart * apart).sum(1) / np.maximum(size, 1), 0, 1 - 1e-6)
    equal = (left[0] == right[0]).all(1) & (left[1] == right[1]).all(1)
    return np.where(equal, 1.0, np.where(size > 0, share, 0.0))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint of every row of ``docs`` (doc_id, text); repeated rows stay repeated."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(to_text(*vectors(batch.column("text"))), pa.string())],
                ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint string")


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of a document's text and edited text, and likeness to its edited and to another text.

    ``rows`` has text, edited and other, which the result leaves out; further columns pass through.
    """
    kept = [c for c in rows.columns if c not in ("text", "edited", "other")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, edited, other = (vectors(batch.column(c)) for c in ("text", "edited", "other"))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(to_text(*text), pa.string()), pa.array(to_text(*edited), pa.string()),
                 pa.array(likeness(text, edited)), pa.array(likeness(text, other))],
                [*kept, "fingerprint", "edited_fingerprint", "near_edited", "near_other"])

    schema = rows.select(kept).schema.add("fingerprint", "string").add("edited_fingerprint", "string")
    return rows.mapInArrow(compute, schema.add("near_edited", "double").add("near_other", "double"))
