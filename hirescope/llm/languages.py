"""Language of a text by multinomial naive Bayes over hashed runs of one to three letters.

Counts of letter runs are added up over all labelled documents.  Their logarithms form a matrix of languages by
hashed runs, which is broadcast; a document's score for each language is the sum of its runs' rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from hirescope.llm import bytetext

LONGEST, BUCKET_BITS = 3, 15
MOST_LANGUAGES = 1000
UNKNOWN = "und"
SMOOTHING = 0.1
CHARACTERS_AT_ONCE = 1 << 18
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**31, (LONGEST, LONGEST), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


@dataclass(frozen=True)
class LanguageModel:
    """``runs[i, bucket]`` is the log-probability of a run in ``names[i]``, ``prior[i]`` that of the language."""

    names: list[str]
    runs: np.ndarray
    prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def letter_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and row of every run of up to three characters of a text column, some at a time.

    Case does not count, all characters but letters are alike, and a run has at least one letter.
    """
    lowered = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    data, _ = bytetext.text_bytes(lowered)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(lowered), dtype=np.int32), pc.utf8_length(lowered).to_numpy(zero_copy_only=False))
    for first in range(0, len(codes), CHARACTERS_AT_ONCE):
        for size in range(1, LONGEST + 1):
            part = codes[first:first + CHARACTERS_AT_ONCE + size - 1]
            own = row[first:first + len(part)]
            letter = _letters()[part]
            part = np.where(letter, part, np.uint32(0))
            n = max(len(part) - size + 1, 0)
            mixed, some = np.zeros(n, np.uint32), np.zeros(n, bool)
            for k in range(size):
                mixed += part[k:k + n] * _FACTORS[size - 1, k]
                some |= letter[k:k + n]
            some &= own[:n] == own[len(own) - n:]
            mixed ^= mixed >> np.uint32(15)
            yield ((mixed[some] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), own[:n][some]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every bucket's count for each language of a partition; bucket -1 counts texts with a letter."""
    size = 1 << BUCKET_BITS
    names: dict[str, int] = {}
    counts = np.zeros((0, size + 1), np.int64)
    for batch in batches:
        lang, text = batch.column("lang"), batch.column("text")
        _, offsets = bytetext.text_bytes(text)
        coded = lang.dictionary_encode()
        own = np.array([names.setdefault(x, len(names)) for x in coded.dictionary.to_pylist()], np.int64)
        counts = np.concatenate([counts, np.zeros((len(names) - len(counts), size + 1), np.int64)])
        owner = own[coded.indices.to_numpy()]
        for a, b in bytetext.blocks(offsets):
            spelled = np.zeros(b - a, bool)
            for bucket, row in letter_runs(text[a:b]):
                spelled[row] = True
                speech = owner[a:b][row]
                for k in np.unique(owner[a:b]):
                    counts[k, 1:] += np.bincount(bucket[speech == k], minlength=size)
            counts[:, 0] += np.bincount(owner[a:b][spelled], minlength=len(names))
    at, bucket = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(names), pa.string()).take(pa.array(at)), pa.array(bucket - 1), pa.array(counts[at, bucket])], ["lang", "bucket", "n"])


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count the letter runs of all ``docs`` (text, lang); rows without a language teach nothing.

    The model's size is that of its languages, of which there may be 1,000; more raise an error, as that is a
    column of something else.
    """
    docs = docs.where("lang is not null").select("text", "lang")
    if docs.select("lang").distinct().limit(MOST_LANGUAGES + 1).count() > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different languages")
    counts = docs.mapInArrow(_count_runs, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    seen = np.full((len(names), 1 << BUCKET_BITS), SMOOTHING)
    texts = np.ones(len(names))
    if names:
        place = pc.index_in(counts["lang"], value_set=pa.array(names)).to_numpy()
        bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
        texts[place[bucket < 0]] = n[bucket < 0]
        seen[place[bucket >= 0], bucket[bucket >= 0]] += n[bucket >= 0]
    return LanguageModel(names, np.log(seen / seen.sum(1, keepdims=True)), np.log(texts / texts.sum()))


def _judge(text: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Number of each text's language, -1 if it has no letter, and its probability."""
    total = np.zeros((len(text), len(model.names)))
    known = np.zeros(len(text), bool)
    for bucket, row in letter_runs(text):
        first = np.flatnonzero(np.diff(row, prepend=-1))
        known[row[first]] = True
        for k, runs in enumerate(model.runs if len(first) else ()):
            total[row[first], k] += np.add.reduceat(runs[bucket], first)
    # Each letter is part of runs of every size, so their evidence is shared out.
    total = total / LONGEST + model.prior
    best = total.argmax(1)
    score = 1 / np.exp(total - total[np.arange(len(text)), best][:, None]).sum(1)
    return np.where(known, best, -1), np.where(known, score, 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every row of ``docs`` (doc_id, text): doc_id, lang_pred and its probability as score.

    A null text, or one without a letter, is ``und`` with score 0, and so is every text where the model has
    learned no language.  Equal scores go to the first language by name.  Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.names, UNKNOWN])
        for batch in batches:
            text = batch.column("text")
            _, offsets = bytetext.text_bytes(text)
            for a, b in bytetext.blocks(offsets):
                best, score = _judge(text[a:b], model) if model.names else (np.full(b - a, -1), np.zeros(b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], names.take(pa.array(best % len(names))), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, lang_pred string, score double")
