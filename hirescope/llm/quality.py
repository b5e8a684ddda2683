"""Quality rules: document statistics, two fixed rules, and boosted trees that judge what these let through."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hirescope.llm import boosting, bytetext
from hirescope.session import materialize

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
              "n_digits", "n_marks", "n_distinct"]
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
DIGITS = np.zeros(256, bool)
DIGITS[48:58] = True
MARKS = np.zeros(256, bool)
MARKS[list(b"!?~^_=+/\\@{}[]")] = True
# Whether quality may only rise (1) or fall (-1) with each ratio of ``ratios``.
DIRECTIONS = [0, 0, -1, -1, -1, 0, -1, 0, -1, 0]


def _repeats(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal values of a row: all but one of them, and all of them."""
    key = bytetext.mix(value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    key = key[order]
    same = key[1:] == key[:-1]
    extra, shared = np.zeros(len(row), bool), np.zeros(len(row), bool)
    extra[order[1:]] = same
    shared[order] = np.r_[False, same] | np.r_[same, False] if len(row) else False
    return extra, shared


def _block_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows = len(offsets) - 1
    bounds = offsets.tolist()
    per_row = lambda flags: np.array([np.count_nonzero(flags[a:b]) for a, b in zip(bounds, bounds[1:])], np.int64)
    start, end, word, row = bytetext.words(data, offsets)
    count = lambda where: np.bincount(where, minlength=rows)
    letters = (data & 0xC0) != 0x80
    inside = per_row(letters & ~bytetext.SPACE[data])
    # Lines with a word: the line that each word starts in, kept once.
    breaks = np.flatnonzero(data == 10)
    line_end = bytetext.merged(len(data), breaks, offsets[1:])
    line_of = bytetext.merged(len(line_end), np.searchsorted(line_end, start, "right"))
    line_row = np.searchsorted(offsets, line_end[line_of] - 1, "right") - 1 if len(line_of) else line_of
    line_start = np.maximum(np.r_[0, line_end[:-1] + (data[np.minimum(line_end[:-1], len(data) - 1)] == 10)][line_of], offsets[line_row]) if len(line_of) else line_of
    line_hash = bytetext.whole_hash(data, line_start, line_end[line_of])
    repeated_line, _ = _repeats(line_row, line_hash)
    windows = max(len(word) - 2, 0)
    factor = np.uint64(0xD6E8FEB86659FD93)
    triple = np.flatnonzero(row[:windows] == row[2:]) if windows else np.empty(0, np.int64)
    _, shared = _repeats(row[triple], bytetext.mix((word[triple] * factor + word[triple + 1]) * factor + word[triple + 2] if windows else word[:0]))
    covered = np.zeros(len(word) + 2, bool)
    for k in range(3):
        covered[triple[shared] + k] = True
    seen_before, _ = _repeats(row, word)
    return np.stack([count(row), inside, per_row(SYMBOLS[data]), count(line_row[repeated_line]),
                     count(row[covered[:len(word)]]), count(line_row), per_row(UPPER[data]), per_row(DIGITS[data]),
                     per_row(MARKS[data]), count(row[~seen_before])], 1).astype(np.int64)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for every text of a column, over the whole text; zeros for a null."""
    data, offsets = bytetext.text_bytes(column)
    parts = [_block_statistics(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
             for a, b in bytetext.blocks(offsets)]
    return np.concatenate(parts) if parts else np.empty((0, len(STATISTICS)), np.int64)


# Labels to learn from, before those of documents that fail the fixed rules go: a few hundred KB when broadcast.
DRAWN_LABELS = 80_000


def ratios(statistics: np.ndarray) -> np.ndarray:
    """The features of the trees: statistics relative to the length of the text."""
    s = dict(zip(STATISTICS, statistics.T.astype(float)))
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.stack([np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / words,
                     s["n_dup_lines"] / np.maximum(s["n_lines"], 1), s["n_repeat_words"] / words,
                     words / np.maximum(s["n_lines"], 1), s["n_upper"] / chars, s["n_digits"] / chars,
                     s["n_marks"] / words, s["n_distinct"] / words], 1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``STATISTICS`` of every row of ``docs`` (doc_id, text)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T.copy())],
                                             ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS))


def train_judge(statistics: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> boosting.Trees:
    """Fit the trees on at most ``sample_rows`` labelled documents, those with the least hashes of their ids.

    Of repeated labels of one document the lower one counts.  Documents that fail the fixed rules take no
    part, since the trees never judge them.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = (statistics.where(~base_failed()).join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              .select(*STATISTICS, "quality").toPandas())
    return boosting.fit(ratios(sample[STATISTICS].to_numpy(np.int64).reshape(-1, len(STATISTICS))),
                        sample["quality"].to_numpy(float), DIRECTIONS)


def base_failed():
    """Fewer than 50 words, or over half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Statistics of every document, whether it fails the fixed rules, and whether it is kept.

    A document is kept if it passes the fixed rules and the trees give it a chance of at least ``least``
    to be of good quality.  Null and empty texts have no words and fail.  Without any labels every
    document that passes the rules is kept.  Repeated rows stay repeated.
    """
    statistics = materialize(document_statistics(docs), "quality-statistics")
    trees = train_judge(statistics, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.stack([batch.column(c).to_numpy() for c in STATISTICS], 1)
            yield batch.append_column("quality_score", pa.array(trees.score(ratios(table))))

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in STATISTICS), "quality_score double"])
    return (statistics.mapInArrow(score, schema).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= least)))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the fixed rules and the trees, with all their columns, without a shuffle.

    For training, only documents with one of the ``DRAWN_LABELS`` labels of least hash are measured.
    """
    drawn = (labels.where("quality is not null").select("doc_id").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(DRAWN_LABELS))
    trees = train_judge(document_statistics(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi")), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_statistics(batch.column(text_at))
            words, repeated = found[:, STATISTICS.index("n_words")], found[:, STATISTICS.index("n_repeat_words")]
            passed = (words >= 50) & (100 * repeated <= 50 * words)
            yield batch.filter(pa.array(passed & (trees.score(ratios(found)) >= least)))

    text_at = docs.columns.index("text")
    return docs.mapInArrow(keep, docs.schema)
