"""Stretches of a text that say the same few words over and over.

A run of period q is a stretch whose words equal the words q places on, at least four times over.  Periods are
searched one doubling at a time.  For periods from B to 2B - 1, short blocks taken every 2B words are compared
with the words B to 2B - 1 places behind them: the sum of squared differences at every distance comes from one
exact convolution modulo a prime, and where it is zero the block occurs again.  Any run of such a period holds
a whole block, so each of these distances is a seed, which is then grown word by word to its full stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hirescope.llm import bytetext
from hirescope.llm.wordids import number_words, word_edges
from hirescope.llm.wordtable import spread

TIMES, LEAST_WORDS = 4, 6
BLOCK_WORDS = 32
# A prime with roots of unity of order 64; sums of 64 products stay below 2**53, where float64 is exact.
PRIME, GENERATOR = 7340033, 3
FRAMES_AT_ONCE = 1 << 13

RUN = "struct<start: long, length: long, period: long>"


@cache
def _transforms(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number-theoretic transforms of ``size`` values: of a window, of a block read backwards, and back."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.array([pow(root, k, PRIME) for k in range(size)], float)
    place = np.outer(np.arange(size), np.arange(size)) % size
    back = powers[-place % size]
    scaled = back * pow(size, -1, PRIME) % PRIME
    return powers[place], back[:size // 2], scaled[:, :size // 2]


def _reduce(values: np.ndarray) -> np.ndarray:
    return values - PRIME * np.floor(values / PRIME)


def _occurrences(value: np.ndarray, squares: np.ndarray, blocks: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks and distances from ``scale`` to 2 * scale - 1 at which they occur again, short of rare false ones."""
    size = min(scale, BLOCK_WORDS)
    window, block, back = _transforms(2 * size)
    pieces, inner = scale // size, np.arange(2 * size)
    for first in range(0, len(blocks) * pieces, FRAMES_AT_ONCE):
        which, piece = np.divmod(np.arange(first, min(first + FRAMES_AT_ONCE, len(blocks) * pieces)), pieces)
        at = blocks[which]
        ahead = at + scale + piece * size
        pattern = _reduce(value.take(at[:, None] + inner[:size]) @ block)
        text = _reduce(value.take(ahead[:, None] + inner, mode="clip") @ window)
        products = _reduce(pattern * text) @ back
        norms = squares[at + size, None] - squares[at, None] + squares.take(ahead[:, None] + inner[size:], mode="clip") - squares.take(ahead[:, None] + inner[:size], mode="clip")
        frame, shift = np.nonzero(_reduce(norms % PRIME - 2 * products) == 0)
        yield at[frame], ahead[frame] - at[frame] + shift


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` are equal."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        apart = a[at:min(at + step, n)] != b[at:min(at + step, n)]
        k = int(apart.argmax())
        if apart[k]:
            return at + k
        at, step = at + step, step * 2
    return n


def _unexplained(at: np.ndarray, distance: np.ndarray, size: int, scale: int, runs: dict) -> np.ndarray:
    """Seeds that are not simply a longer period of a run already known."""
    long = [(s, e, q) for (s, e), q in runs.items() if e - s >= 2 * scale]
    if not long or not len(at):
        return np.ones(len(at), bool)
    start, end, period = np.array(long).T
    places, spot = np.unique(at, return_inverse=True)
    furthest, finest = np.full(len(places), -1), np.full(len(places), -1)
    for k, (a, b) in enumerate(zip(*np.searchsorted(places, (start, end)))):
        held = furthest[a:b]
        held[(held < 0) | (end[held] < end[k])] = k
        held = finest[a:b]
        held[(held < 0) | (period[held] > period[k])] = k
    new = np.ones(len(at), bool)
    for cover in (furthest[spot], finest[spot]):
        new &= (cover < 0) | (end[cover] < at + distance + size) | (distance % period[cover] != 0)
    return new


def runs_in(words: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Start, end and period of every run in ``words`` (numbers) of consecutive rows, ordered by start and period."""
    n = len(words)
    if n < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    # Words of different rows differ, so no stretch crosses a row.
    exact = words.astype(np.int64) * rows + row
    value = (bytetext.mix(exact.astype(np.uint64)) % np.uint64(PRIME)).astype(float)
    squares = np.zeros(n + 1)
    np.cumsum(value * value % PRIME, out=squares[1:])
    row_end = np.searchsorted(row, np.arange(rows), "right")
    row_words = np.diff(np.r_[0, row_end])
    runs: dict[tuple[int, int], int] = {}
    scale = 1
    while TIMES * scale <= row_words.max():
        size = min(scale, BLOCK_WORDS)
        blocks = np.arange(0, n, 2 * scale)
        owner = row[blocks]
        blocks = blocks[(row_words[owner] >= max(TIMES * scale, LEAST_WORDS)) & (blocks + scale + size <= row_end[owner])]
        seeds = []
        for at, distance in _occurrences(value, squares, blocks, scale):
            new = (at + distance + size <= n) & _unexplained(at, distance, size, scale, runs)
            seeds.append(distance[new] * (n + 1) + at[new])
        seeds = np.sort(np.concatenate(seeds)) if seeds else np.empty(0, np.int64)
        k = 0
        while k < len(seeds):
            distance, at = divmod(int(seeds[k]), n + 1)
            end = at + _equal_length(exact[at:], exact[at + distance:])
            start = at - _equal_length(exact[:at][::-1], exact[:at + distance][::-1])
            if end + distance - start >= max(TIMES * distance, LEAST_WORDS):
                runs.setdefault((start, end + distance), distance)
            k = max(k + 1, int(np.searchsorted(seeds, distance * (n + 1) + end)))
        scale *= 2
    return np.array(sorted((s, e, q) for (s, e), q in runs.items()), np.int64).reshape(-1, 3)


def _collapse(data: np.ndarray, offsets: np.ndarray):
    """Words of each text, its runs, and its words without repetitions, joined by spaces."""
    rows = len(offsets) - 1
    start, end = word_edges(data, offsets, bytetext.SPACE)
    row = np.searchsorted(offsets, start, "right") - 1
    found = runs_in(number_words(data, start, end)[0], row, rows)
    n_words = np.bincount(row, minlength=rows)
    first_word = np.cumsum(n_words) - n_words
    change = np.zeros(len(start) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    start, length, row = start[kept], end[kept] - start[kept] + 1, row[kept]
    text = np.append(data, np.uint8(32))[spread(start, length)]
    text[np.cumsum(length) - 1] = 32
    # Every word brings a space behind it; the last one of a row goes.
    last = np.flatnonzero(np.r_[row[1:] != row[:-1], True]) if len(row) else np.empty(0, np.int64)
    text = np.delete(text, np.cumsum(length)[last] - 1)
    size = np.bincount(row, length, rows).astype(np.int64)
    places = np.r_[0, np.cumsum(size - (size > 0))]
    owner = np.searchsorted(first_word + n_words, found[:, 0], "right")
    run_places = np.r_[0, np.cumsum(np.bincount(owner, minlength=rows))]
    fields = [found[:, 0] - first_word[owner], found[:, 1] - found[:, 0], found[:, 2]]
    runs = pa.ListArray.from_arrays(pa.array(run_places, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"]))
    texts = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(places), pa.py_buffer(text)).cast(pa.string())
    return pa.array(n_words, pa.int64()), runs, texts


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs`` (doc_id, text), and its text with each run cut to its first period.

    Returns doc_id, n_words, runs (start, length and period in words, by start and period) and text, the
    remaining words joined by single spaces.  Words are split at ASCII white space.  A null or empty text has no
    words, no runs and an empty text; repeated rows stay repeated, and further columns are left out.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytetext.text_bytes(batch.column("text"))
            for a, b in bytetext.blocks(offsets):
                columns = _collapse(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], *columns], ["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id long, n_words long, runs array<{RUN}>, text string")


def repetition_digests(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, the one repeated most often, and digests of all runs and of what is left.

    The run with the greatest length in periods leads; ties go to the first start, then the shortest period.
    """
    found = collapse_repetitions(docs)
    longer = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    found = found.withColumn("top", F.when(F.size("runs") > 0, F.aggregate("runs", F.get("runs", F.lit(0)), longer)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"), "n_words")
