"""Vectorised views of Arrow text columns: bytes, words and rolling hashes without per-row Python.

Hashes have 64 bits and are taken by whole arrays.  ``whole_hash`` is for runs that do not overlap, such as words
and lines.  ``hash_prefix`` gives prefix sums from which the polynomial hash of any byte run follows in constant
time, for windows that overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_ROOT = 0x9E3779B97F4A7C15
_INVERSE = pow(_ROOT, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240121)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
_factors = np.empty(0, np.uint64)
_powers = {_ROOT: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(root: int, n: int) -> np.ndarray:
    if len(_powers[root]) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), root, np.uint64)
        table[0] = 1
        _powers[root] = np.multiply.accumulate(table)
    return _powers[root][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, or those of a binary one, and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.type != pa.large_binary():
        column = column.cast(pa.large_string())
    column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``block_bytes``; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def hash_prefix(data: np.ndarray) -> np.ndarray:
    """Prefix sums H with H[j] - H[i] equal to the hash of data[i:j] times the root to the power i."""
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_ROOT, len(data)), out=prefix[1:])
    return prefix


def run_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte run [start, end), the same wherever the run lies."""
    return mix((prefix[end] - prefix[start]) * _power_table(_INVERSE, len(prefix))[start] + (end - start).astype(np.uint64))


def whole_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each of the runs [start, end), which come in order without overlap and may be of any length.

    Every place in a run has a random factor of its own.  Unlike with powers of one root, no two runs can be made
    up that always collide.
    """
    global _factors
    if not len(start):
        return np.empty(0, np.uint64)
    longest = int((end - start).max())
    if longest > len(_factors):
        _factors = mix(np.arange(2 * longest, dtype=np.uint64) * np.uint64(_ROOT) + np.uint64(1)) | np.uint64(1)
    begins = np.zeros(len(data), np.int64)
    begins[start[start < end]] = start[start < end]
    place = np.arange(len(data)) - np.maximum.accumulate(begins)
    total = np.zeros(len(data) + 1, np.uint64)
    # Bytes between runs may lie further on than the longest run; they cancel out.
    np.cumsum(_BYTE_VALUES[data] * _factors.take(place, mode="clip"), out=total[1:])
    return mix(total[end] - total[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False):
    """Start, end, hash and row of every word: a longest run without space, tab to carriage return."""
    spaces = SPACE[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(spaces, out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = offsets[1:-1]
    start_mask = inside & ~before
    start_mask[cut] = inside[cut]
    end_mask = before & ~inside
    end_mask[cut] = before[cut]
    start, end = np.flatnonzero(start_mask), np.flatnonzero(end_mask)
    hashes = whole_hash(_LOWER[data] if lower else data, start, end)
    row = np.searchsorted(offsets, start, "right") - 1
    return start, end, hashes, row


def shingles(word_hash: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words of a row; a shorter row gives its whole sequence."""
    if not len(row):
        return word_hash, row
    factor = np.uint64(0xD6E8FEB86659FD93)
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    count = np.diff(np.r_[first, len(row)])
    n = len(row) - size + 1
    out, out_row = np.empty(0, np.uint64), np.empty(0, row.dtype)
    if n > 0:
        total = word_hash[:n].copy()
        for k in range(1, size):
            total = total * factor + word_hash[k:k + n]
        whole = row[:n] == row[size - 1:]
        out, out_row = mix(total[whole]), row[:n][whole]
    short = first[count < size]
    if len(short):
        length = count[count < size]
        total = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            use = length > k
            total[use] = total[use] * factor + word_hash[short[use] + k]
        out = np.r_[out, mix(total + length.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))]
        out_row = np.r_[out_row, row[short]]
        order = np.argsort(out_row, kind="stable")
        out, out_row = out[order], out_row[order]
    return out, out_row


def distinct(value: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value once per row, in no particular order."""
    key = mix(value + row.astype(np.uint64) * np.uint64(_ROOT))
    order = np.argsort(key)
    key = key[order]
    order = order[np.r_[True, key[1:] != key[:-1]]] if len(key) else order
    return value[order], row[order]


def merged(n: int, *positions: np.ndarray) -> np.ndarray:
    """All given positions from 0 to n, each once and in order."""
    marked = np.zeros(n + 1, bool)
    for some in positions:
        marked[some] = True
    return np.flatnonzero(marked)


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of the runs that texts split into before each ASCII white space after a word.

    White space goes with the word behind it, and together the runs cover every byte.  No run begins behind
    a byte that may end a wide white-space character.
    """
    found = []
    for first, last in blocks(offsets):
        base = offsets[first]
        part, bounds = data[base:offsets[last]], offsets[first:last + 1] - base
        space = SPACE[part]
        cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        lead2, lead3 = part[np.maximum(cut - 2, 0)], part[np.maximum(cut - 3, 0)]
        wide = (part[cut - 1] >= 0x80) & ((lead2 == 0xC2) | (lead3 == 0xE1) | (lead3 == 0xE2) | (lead3 == 0xE3))
        edges = merged(len(part), cut[~wide], bounds)
        start, end = edges[:-1], edges[1:]
        found.append((start + base, end + base, np.searchsorted(bounds, start, "right") - 1 + first))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def slide_hash(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes, from the prefix sums of ``hash_prefix``."""
    return mix((prefix[size:] - prefix[:-size]) * _power_table(_INVERSE, len(prefix) - size))
