"""Exact word numbers for whole Arrow text columns: equal numbers mean equal bytes, not merely equal hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def word_edges(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of bytes that ``separator`` (256 flags) leaves; none crosses a row."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=inside[1:-1])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = offsets[1:-1]
    starts[cut], ends[cut] = inside[cut + 1], inside[cut]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def number_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each word data[start:end], and the distinct words in the order of their numbers.

    The words must follow one another without overlap.
    """
    used = np.zeros(len(data) + 1, np.int8)
    used[start] += 1
    used[end] -= 1  # where one word ends and the next begins, both cancel out
    joined = data[np.cumsum(used[:-1], dtype=np.int8).view(bool)]
    places = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start, out=places[1:])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(places), pa.py_buffer(joined)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
