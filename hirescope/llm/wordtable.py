"""A worker's table of words already encoded, so that each distinct word costs one encoding.

The table lives as long as the Python worker and serves its later tasks too.  It holds at most
``limit`` words and starts afresh beyond that, which costs time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from hirescope.llm.bytetext import text_bytes, whole_hash
from hirescope.llm.wordids import number_words


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start[i], start[i] + 1, ... of every run i, one run after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


class WordTable:
    """Maps words to their ids; ``encode`` takes words and gives ids and their counts.

    A word is found by its hash and counts as known only if its bytes are the same.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 3_000_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        # Sorted hashes and the entry of each; an entry has a word's bytes and its ids.
        self.hashes, self.entry = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.text, self.text_start, self.size = np.empty(0, np.uint8), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids, self.start, self.length = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int32)

    def _entries(self, hashes: np.ndarray, text: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Entry of each word, -1 if it is new."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        entry = np.where(self.hashes[at] == hashes, self.entry[at], -1)
        entry[self.size[entry] != size] = -1
        alike = np.flatnonzero(entry >= 0)
        if len(alike):
            apart = self.text[spread(self.text_start[entry[alike]], size[alike])] != text[spread(start[alike], size[alike])]
            entry[alike[np.logical_or.reduceat(apart, np.cumsum(size[alike]) - size[alike])]] = -1
        return entry

    def _add(self, hashes: np.ndarray, text: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Encode new words and return their entries."""
        raw = text.tobytes()
        ids, length = self.encode([raw[a:a + n] for a, n in zip(start.tolist(), size.tolist())])
        entry = np.arange(len(self.size), len(self.size) + len(size))
        self.text_start = np.r_[self.text_start, len(self.text) + np.cumsum(size) - size]
        self.text, self.size = np.r_[self.text, text[spread(start, size)]], np.r_[self.size, size.astype(np.int32)]
        self.start = np.r_[self.start, len(self.ids) + np.cumsum(length) - length]
        self.ids, self.length = np.r_[self.ids, ids.astype(np.uint32)], np.r_[self.length, length.astype(np.int32)]
        # Of words with one hash, the first can be found again; the others are encoded each time.
        hashes, first = np.unique(hashes, return_index=True)
        where = np.searchsorted(self.hashes, hashes)
        free = np.ones(len(hashes), bool)
        inside = where < len(self.hashes)
        free[inside] = self.hashes[where[inside]] != hashes[inside]
        self.hashes = np.insert(self.hashes, where[free], hashes[free])
        self.entry = np.insert(self.entry, where[free], entry[first[free]])
        return entry

    def ids_of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        """All ids of the words data[start:end], in order, and the number of ids of each word."""
        number, found = number_words(data, start, end)
        text, bounds = text_bytes(found)
        start, size = bounds[:-1], np.diff(bounds)
        hashes = whole_hash(text, start, bounds[1:])
        entry = self._entries(hashes, text, start, size)
        if len(self.size) + np.count_nonzero(entry < 0) > self.limit:
            self.clear()
            entry[:] = -1
        new = np.flatnonzero(entry < 0)
        if len(new):
            entry[new] = self._add(hashes[new], text, start[new], size[new])
        entry = entry[number]
        return self.ids[spread(self.start[entry], self.length[entry])], self.length[entry]
