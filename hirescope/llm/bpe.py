"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary file.

Each Python worker encodes a distinct word once.  The new words of a batch are encoded together over a
pair occurrence index: every mergeable pair is listed with all its positions, the ranks that occur are
applied in ascending order, and each merge updates the lists of the pairs beside it.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hirescope.llm import bytetext
from hirescope.llm.wordids import word_edges
from hirescope.llm.wordtable import WordTable, spread

CODES_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
# The vocabulary file's own split of a normalized text.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Words with a control string or with characters beyond Latin letters and common punctuation are split by
# the tokenizers library itself, since the letters that it knows depend on its Unicode version.
UNCOMMON = regex.compile(r"<\||[^\x00-\u024F\u2010-\u2027]")
# Text encoded at a time; the arrays over its words take many times as much memory for a moment.
BLOCK_TEXT_BYTES = 2 << 20


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class PairIndexEncoder:
    """The merges of one vocabulary, applied to many words at once."""

    def __init__(self, text: str):
        spec = json.loads(text)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.library = Tokenizer.from_str(text)
        size = max([*self.vocab.values(), *self.special.values()]) + 1
        self.tokens = np.full(size, b"", dtype=object)
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token.encode()
        letters = _byte_letters()
        self.byte_of = {c: b for b, c in enumerate(letters)}
        self.inner = np.array([self.vocab[c] for c in letters], np.int64)
        self.final = np.array([self.vocab[c + "</w>"] for c in letters], np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([self.vocab[a] << 32 | self.vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.none = len(merges)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; ``none`` where the pair never merges."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], self.none)

    def merge_all(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Apply all merges in place; returns which symbols remain.  ``last`` marks each piece's final symbol."""
        n = len(symbols)
        symbols = np.r_[symbols, -1]
        after = np.where(last, n, np.arange(1, n + 1))
        before = np.r_[n, np.where(last[:-1], n, np.arange(n - 1))] if n else np.empty(0, np.int64)
        after, before = np.r_[after, n], np.r_[before, n]
        rank = np.full(n + 1, self.none)
        inside = np.flatnonzero(~last)
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        alive = np.ones(n, bool)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(positions: np.ndarray) -> None:
            positions = positions[rank[positions] < self.none]
            if not len(positions):
                return
            positions = positions[np.argsort(rank[positions], kind="stable")]
            of = rank[positions]
            cuts = np.flatnonzero(of[1:] != of[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(of)]
            for r, a, b in zip(of[bounds[:-1]].tolist(), bounds, bounds[1:]):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(positions[a:b])

        enter(inside)
        while active:
            r = heapq.heappop(active)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[rank[at] == r]
            if not len(at):
                continue
            chained = np.r_[False, after[at[:-1]] == at[1:]]
            if chained.any():  # a run of equal symbols merges from the left, two by two
                head = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - head) % 2 == 0]
            gone = after[at]
            following = after[gone]
            symbols[at] = self.merged[r]
            alive[gone] = False
            rank[gone] = self.none
            after[at] = following
            before[following] = at
            before[n] = n
            rank[at] = self.ranks(symbols[at], symbols[following])
            previous = before[at]
            previous = previous[previous < n]
            rank[previous] = self.ranks(symbols[previous], symbols[after[previous]])
            enter(np.unique(np.r_[at, previous]))
        return symbols[:n], alive

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space between them, and the number of ids of each word."""
        pieces: dict[bytes, int] = {}
        piece_of: list[int] = []
        word_of: list[int] = []
        common, common_word = [], []
        for w, word in enumerate(words):
            text = word.decode()
            if not UNCOMMON.search(text):
                common.append(text)
                common_word.append(w)
                continue
            for part in self.special_split.split(text):
                if part in self.special:
                    piece_of.append(-self.special[part])
                    word_of.append(w)
                    continue
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)):
                    piece_of.append(pieces.setdefault(bytes(map(self.byte_of.__getitem__, piece)), len(pieces)))
                    word_of.append(w)
        joined = unicodedata.normalize("NFC", "\n".join(common)).lower().split("\n")
        for text, w in zip(joined, common_word):
            for piece in PIECES.findall(text):
                piece_of.append(pieces.setdefault(piece.encode(), len(pieces)))
                word_of.append(w)
        raw = list(pieces)
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        last = np.zeros(len(data), bool)
        last[np.cumsum(length) - 1] = True
        symbols, alive = self.merge_all(np.where(last, self.final[data], self.inner[data]), last)
        count = np.add.reduceat(alive.astype(np.int64), np.cumsum(length) - length) if len(raw) else length
        kept = symbols[alive]
        kept_start = np.cumsum(count) - count
        piece, word = np.array(piece_of, np.int64), np.array(word_of, np.int64)
        in_order = np.argsort(word, kind="stable")
        piece, word = piece[in_order], word[in_order]
        named = piece < 0
        base = len(kept)
        kept = np.r_[kept, -piece[named]]
        start, size = np.empty(len(piece), np.int64), np.ones(len(piece), np.int64)
        start[named] = base + np.arange(named.sum())
        start[~named], size[~named] = kept_start[piece[~named]], count[piece[~named]]
        return kept[spread(start, size)], np.bincount(word, size, len(words)).astype(np.int64)


@lru_cache(maxsize=2)
def _table(text: str) -> tuple[PairIndexEncoder, WordTable]:
    encoder = PairIndexEncoder(text)
    return encoder, WordTable(encoder.encode_words)


def encode_column(column: pa.Array, vocabulary: str) -> Iterator[np.ndarray]:
    """The ids of every text of a column, in order; a null text has none."""
    _, table = _table(vocabulary)
    data, offsets = bytetext.text_bytes(column)
    for first, last in bytetext.blocks(offsets, BLOCK_TEXT_BYTES):
        part = data[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        start, end = word_edges(part, bounds, bytetext.SPACE)
        row = np.searchsorted(bounds, start, "right") - 1
        ids, count = table.ids_of(part, start, end)
        bounds = np.r_[0, np.cumsum(np.bincount(row, count, last - first).astype(np.int64))]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield ids[a:b]


def decode_ids(ids: np.ndarray, vocabulary: str) -> bytes:
    """UTF-8 text of some ids.  The vocabulary names no decoder, so tokens are joined by one space."""
    return b" ".join(_table(vocabulary)[0].tokens[ids].tolist())


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text), as unsigned 32-bit little-endian integers.

    Null and blank texts have no ids; repeated rows stay repeated; other columns are left out.
    """
    vocabulary = _read(vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [ids.astype("<u4").tobytes() for ids in encode_column(batch.column("text"), vocabulary)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(c) // 4 for c in coded], pa.int64()), pa.array(coded, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(coded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Texts of the ids of ``coded`` (doc_id, ids); a null is an empty text."""
    vocabulary = _read(vocabulary_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(np.frombuffer(ids or b"", "<u4"), vocabulary).decode() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return coded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Number of tokens of every document and the SHA-256 of its ids and of its decoded text.

    Both digests are taken where the text is encoded, so neither ids nor decoded texts leave the task.
    A null or blank text has no tokens and the digests of nothing.
    """
    vocabulary = _read(vocabulary_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, coded, decoded = [], [], []
            for ids in encode_column(batch.column("text"), vocabulary):
                count.append(len(ids))
                coded.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(decode_ids(ids, vocabulary)).hexdigest())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(coded, pa.string()),
                pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, CODES_SCHEMA)


def _read(path: str) -> str:
    """A vocabulary file of a few MB, read once where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
