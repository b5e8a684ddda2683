"""Token ids of words that a hash could confuse, and of vocabularies beyond 16 bits."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hirescope.llm import bpe, bytetext, fingerprints, tokenfiles, wordtable
from hirescope.llm.wordtable import WordTable


def alike_words():
    """Two made-up words of 2,048 letters with equal hash by any polynomial modulo 2**64."""
    word = "a"
    while len(word) < 2048:
        word += word.translate({97: 98, 98: 97})
    return word, word.translate({97: 98, 98: 97})


def test_words_with_equal_hashes_keep_their_own_ids():
    texts = [*alike_words(), "x " + alike_words()[1]]
    for name, encode in (("word_bpe_49k.json", lambda v: list(bpe.encode_column(pa.array(texts), v))),
                         ("byte_bpe_50k.json", lambda v: [np.split(ids, np.cumsum(n)[:-1]) for _, _, ids, n in tokenfiles.encode_column(pa.array(texts), v)][0])):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        with open(path, encoding="utf-8") as file:
            got = [ids.tolist() for ids in encode(file.read())]
        assert got == [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]


def test_large_ids_and_a_full_table():
    calls = []

    def encode(words):
        calls.append(words)
        return np.array([100_000 + len(w) for w in words for _ in w]), np.array([len(w) for w in words])

    table = WordTable(encode, limit=3)
    data = np.frombuffer(b"a bb a ccc dddd a", np.uint8)
    start, end = np.array([0, 2, 5]), np.array([1, 4, 6])
    ids, count = table.ids_of(data, start, end)
    assert ids.tolist() == [100_001, 100_002, 100_002, 100_001] and count.tolist() == [1, 2, 1]
    ids, count = table.ids_of(data, np.array([7, 11, 16]), np.array([10, 15, 17]))
    assert ids.tolist() == [100_003] * 3 + [100_004] * 4 + [100_001] and count.tolist() == [3, 4, 1]
    assert calls == [[b"a", b"bb"], [b"ccc", b"dddd", b"a"]]


def test_such_words_have_different_hashes_and_fingerprints():
    one, other = alike_words()
    exact, _ = fingerprints.vectors(pa.array([one, other, one]))
    assert (exact[0] == exact[2]).all() and (exact[0] != exact[1]).all()
    data, offsets = bytetext.text_bytes(pa.array([f"x {one} ", other, f"{one}\nx", None, ""]))
    _, _, hashes, row = bytetext.words(data, offsets)
    assert row.tolist() == [0, 0, 1, 2, 2] and len(set(hashes.tolist())) == 3 and hashes[1] == hashes[3]


def test_words_with_one_hash_are_told_apart(monkeypatch):
    # All words of one length get the same hash here.
    monkeypatch.setattr(wordtable, "whole_hash", lambda data, start, end: (end - start).astype(np.uint64))
    table = WordTable(lambda words: (np.array([w[0] for w in words]), np.ones(len(words), int)))
    data = np.frombuffer(b"a b cc dd a c cc", np.uint8)
    start, end = np.array([0, 2, 4, 7, 10, 12, 14]), np.array([1, 3, 6, 9, 11, 13, 16])
    for _ in range(2):
        assert bytes(table.ids_of(data, start, end)[0].tolist()) == b"abcdacc"
