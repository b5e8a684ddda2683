"""Repeated stretches against a search of every period at every place."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from hirescope.llm import periodic


def every_run(words):
    """(start, length, period) of all runs, found by trying every period from the shortest."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        period = [str(rng.randint(0, rng.choice([1, 3, 50]))) for _ in range(rng.randint(1, rng.choice([2, 5, 60])))]
        words += (period * rng.randint(1, 9))[:rng.randint(1, 400)]
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(5)
    for _ in range(300):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 5))]
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        found = periodic.runs_in(np.array(sum(texts, []), int), row, len(texts))
        first = np.cumsum([0, *map(len, texts)])
        expected = [(s + a, s + a + n, q) for t, a in zip(texts, first) for s, n, q in every_run(t)]
        assert [tuple(r) for r in found.tolist()] == sorted(expected)


def test_one_word_for_ever():
    words = np.zeros(200_000, int)
    assert periodic.runs_in(words, words, 1).tolist() == [[0, 200_000, 1]]


def test_digests_of_odd_rows(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "\x0bé é  é\né\té é", "x y " * 4, "a b" * 9, "word\x85 " * 7,
             *[" ".join(made_up_words(rng)) for _ in range(20)], "long text " * 40_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, texts[5], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(tuple(r)[:8] for r in periodic.repetition_digests(docs).collect())
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 2)] if len(words) > 10_000 else every_run(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        expected.append((doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                         digest("".join("%d,%d,%d\n" % r for r in runs)),
                         digest(" ".join(w for i, w in enumerate(words) if i not in dropped))))
    assert got == sorted(expected, key=lambda r: r[:2])
    assert periodic.repetition_digests(docs.where(F.lit(False))).collect() == []
