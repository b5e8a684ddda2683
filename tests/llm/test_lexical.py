"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from hirescope.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def score_everything(docs, queries, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    texts, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in queries:
        scored = []
        for doc_id, c in counts:
            score = 0
            for term in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[term] + 1)))
                length = 50 + 50 * sum(c.values()) * texts // words
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * length))
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_ranks_equal_scoring_everything(spark, monkeypatch):
    # Few places and small blocks, so that bounds are loose and lists are carried from block to block.
    monkeypatch.setattr(lexical, "PLACES", 8)
    monkeypatch.setattr(lexical, "TEXT_AT_ONCE", 2000)
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 7)
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "The", "É", "été", "42", "x_y", "naïve", *map(str, range(60))])
    texts = [" ".join(word() for _ in range(rng.choice([0, 3, 30, 200]))) for _ in range(300)]
    texts += [None, "", "...", "the", "THE", "the the", "word " * 20_000, *texts[:40]]
    docs = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7])]
    queries = [(i, " ".join(word() for _ in range(rng.randint(1, 12)))) for i in range(20)] + [(20, None), (21, "?"), (22, "absent")]
    rows = [(*d, "clash") for d in docs]
    found = lexical.search(spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3),
                           spark.createDataFrame(queries, "item_id long, text string"), k=10)
    assert sorted(tuple(r) for r in found.collect()) == score_everything(docs, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "text"), ("a", "some"), (None, "text")], "item_id string, text string")
    assert lexical.search(docs.limit(0), queries).collect() == []
    assert lexical.search(docs, queries.limit(0)).collect() == []
    assert {(r.item_id, r.rank, r.doc_id) for r in lexical.search(docs, queries).collect()} == {("a", 1, 1), (None, 1, 1)}
    nameless = spark.createDataFrame([(None, "some text"), (1, "some text")], docs.schema)
    assert [(r.rank, r.doc_id) for r in lexical.search(nameless, queries.where("item_id = 'a'")).orderBy("rank").collect()] == [(1, None), (2, 1)]
