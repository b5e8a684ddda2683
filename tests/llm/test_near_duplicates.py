"""Near-duplicate components against brute force over made-up texts."""

import random

import pytest

from hirescope.llm import near_duplicates


def shingles(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    ids = {}
    for (i, _), x in zip(rows, label):
        ids[x] = min(ids.get(x, i), i)
    return sorted((i, len(s), ids[x]) for (i, _), s, x in zip(rows, sets, label))


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    texts = []
    for size in (60, 200, 120):
        base = [word() for _ in range(size)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, size // 25))):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(30)) for _ in range(20)]
    texts += ["", None, " \n", "one two", "One\ttwo", "one two three", "a b c d e", "A B C D E", texts[0], texts[0].upper(), "é É é É é"]
    rng.shuffle(texts)
    return list(enumerate(texts, 3))


@pytest.mark.parametrize("block", [2_000_000, 1_500])
def test_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rows = made_up_rows()
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "x y z"), (None, None), (4, "x y z")], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {(None, 4, False), (None, None, True), (4, 4, True)}


def test_repeated_rows_beside_a_near_copy(spark):
    # Made-up texts: two rows with equal shingles, three times each, and a near copy of them.
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join(words[:-1] + ["other"])
    rows = [(5, text), (6, text.upper())] * 3 + [(4, near)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(4, 4)] + [(5, 4)] * 3 + [(6, 4)] * 3


def test_few_texts_without_family_are_shuffled(spark, monkeypatch):
    docs = spark.range(100_000).selectExpr("id", "xxhash64(id) as row_id")
    wanted = docs.where("id % 10 = 0")
    sifted = {r.id for r in near_duplicates._sift(docs, wanted).collect()}
    assert sifted >= set(range(0, 100_000, 10))
    assert len(sifted) < 10_200
    assert near_duplicates._sift(docs, wanted.limit(0)).count() == 0
    # Far more rows than bits: everything passes, nothing is lost.
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", 64)
    assert near_duplicates._sift(docs, wanted).count() == 100_000
