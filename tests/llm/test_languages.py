"""Language of texts: odd rows, a count by hand, and accuracy on documents that were not learned from."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hirescope.llm import jobs, languages


def test_letter_runs_are_those_of_each_text():
    texts = ["Été 12", None, "", "a", "!?", "été...", "日本"]
    bucket, row = map(np.concatenate, zip(*languages.letter_runs(pa.array(texts))))
    runs = {}
    for i, text in enumerate(texts):
        plain = "".join(c if c.isalpha() else " " for c in (text or "").lower())
        own = [plain[k:k + n] for n in (1, 2, 3) for k in range(len(plain) - n + 1) if plain[k:k + n].strip()]
        assert np.count_nonzero(row == i) == len(own)
        runs[i] = Counter(own)
    same = lambda i: sorted(bucket[row == i].tolist())
    # Both texts begin with the same word and a mark behind it.
    assert len(set(same(0)) ^ set(same(5))) == len(set(runs[0]) ^ set(runs[5]))


def test_letter_runs_in_pieces(monkeypatch):
    texts = pa.array(["some words", None, "et d'autres, à côté", "x"])
    whole = sorted(zip(*(x.tolist() for x in map(np.concatenate, zip(*languages.letter_runs(texts))))))
    monkeypatch.setattr(languages, "CHARACTERS_AT_ONCE", 3)
    assert sorted(zip(*(x.tolist() for x in map(np.concatenate, zip(*languages.letter_runs(texts)))))) == whole


def test_odd_rows(spark):
    rows = [(0, "the cat", "en", 1), (1, "le chat", "fr", 2), (2, None, "fr", 3), (3, "12 34", "xx", 4), (4, "the", None, 5), (4, "the", None, 5), (5, "", "en", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = languages.learn_languages(docs)
    assert model.names == ["en", "fr"]
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify_languages(docs, model).collect()}
    assert {k: v[0] for k, v in found.items()} == {0: "en", 1: "fr", 2: "und", 3: "und", 4: "en", 5: "und"}
    assert found[2][1] == 0 and 0.5 < found[0][1] <= 1
    assert languages.identify_languages(docs, model).count() == len(rows)
    nothing = languages.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(docs, nothing).collect()} == {"und"}
    assert languages.identify_languages(docs.limit(0), model).collect() == []


def test_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MOST_LANGUAGES", 2)
    docs = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "z")], "text string, lang string")
    with pytest.raises(ValueError):
        languages.learn_languages(docs)


def test_accuracy_on_documents_not_learned_from(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = jobs.run_language_identification(spark, folder)
    truth = jobs.read_table(spark, folder, "documents").select("doc_id", "lang").where("lang is not null")
    hits = [r.lang == r.lang_pred for r in found.where("held_out").join(truth, "doc_id").collect()]
    assert len(hits) > 200 and np.mean(hits) > 0.97
