"""Removed repeats against brute force over made-up texts."""

import hashlib
import random

import pyarrow as pa

from hirescope.llm import bytetext, repeats


def expected(rows):
    """Per row: bytes, removed bytes, removed runs and the digest of the rest."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            window = raw[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(window)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(raw)))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[doc_id] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return sorted((i, *out[i]) for i, _ in rows)


def made_up_rows():
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    passages = [text(n) for n in (60, 99, 100, 101, 130, 180, 400)]
    texts = ["", None, "a" * 99, "a" * 100, "a" * 350, "ab" * 200, "x" + "ab" * 90, text(2500)]
    for _ in range(120):
        parts = [text(rng.randrange(0, 90))]
        for _ in range(rng.randrange(0, 4)):
            passage = rng.choice(passages)
            cut = rng.randrange(0, 30)
            parts += [passage[cut:], text(rng.randrange(0, 120))]
        texts.append("".join(parts))
    texts += texts[20:30]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return rows + rows[:5]


def test_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = [tuple(r) for r in repeats.repeat_digests(docs).collect()]
    assert sorted(got) == expected(rows)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 4_000)
    monkeypatch.setattr(repeats, "ARRAY_SYMBOLS", 500)
    assert sorted(tuple(r) for r in repeats.repeat_digests(docs).collect()) == expected(rows)


def shared_passage_rows(n):
    """Made-up texts that share one passage, each with other text before and behind it."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(150)
    return [(i, text(60) + passage + text(60)) for i in range(n)]


def test_passage_with_many_surroundings(spark):
    rows = shared_passage_rows(500)
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string").repartition(3)
    assert sorted(tuple(r) for r in repeats.repeat_digests(docs).collect()) == expected(rows + rows[:9])


def test_arrays_of_a_crowded_anchor_are_bounded(monkeypatch):
    rows, sizes, sort = shared_passage_rows(300), [], repeats.suffix_array
    monkeypatch.setattr(repeats, "suffix_array", lambda text: sizes.append(len(text)) or sort(text))
    monkeypatch.setattr(repeats, "CROWD", 100)
    texts = pa.array([t for _, t in rows])
    found, row = repeats.window_fragments(*bytetext.text_bytes(texts))
    opened = [[{"start": int(f["start"]), "windows": int(f["windows"]), "ahead": int(f["ahead"]), "gram": int(f["gram"].view("i8")), "crowded": True}
               for f in found[row == i]] for i, _ in rows]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("windows", pa.int32()), ("ahead", pa.int32()), ("gram", pa.int64()), ("crowded", pa.bool_())]))
    ids = pa.array([i for i, _ in rows])
    batch = pa.RecordBatch.from_arrays([ids, ids, texts, pa.array(opened, kind)], ["doc_id", "row_id", "text", "open"])
    spans = repeats._settle_arrays(pa.Table.from_batches(repeats._cut_fragments(batch.slice(k, 100) for k in (0, 100, 200)))).to_pylist()
    got = sorted((s["row_id"], s["start"] + k) for s in spans for k in range(s["windows"]))
    seen, repeated = set(), []
    for i, text in rows:
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                repeated.append((i, k))
            seen.add(text[k:k + 100])
    assert got == repeated and max(sizes) <= repeats.ARRAY_SYMBOLS + 200


def test_remove_keeps_columns_and_empty_tables(spark):
    same = "made up text of over a hundred bytes, " * 4
    docs = spark.createDataFrame([(2, "b " + same, 1), (1, same, 2), (None, None, 3)], "doc_id long, text string, spans long")
    got = {r.doc_id: (r.text, r.spans) for r in repeats.remove_repeats(docs).collect()}
    assert got[2] == ("b", 1) and got[None] == (None, 3) and len(got[1][0]) < len(same)
    assert repeats.remove_repeats(docs.limit(0)).collect() == []
