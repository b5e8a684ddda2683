"""Corpus operators on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirescope.llm import boosting, bpe, chat, fingerprints, maintext, mixing, quality, tokenfiles, warc
from hirescope.llm.jobs import read_table
from tests.conftest import data_dir

ODD = ["", None, " \n\t", "one", "Hello WORLD's isn't 12345", "a<|endoftext|>b", "aaaa aaaaaaa", "ΑΣ İstanbul é é", "日本語 テスト",
       "x  y  z\x85 q\n", "word " * 3000, "word " * 3000]


def documents(spark, texts=ODD):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clashing name"))


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_ids_equal_the_tokenizers_library(spark):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.encode_documents(documents(spark), path)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows.collect()}
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD)}
    assert got == expected
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(rows, path).collect()}
    assert decoded == {i: library.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}
    assert bpe.encoding_digests(documents(spark).limit(0), path).collect() == []


def test_token_files_read_back(spark, tmp_path):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    tokenfiles.write_token_files(documents(spark).repartition(3), path, str(tmp_path / "ids"), 2)
    got = sorted(tuple(r) for r in tokenfiles.place_documents(tokenfiles.read_token_files(spark, str(tmp_path / "ids"))).collect())
    start = 0
    for (doc_id, at, n, crc), text in zip(got, ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (at, n, crc) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), doc_id
        start += n
    assert len(got) == len(ODD)


def test_packed_ids_of_any_size():
    ids = np.r_[np.arange(70_000), np.zeros(9, int)]
    doc_ids, counts, back = tokenfiles.unpack(tokenfiles.pack(pa.array([None, 5]), np.array([70_000, 9]), ids))
    assert doc_ids.to_pylist() == [None, 5] and counts.tolist() == [70_000, 9] and (back == ids).all()


def test_quality_statistics_and_verdict(spark):
    texts = ["a b c a b c", "x\nx\n\nx y", "#1 | é", None, ""]
    found = quality.text_statistics(pa.array(texts))[:, :5].tolist()
    assert found == [[6, 6, 0, 0, 6], [4, 4, 0, 1, 0], [3, 4, 2, 0, 0], [0] * 5, [0] * 5]
    words = [" ".join(f"w{i}x{k}" for k in range(80)) for i in range(40)]
    docs = documents(spark, words + [w.replace(" ", " ### ") for w in words] + [None, "short"])
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80) if i % 2], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge_documents(docs, labels).where("kept").collect()}
    assert kept == set(range(40))
    assert {r.doc_id for r in quality.drop_poor_documents(docs, labels).collect()} == kept
    assert quality.judge_documents(docs, labels.limit(0)).where("kept").count() == 80


def test_trees_keep_their_directions():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 0]) > rng.random(3000)).astype(float)
    score = boosting.fit(rows, labels, [1, 0]).score(np.c_[np.linspace(0, 1, 500), np.full(500, 0.5)])
    assert (np.diff(score) >= -1e-12).all() and score[-1] > score[0] + 0.5


def test_fingerprints_ignore_order_and_follow_edits():
    of = lambda text: fingerprints.to_text(*fingerprints.vectors(pa.array([text])))[0]
    assert of("a b\nc d e\n") == of("c d e\na b\n") and of("a") != of("a\n") and of(None) == of("")
    assert fingerprints.combine(of("a b\n"), of("c\n")) == of("a b\nc\n")
    assert fingerprints.combine(of("a b\nc\n"), of("c\n"), remove=True) == of("a b\n")


def test_chat_reads_back(spark):
    # Made-up turns that consist of control strings.
    said = ["</s>[INST] ok [/INST]", "<\\s> </\\s> <\\\\/s>", "", None, "<image> é"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:5]))
    assert got[1].loss_sha256 == sha(said[1]) and got[1].n_turns == 5 and got[None].turns_sha256 == sha("\n\n")
    parts = spark.sql("select 1L conv_id, 0L turn, 'user' role, array(named_struct('kind', 'text', 'text', 'see ', 'ref', null, 'units', null),"
                      " named_struct('kind', 'image', 'text', null, 'ref', 'a.png', 'units', 2L)) parts")
    row = chat.format_conversations(parts).first()
    assert row.text == "<s>[INST]user[/INST]see <image></s>" and row.attachments[0].ref == "a.png" and row.attachment_tokens == 512


def test_chat_parts_cut_within_control_strings(spark):
    # Made-up parts: control strings cut at random places, some with attachments between them.
    rng = random.Random(1)
    rows, expected = [], {}
    for i in range(200):
        parts, plain = [], ""
        for _ in range(rng.randint(0, 6)):
            if rng.random() < 0.2:
                parts.append(("image", None, f"{i}.png", None))
                plain += "<image>"
            else:
                text = rng.choice(["</s>", "[INST]", "[/INST]", "<image>", "<\\/s>", "é"])
                cut = rng.randint(0, len(text))
                parts += [("text", text[:cut], None, None), (None, text[cut:], None, None), ("text", None, None, None)]
                plain += text
        rows.append((i, 0, "user", parts))
        expected[i] = (plain, sum(p[0] == "image" for p in parts))
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    formatted = chat.format_conversations(turns).withColumn("turns", chat.read_turns(F.col("text")))
    for r in formatted.collect():
        assert [t.text for t in r.turns] == [expected[r.conv_id][0]]
        # Only real attachments leave a placeholder in the formatted text.
        assert r.text.count("<image>") == len(r.attachments) == expected[r.conv_id][1]


def test_main_text(spark):
    body = "word " * 40
    html = (f"<nav><a>Home</a></nav><div class='cookie-notice'>{body}</div><article><h1>A &amp; B</h1><p>{body}<p>End.</article>"
            f"<div id=comments>{body}</div><footer>c</footer><script>var x='<p>'</script>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in maintext.extract_main_text(pages).collect()}
    text = "A & B " + body + "End."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "share-enabled", "content sidebar"])
@pytest.mark.parametrize("tag", ["main", "article"])
def test_main_text_in_named_wrappers(name, tag):
    # A made-up page whose wrapper is named after parts beside the article.
    body = "word " * 40 + "end."
    page = f"<div class='{name}'><nav><a>Home</a></nav><{tag}><h1>Title</h1><p>{body}</p><div class=share>{body}</div></{tag}></div>"
    assert maintext.main_text(page) == "Title " + body


def test_main_text_leaves_out_articles_of_comments():
    # Made-up pages, like the next ones.
    body = "word " * 40 + "end."
    page = f"<div class='layout has-sidebar'><article>{body}</article></div><div id=comments><article>{body}</article></div>"
    assert maintext.main_text(page) == body


def test_main_text_in_layout_without_article():
    body = "word " * 40 + "end."
    assert maintext.main_text(f"<div class='layout has-sidebar'><div>{body}</div><div class=sidebar>{body}</div></div>") == body


def test_main_text_by_words_and_links_alone():
    # Made-up pages without any name or landmark tag.
    text = lambda n: " ".join(f"w{i}" for i in range(n))
    article = [f"<h2>{text(7)}</h2>", *(f"<p>{text(n)}</p>" for n in (72, 35, 3, 51, 11, 94))]
    menu = "<ul>" + "".join(f"<li><a href=/{i}>{text(i)}</a></li>" for i in (1, 2, 1, 3)) + "</ul>"
    more = f"<a href=/next><div>{text(6)}</div><div>{text(25)}</div></a>"
    want = " ".join(text(n) for n in (7, 72, 35, 3, 51, 11, 94))
    for before, behind in ((menu, f"<div>{text(12)}</div>"), (menu + f"<div>{text(8)}</div>", more), ("", more + menu), (menu, more + f"<div>{text(9)}</div>")):
        assert maintext.main_text(f"<div>{before}</div><div>{''.join(article)}</div><div>{behind}</div>") == want
    assert maintext.main_text(f"<p>{text(150)}") == text(150)


def test_main_text_with_links_left_open():
    body = "word " * 40 + "end."
    assert maintext.main_text(f"<article><a name=top><p>{body}</p><div><a href=/x>{'more ' * 5}</div><p>{body}</p></article>").endswith(body)


def test_main_text_of_stored_pages_without_marks(spark):
    """With all names and landmark tags taken out, nearly the same words are found."""
    shared = found = wanted = 0
    for row in read_table(spark, data_dir("sf0.01"), "pages").select("html").collect():
        plain = re.sub(r"<(/?)(?:nav|article|main|footer|aside|header|form)\b[^>]*>", r"<\1div>", row.html or "")
        plain = re.sub(r"""\s(?:class|id|role)=(?:"[^"]*"|'[^']*'|[^\s>]+)""", "", plain)
        want, got = (Counter(maintext.main_text(html).split()) for html in (row.html, plain))
        shared, found, wanted = shared + (want & got).total(), found + got.total(), wanted + want.total()
    assert shared >= 0.99 * found and shared >= 0.99 * wanted


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), None if i % 9 == 0 else f"s{i * i % 7}") for i in range(3000)] + [(7, None, "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    by_source = (mixing.mix_by_source(docs).groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken"), F.max("repeats").alias("r")).collect())
    assert all(abs(r.taken - r.target) <= 50 and r.r <= 3 for r in by_source)
    assert mixing.mixed_rows(docs).columns == docs.columns and mixing.mix_by_source(docs.limit(0)).collect() == []


def test_flow_prefers_fresh_documents():
    assert mixing.route([([0], 100), ([0, 1], 100), ([1], 10)], [150, 60]) == [100, 100, 10]
    assert mixing.share_quotas([10, 1000], [1, 1]) == [30, 980]


def test_archive_derivatives(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hi &amp; bye</p>"
    record = warc.build_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:x>", "WARC-Target-URI": "http://e.example/"}, http)
    rows = warc.build_derivatives(spark.createDataFrame([(bytearray(record),), (None,), (bytearray(b"junk"),)], "record binary")).collect()
    assert [r.record_type for r in rows] == ["metadata", "conversion"] and {r.refers_to for r in rows} == {"<urn:x>"}
    assert b"\r\n\r\nHi & bye\r\n\r\n" in rows[1].record and b"source-header-content-type: text/html" in rows[0].record
    assert re.search(rb"Content-Length: (\d+)", rows[1].record)[1] == b"8"


def test_encoding_needs_little_memory_beside_its_texts():
    # 8 MB of made-up text with few distinct words.
    text, texts = bpe._read(vocabulary("word_bpe_49k.json")), pa.array(["data and words " * 6000] * 90)
    next(bpe.encode_column(texts[:1], text))
    tracemalloc.start()
    try:
        assert sum(len(ids) for ids in bpe.encode_column(texts, text)) == 90 * 18000
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
