"""Main text of web pages: flat text blocks, judged by their own and their neighbours' words and links.

A page is cut into blocks at its block-level tags.  A decision tree, trained on the small labelled table
below, tells the article's blocks from menus, adverts, notices, comments and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hirescope.llm import boosting

# Blocks of made-up pages: words and link density of the block, of the one before and of the one behind it;
# 1 if inside the page's article, -1 if outside of it, 0 if the page marks none; 1 if a tag or name around the
# block marks it as a menu, advert, form or the like; and 1 for main text.
LABELLED_BLOCKS = """
6 1.0 0 0.0 12 0.0 -1 1 0
4 1.0 3 1.0 5 1.0 0 1 0
1 1.0 1 1.0 1 1.0 -1 1 0
12 0.0 1 1.0 9 0.0 -1 1 0
9 0.0 1 1.0 11 0.0 0 1 0
30 0.1 12 0.0 40 0.0 -1 1 0
45 0.0 80 0.0 20 0.0 0 1 0
60 0.0 30 0.0 50 0.0 1 1 0
25 0.0 90 0.0 14 0.0 1 1 0
8 0.4 60 0.0 5 0.5 1 1 0
15 0.0 70 0.0 0 0.0 -1 1 0
14 0.0 55 0.0 0 0.0 -1 0 0
6 0.0 40 0.0 3 0.5 -1 0 0
40 0.2 10 0.6 12 0.3 -1 0 0
90 0.0 15 0.1 10 0.0 -1 0 0
5 0.0 70 0.0 0 0.0 0 1 0
7 0.9 7 0.9 6 1.0 1 0 0
5 1.0 50 0.0 6 1.0 1 0 0
10 0.0 12 0.0 60 0.0 1 0 1
8 0.0 6 1.0 45 0.0 1 0 1
1 0.0 70 0.0 30 0.0 1 0 1
2 0.0 3 0.0 1 0.0 1 0 1
1 0.0 1 0.0 0 0.0 1 0 1
12 0.0 90 0.0 15 0.0 1 0 1
80 0.0 10 0.0 70 0.0 1 0 1
120 0.1 60 0.0 14 0.0 1 0 1
55 0.3 40 0.1 35 0.0 1 0 1
9 0.5 50 0.0 60 0.0 1 0 1
30 0.0 0 0.0 0 0.0 1 0 1
3 0.0 80 0.0 14 0.2 1 0 1
300 0.0 9 0.0 14 0.0 1 0 1
150 0.0 40 0.0 30 0.0 -1 1 0
70 0.0 9 0.0 90 0.0 -1 1 0
20 0.0 1 1.0 15 0.0 -1 1 0
3 0.0 1 1.0 8 0.0 -1 1 0
26 0.0 12 0.0 0 0.0 -1 1 0
7 0.0 150 0.0 0 0.0 -1 1 0
110 0.0 200 0.0 60 0.0 1 1 0
14 0.0 2 0.0 9 0.0 1 1 0
100 0.1 90 0.0 0 0.0 0 1 0
35 0.0 20 0.0 45 0.0 0 1 0
18 0.0 3 0.0 120 0.0 -1 0 0
160 0.0 30 0.0 9 0.0 -1 0 0
2 0.0 9 0.0 70 0.0 -1 0 0
33 0.0 200 0.0 18 0.0 -1 0 0
4 0.0 150 0.0 20 0.0 1 0 1
6 0.0 20 0.0 5 0.0 1 0 1
7 0.0 5 0.0 150 0.0 1 0 1
14 0.0 100 0.0 100 0.0 1 0 1
18 0.1 25 0.0 8 0.0 1 0 1
22 0.0 6 0.0 26 0.0 1 0 1
25 0.0 14 0.0 12 0.0 1 0 1
40 0.0 22 0.0 7 0.0 1 0 1
65 0.0 3 0.0 18 0.0 1 0 1
95 0.2 16 0.0 24 0.0 1 0 1
170 0.0 33 0.0 2 0.0 1 0 1
3 0.0 25 0.0 40 0.0 1 0 1
11 0.0 40 0.0 9 1.0 1 0 1
10 0.0 9 1.0 30 0.0 1 0 1
20 0.0 5 1.0 2 0.0 1 0 1
45 0.0 3 0.5 0 0.0 1 0 1
8 0.1 2 1.0 3 0.0 1 0 1
2 0.0 12 0.3 1 0.0 1 0 1
3 0.0 6 1.0 2 0.0 1 0 1
6 0.0 9 1.0 1 0.0 1 0 1
7 0.0 4 0.8 0 0.0 1 0 1
8 0.0 2 1.0 3 1.0 1 0 1
5 0.0 30 0.5 0 0.0 1 0 1
"""
# Whole made-up pages.  Each line lists a page's blocks in order by their numbers of words: * behind one whose words are
# all links, ~ where half are, and + before main text.  They are learned twice: with marks and without any.
LABELLED_PAGES = """
1* 1* 1* 1* 7 +9 +55 +80 +30 +62 14
2* 1* 3* +6 +45 +20 +90 +12 +70 5* 6* 7* 9
1* 2* 2* 11 8 +12 +140 +60 +4 +95 +33 3* 4* 10
5 3* 3* +8 +25 +110 +40 8~ 12
1* 1* 2* 13 +5 +18 +75 +1 +48 +22 11
4 9 +7 +36 +52 +28 6
+10 +64 +31 +85 2* 2* 15
1* 1* 5 +14 +100 +9 +120 +3 +44 1* 1* 1* 8
2* 2* 12~ 10 +11 +27 +66 +15 +50 +17 16
3* 1* 9 +8 +200 7
1* 1* 1* 6 +3 +42 +38 +6 +29 +58 4* 9* 5
+250 12* 14*
+120
+22
1* 1* +9 +140 +85
2* 2* 8 +11 +47 +30
+14 +60
+7 +36 +240
6 2* 4* 2* +13 +34 +21 +71 +10 +24 +19 13
1* 10 +6 +16 +88 +2 +35 9 4
1* 2* 8 +7 +30 +9 +6 +11 +4 +8 +41 +5 +7 +12 +66 12
3* 3* +12 +8 +5 +10 +9 +3 +14 +26 +7 +9 +18 2* 6
2* 1* 1* 9 +10 +2 +15 +6 +1 +9 +13 +8 +90 +4 +11 +37 10
"""
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "textarea", "button"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
# Words in the class, id or role of an element that holds no main text.
ASIDE_NAMES = set("ad ads advert advertisement advertising banner sponsor sponsored promo promotion sidebar cookie cookies "
                  "consent notice gdpr popup modal overlay newsletter subscribe signup login comment comments disqus respond "
                  "reply replies share sharing social related recommended menu nav navbar navigation breadcrumb breadcrumbs "
                  "footer masthead pagination pager toolbar widget complementary contentinfo search copyright".split())
# Before or behind such a word, these tell how a page is laid out: "has-sidebar", "share-enabled".
LAYOUT_BEFORE, LAYOUT_BEHIND = {"has", "no", "with", "without", "layout"}, {"enabled", "disabled", "layout"}
_NAME = re.compile(r"[a-z]+")


@lru_cache(maxsize=4096)
def _names_aside(value: str) -> bool:
    """Whether a class, id or role has one of ``ASIDE_NAMES`` that is no layout's; most values recur on many pages."""
    for name in value.lower().split():
        words = _NAME.findall(name)
        if any(word in ASIDE_NAMES and LAYOUT_BEFORE.isdisjoint(words[:i]) and LAYOUT_BEHIND.isdisjoint(words[i + 1:])
               for i, word in enumerate(words)):
            return True
    return False


class _Blocks(HTMLParser):
    """Collects [text, words, linked words, inside an article, marked as aside, article marked from outside] for every block.

    The aside mark starts afresh in <main> and <article>, as a wrapper's name may mean a part beside them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        # Open elements, each with the three marks and the link state as they were before it.
        self.open: list[tuple[str, int, int, int, int]] = []
        self.article = self.aside = self.around = self.links = 0
        self.hidden = ""
        self.text: list[str] = []
        self.linked: list[str] = []

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed, so none are counted."""
        return j

    def cut(self) -> None:
        if self.text:
            words = "".join(self.text).split()
            if words:
                self.blocks.append([" ".join(words), len(words), len(" ".join(self.linked).split()), self.article > 0, self.aside > 0, self.around > 0])
            self.text, self.linked = [], []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.links = int(any(key == "href" for key, _ in attrs))
        elif tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.cut()
            if tag in VOID or tag == "p":
                return
            aside = tag in ASIDE or tag == "header" and not self.article or tag not in ("html", "body", *ARTICLE) and any(
                _names_aside(value) for key, value in attrs if key in ("class", "id", "role") and value)
            self.open.append((tag, self.article, self.aside, self.around, self.links))
            if tag in ARTICLE:
                self.article += 1
                self.around = self.around + self.aside if tag == "article" else 0
                self.aside = 0
            self.aside += aside

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden:
                self.hidden = ""
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE:
            self.cut()
            if any(tag == name for name, *_ in self.open):
                while True:
                    name, self.article, self.aside, self.around, self.links = self.open.pop()
                    if name == tag:
                        break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked.append(data)


def page_blocks(html: str) -> list[list]:
    """The blocks of a page: text, words, linked words, whether inside the article, whether marked as aside.

    Marks around an article count only beside an article without any: so comments and teasers stay aside, but
    not the only article of a page.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.cut()
    free = any(article and not aside and not around for *_, article, aside, around in parser.blocks)
    return [[*block, aside or around and free] for *block, aside, around in parser.blocks]


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """Words and link density of every block of a page, followed by those of the block before and the block behind."""
    padded = np.pad(own, ((1, 1), (0, 0)))
    return np.column_stack([own, padded[:-2], padded[2:]])


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Texts of a page's blocks and their features, as in ``LABELLED_BLOCKS`` without the label."""
    blocks = page_blocks(html)
    if not blocks:
        return [], np.empty((0, 8))
    own = np.array([(n, min(linked / n, 1.0)) for _, n, linked, _, _ in blocks])
    inside = np.array([b[3] for b in blocks])
    place = np.where(inside, 1, -1 if inside.any() else 0)
    return [b[0] for b in blocks], np.column_stack([with_neighbours(own), place, [b[4] for b in blocks]])


@lru_cache(maxsize=1)
def block_tree() -> boosting.Trees:
    """The decision tree: a single one, grown on the labelled blocks until they are told apart."""
    table = [np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)]
    for page in LABELLED_PAGES.strip().splitlines():
        blocks = [(float(b.strip("+*~")), 1.0 if "*" in b else 0.5 if "~" in b else 0.0) for b in page.split()]
        main = np.array(["+" in b for b in page.split()], float)
        for place, aside in ((2 * main - 1, 1 - main), (2 * main - 1, 0 * main), (0 * main, 0 * main)):
            table.append(np.column_stack([with_neighbours(np.array(blocks)), place, aside, main]))
    table = np.concatenate(table)
    return boosting.fit(table[:, :-1], table[:, -1], [0] * 8, trees=1, depth=9, rate=1.0, penalty=0.01, least=0.1)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty for a null or a page without any."""
    texts, features = text_blocks(html or "")
    if not texts:
        return ""
    return " ".join(t for t, p in zip(texts, block_tree().score(features)) if p >= 0.5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``text`` and its number of code points for every row of ``pages`` (page_id, url, html)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
