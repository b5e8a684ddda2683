"""Matching many search texts against many titles without a cross join.

A search text T matches a title when the title contains T, with ``%`` and
``_`` as wildcards.  Any matching title therefore contains T's longest run of
literal characters, and so every substring of that run.  The index holds,
for each distinct title, its distinct substrings of one to three characters
(its "grams") plus the empty gram.  Each search picks the rarest gram of its
longest literal run (the whole run when it is shorter than three) and joins
the index on it; only those candidate titles are checked with LIKE.

The candidate set of a search is the set of titles containing its rarest
gram, which is usually close to the answer.  A search with no literal
character (empty, ``%``, ``__``) joins on the empty gram, i.e. every title --
which is what such a search matches.  Both sides are distinct values (titles,
texts), never wide-table rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import contains_pattern_col

GRAM = 3


def title_grams(titles: DataFrame, title_col: str = "job_title") -> DataFrame:
    """``(gram, job_title)``: distinct 1..3-character substrings of each title, and ''."""
    t = F.col(title_col)

    def cut(width: int):
        return lambda i: F.substring(t, i, width)

    grams = F.array_distinct(F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(t) - n + 1, F.lit(0))), cut(n))
        for n in range(1, GRAM + 1)
    ] + [F.array(F.lit(""))])))
    # ``sequence(1, 0)`` is [1, 0]: short titles add a few shorter grams,
    # which are still substrings of the title and so never lose a match.
    return (titles.where(t.isNotNull()).select(t.alias("job_title")).distinct()
            .select(F.explode(grams).alias("gram"), "job_title"))


def search_grams(texts: DataFrame, text_col: str = "title_text") -> DataFrame:
    """``(title_text, gram)``: the grams of each text's longest literal run."""
    runs = F.split(F.col(text_col), "[%_]", -1)
    longest = F.array_max(F.transform(runs, lambda r: F.struct(F.length(r).alias("n"), r.alias("r"))))["r"]
    width = F.least(F.length(longest), F.lit(GRAM))
    grams = F.when(width == 0, F.array(F.lit(""))).otherwise(
        F.transform(F.sequence(F.lit(1), F.length(longest) - width + 1), lambda i: F.substring(longest, i, width)))
    return (texts.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("title_text")).distinct()
            .select("title_text", F.explode(F.array_distinct(grams)).alias("gram")))


def title_index(titles: DataFrame, title_col: str = "job_title"):
    """``(index, frequency)``: the gram index of the titles and each gram's title count.

    Build it once and reuse it for many batches of searches.
    """
    index = title_grams(titles, title_col)
    return index, index.groupBy("gram").agg(F.count("*").alias("titles"))


def match_with_index(texts: DataFrame, index: DataFrame, frequency: DataFrame,
                     text_col: str = "title_text") -> DataFrame:
    """``(title_text, job_title)`` using a prebuilt :func:`title_index`."""
    wanted = search_grams(texts, text_col).join(frequency, "gram", "left")
    # A gram absent from the index means no title can match the search.
    key = (wanted.groupBy("title_text")
           .agg(F.min_by("gram", F.struct(F.coalesce("titles", F.lit(0)), "gram")).alias("gram"),
                F.min(F.coalesce("titles", F.lit(0))).alias("titles"))
           .where(F.col("titles") > 0).select("title_text", "gram"))
    candidates = key.join(index, "gram")
    return (candidates.where(F.like(F.col("job_title"), contains_pattern_col("title_text")))
            .select("title_text", "job_title"))


def match_searches(texts: DataFrame, titles: DataFrame, text_col: str = "title_text",
                   title_col: str = "job_title") -> DataFrame:
    """``(title_text, job_title)`` for every distinct text and every title it matches."""
    index, frequency = title_index(titles, title_col)
    return match_with_index(texts, index, frequency, text_col)
