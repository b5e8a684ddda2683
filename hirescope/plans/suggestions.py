"""'Did you mean' hints: for a search that finds nothing, the existing title closest in spelling.

Within edit distance r, a text cut into r + 1 pieces keeps at least one piece whole.  So only titles that hold a
run of characters of some piece are compared, each piece choosing its rarest run.  The radius widens for texts that
find no title; those still without one are too far from every title for shared runs to help, and are compared with
all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hirescope.operators.search import GRAM, title_index
from hirescope.plans.searches import zero_result_searches
from hirescope.session import materialize

RADII = (1, 3, 7)


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each text the closest title: by distance, then most rows, then least by code point."""
    best = F.min(F.struct("distance", (-F.col("rows")).alias("fewer"), "title")).alias("best")
    return pairs.groupBy("text").agg(best).select("text", "best.title", "best.distance")


def _pieces(radius: int) -> Column:
    """The runs of up to three characters in each of radius + 1 pieces of ``text``, as (piece, run)."""
    cut = lambda i: F.floor(i * F.length("text") / (radius + 1)).cast("int")

    def runs(i: Column) -> Column:
        width = F.least(cut(i + 1) - cut(i), F.lit(GRAM))
        starts = F.sequence(cut(i) + 1, cut(i + 1) - width + 1)
        return F.transform(starts, lambda at: F.struct(i.alias("piece"), F.substring("text", at, width).alias("gram")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(radius)), runs))


def closest_titles(texts: DataFrame, titles: DataFrame, radii: tuple[int, ...] = RADII) -> DataFrame:
    """``(text, title, distance)``: for every distinct ``text`` the closest of ``titles`` (low, title, rows) by ``low``.

    ``rows`` breaks ties.  The result is exact at any distance; without titles it is empty.
    """
    titles = materialize(titles, "titles")
    grams, frequency = title_index(titles.select(F.col("low").alias("job_title")))
    index = materialize(grams.withColumnRenamed("job_title", "low"), "title-grams")
    frequency = materialize(frequency, "gram-counts")
    left, found = materialize(texts, "texts"), []
    for radius in radii:
        # Pieces of one character occur in most titles, so shorter texts wait for the last step.
        runs = left.where(F.length("text") >= 2 * (radius + 1)).select("text", F.explode(_pieces(radius)).alias("p")).select("text", "p.*")
        rarest = runs.join(frequency, "gram", "left").groupBy("text", "piece").agg(F.min_by("gram", F.coalesce("titles", F.lit(0))).alias("gram"))
        likely = rarest.select("text", "gram").distinct().join(index, "gram").where(F.abs(F.length("text") - F.length("low")) <= radius)
        near = likely.select("text", "low").distinct().withColumn("distance", F.levenshtein("text", "low", radius)).where("distance >= 0")
        found.append(materialize(_nearest(near.join(titles, "low")), "suggestions"))
        left = materialize(left.join(found[-1], "text", "left_anti"), "texts")
    # What is left is a stated set of texts, each of which has to see every title.
    every = left.crossJoin(titles).withColumn("distance", F.levenshtein("text", "low"))
    result = _nearest(every)
    for part in found:
        result = result.unionByName(part)
    return result


def search_suggestions(searches: DataFrame, titled: DataFrame) -> DataFrame:
    """``(title_text, suggestion, distance)`` for every searched text that matches no title of the wide table.

    ``titled`` holds ``job_title`` and ``job_count``, its number of wide-table rows.  Case does not count.  Ties go to
    the title with more rows, then to the least by code point.  Without any title both are NULL.
    """
    missed = materialize(zero_result_searches(searches, titled).select("title_text", F.lower("title_text").alias("text")), "missed-texts")
    titles = titled.where("job_title is not null").groupBy("job_title").agg(F.sum("job_count").alias("rows"))
    # Of titles that differ in case only, one can be the suggestion.
    best = F.min(F.struct((-F.col("rows")).alias("fewer"), F.col("job_title").alias("title"))).alias("best")
    titles = titles.groupBy(F.lower("job_title").alias("low")).agg(best).select("low", "best.title", (-F.col("best.fewer")).alias("rows"))
    closest = closest_titles(missed.select("text").distinct(), titles)
    return missed.join(closest, "text", "left").select("title_text", F.col("title").alias("suggestion"), F.col("distance").cast("int").alias("distance"))
