"""Job-title variants: one canonical role title, and roles grouped by skills.

Scraped titles spell one role many ways: case, seniority words, separators,
work-mode and shift suffixes, gender tags, level numerals.  The normalizer
strips those with built-in regular expressions (it stays inside generated
code) and names each group of variants by its most posted cleaned spelling.
The clusters go further and group titles whose postings ask for the same
skills, with k-means over TF-IDF skill vectors (``pyspark.ml``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.tokens import row_weight

from hirescope.functions import normalize_skill, skill_tokens
from hirescope.session import materialize

# Seniority and level words dropped from the start of titles and behind separators (matched as whole words).
SENIORITY_WORDS = ["senior", "sr", "junior", "jr", "lead", "principal", "staff", "entry level",
                   "mid level", "trainee", "intern"]
# Roles that start with such a word but need it.
WHOLE_ROLES = ["staff nurse", "staff accountant", "lead generation", "principal investigator"]
# Work-mode, shift and urgency words dropped from titles.
MODE_WORDS = ["remote", "hybrid", "onsite", "on site", "urgent", "night shift", "day shift",
              "full time", "part time", "100%"]
# Trailing level markers dropped from titles.
LEVEL_SUFFIXES = ["i", "ii", "iii", "iv", "v", "1", "2", "3"]


def _words(words) -> str:
    return "|".join(w.replace(" ", r"\s+").replace("%", r"%") for w in words)


def clean_title(title) -> F.Column:
    """Title without seniority, mode words, tags and level suffixes; case kept.

    What follows a comma, dash, bar or slash goes only if it consists of such words, since it may belong to
    the role, as in "Vice President, Finance".
    """
    t = F.col(title) if isinstance(title, str) else title
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    t = F.regexp_replace(t, r"[–—]", "-")
    t = F.regexp_replace(t, r"\([^)]*\)|\[[^\]]*\]", " ")
    t = F.regexp_replace(t, rf"(?i)(\s+[-|/]|,)\s*(({_words(MODE_WORDS + SENIORITY_WORDS + LEVEL_SUFFIXES)})\.?(\s+|$))+$", "")
    t = F.regexp_replace(t, r"[\"“”]", "")
    t = F.regexp_replace(t, r"[_-]", " ")
    t = F.regexp_replace(t, rf"(?i)(^|\s)({_words(MODE_WORDS)})(?=\s|$)", " ")
    t = F.regexp_replace(t, rf"(?i)^\s*((?!({_words(WHOLE_ROLES)})\b)({_words(SENIORITY_WORDS)})\.?\s+)+(?=\S)", "")
    t = F.regexp_replace(t, rf"(?i)\s+({_words(LEVEL_SUFFIXES)})\s*$", "")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def title_key(title) -> F.Column:
    """Case-folded cleaned title; falls back to the trimmed title when nothing is left."""
    t = F.col(title) if isinstance(title, str) else title
    cleaned = clean_title(t)
    return F.lower(F.when(cleaned != "", cleaned).otherwise(F.trim(t)))


def title_normalizer(postings: DataFrame) -> DataFrame:
    """``(job_title, canonical_title, postings)`` for every non-NULL raw title.

    The canonical title of a group of variants is its most posted cleaned
    spelling (ties: least by code point).
    """
    titles = (postings.where(F.col("job_title").isNotNull()).groupBy("job_title")
              .agg(F.sum(row_weight(postings)).cast("long").alias("postings"))
              .withColumn("key", title_key("job_title"))
              .withColumn("clean", clean_title("job_title")))
    spellings = (titles.where(F.col("clean") != "").groupBy("key", "clean")
                 .agg(F.sum("postings").alias("n")))
    canonical = spellings.groupBy("key").agg(
        F.min_by("clean", F.struct(-F.col("n"), F.col("clean"))).alias("canonical_title"))
    return (titles.join(canonical, "key", "left")
            .select("job_title", F.coalesce("canonical_title", F.trim("job_title")).alias("canonical_title"),
                    "postings"))


def title_clusters(wide: DataFrame, k: int = 50, seed: int = 11, num_features: int = 1 << 12) -> DataFrame:
    """``(job_title, cluster, cluster_label, postings)``: titles grouped by requested skills.

    Each title is a TF-IDF vector of the normalized skills its postings list, hashed to ``num_features`` places.  It is
    assembled from per-(title, skill) counts, taken by their logarithm, so a title's row stays small however many
    postings it has; k-means groups the vectors.  ``wide`` may carry a row weight ``w`` (rows standing for several
    wide rows, see :mod:`hirescope.plans.weighted`).  ``k`` is the greatest number of clusters; choose it by the
    number of roles wanted.  A cluster is labelled by the canonical title with most postings in it.
    """
    rows = wide.where(F.col("job_title").isNotNull() & F.col("job_skills").isNotNull())
    # Stored, like the vectors below, since every step of the learning reads them again.
    rows = materialize(rows.select("job_title", "job_skills", row_weight(rows).alias("w")), "title-skills")
    pairs = (rows.select("job_title", "w", F.explode(skill_tokens("job_skills")).alias("s"))
             .select("job_title", "w", normalize_skill("s").alias("skill")).where(F.col("skill") != "")
             .groupBy("job_title", "skill").agg(F.sum("w").alias("n")))
    # A skill stands in the bag once more for every doubling of its count.
    copies = F.array_repeat("skill", (F.floor(F.log2("n")) + 1).cast("int"))
    bags = pairs.groupBy("job_title").agg(F.flatten(F.collect_list(copies)).alias("skills"))
    counts = rows.groupBy("job_title").agg(F.sum("w").cast("long").alias("postings"))
    names = title_normalizer(rows.select("job_title", "w")).select("job_title", "canonical_title")
    data = materialize(bags.join(counts, "job_title").join(names, "job_title"), "title-bags")
    model = Pipeline(stages=[
        HashingTF(inputCol="skills", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ]).fit(data)
    assigned = model.transform(data).select("job_title", "cluster", "canonical_title", "postings")
    labels = (assigned.groupBy("cluster", "canonical_title").agg(F.sum("postings").alias("n"))
              .groupBy("cluster")
              .agg(F.min_by("canonical_title", F.struct(-F.col("n"), F.col("canonical_title"))).alias("cluster_label")))
    return assigned.join(labels, "cluster").select("job_title", F.col("cluster").cast("int").alias("cluster"),
                                                   "cluster_label", "postings")
