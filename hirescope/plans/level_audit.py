"""Adverts whose stated job level disagrees with their text.

The level that a text suggests is learned from other adverts only: adverts are dealt into folds by their id, and
each fold is judged by a model of the others.  An advert's own level thus never bears on its suggestion, so a wrong
one cannot confirm itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame, functions as F

from hirescope.session import materialize

FOLDS = 5
FEATURES = 1 << 18


def text_features(num_features: int = FEATURES) -> PipelineModel:
    """Hashed words and word pairs of ``text``, each once."""
    return PipelineModel([
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features, binary=True),
    ])


def job_level_audit(adverts: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``(advert_id, job_level, suggested_level)`` for every advert that states a level.

    Title and summary decide; NULL counts as empty.  All levels are equally likely beforehand, so a rare one is
    suggested as readily as a frequent one.  Where no advert of another fold states a level, the suggestion is NULL.
    """
    text = F.concat_ws(" ", F.coalesce("job_title", F.lit("")), F.lit("|"), F.coalesce("job_summary", F.lit("")))
    stated = adverts.where("job_level is not null").select(
        "advert_id", "job_level", text.alias("text"), F.pmod(F.xxhash64("advert_id"), F.lit(folds)).cast("int").alias("fold"))
    stated = materialize(text_features().transform(stated).select("advert_id", "job_level", "fold", "features"), "level-features")
    counts = stated.groupBy("fold", "job_level").count().collect()
    judged = []
    for fold in range(folds):
        own = stated.where(F.col("fold") == fold)
        others: dict[str, int] = {}
        for row in counts:
            if row["fold"] != fold:
                others[row["job_level"]] = others.get(row["job_level"], 0) + row["count"]
        levels = sorted(others)
        if len(levels) < 2:
            judged.append(own.select("advert_id", "job_level", F.lit(levels[0] if levels else None).cast("string").alias("suggested_level")))
            continue
        names = F.array(*map(F.lit, levels))
        weight = F.create_map(*[F.lit(x) for level in levels for x in (level, 1.0 / others[level])])
        learned = stated.where(F.col("fold") != fold).select(
            "features", (F.array_position(names, F.col("job_level")) - 1).cast("double").alias("label"),
            (weight[F.col("job_level")] * max(others.values())).alias("weight"))
        model = NaiveBayes(weightCol="weight").fit(learned)
        judged.append(model.transform(own).select("advert_id", "job_level", F.get(names, F.col("prediction").cast("int")).alias("suggested_level")))
    return reduce(DataFrame.unionByName, judged)
