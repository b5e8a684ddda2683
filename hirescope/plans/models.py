"""Learned views of the adverts, trained and applied with ``pyspark.ml``.

* ``job_level_classifier``: logistic regression on hashed TF-IDF of title and
  summary words, trained on postings whose level is known, predicting the
  level of postings where it is missing.
* ``skill_embeddings``: random projection of how often skills are listed
  together, so skills of the same lists get nearby vectors.
* ``summary_topics``: LDA topics of advert summaries, with each posting's
  topic mixture.
* ``skill_tagger``: skills for postings without a list, learned from how
  often a skill named in a summary is also listed for that posting.

Training and scoring are distributed Spark jobs; features are hashed, so no
word is left out and model size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import normalize_skill, skill_tokens
from hirescope.operators.versions import latest_versions
from hirescope.session import materialize

LEVELS = ["Associate", "Mid senior"]


def link_texts(summaries: DataFrame) -> DataFrame:
    """``(job_link, text)``: all distinct summaries of each link, in order of their text."""
    return (summaries.where(F.col("job_link").isNotNull() & F.col("job_summary").isNotNull())
            .groupBy("job_link").agg(F.array_join(F.sort_array(F.collect_set("job_summary")), " ").alias("text")))


def posting_texts(postings: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(job_link, job_title, job_level, text)``: newest posting version with its summaries."""
    latest = latest_versions(postings).select("job_link", "job_title", "job_level")
    return latest.join(link_texts(summaries), "job_link", "left").select(
        "job_link", "job_title", "job_level",
        F.concat_ws(" ", F.coalesce("job_title", F.lit("")), F.coalesce("text", F.lit(""))).alias("text"))


def level_pipeline(num_features: int = 1 << 16) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.1),
    ])


def labelled(texts: DataFrame) -> DataFrame:
    return texts.where(F.col("job_level").isin(*LEVELS)).withColumn(
        "label", (F.col("job_level") == LEVELS[1]).cast("double"))


def job_level_classifier(postings: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(job_link, job_title, job_level, predicted_level, probability, filled_level)``.

    One row per current posting (newest version of each link).
    ``filled_level`` keeps a known level and uses the prediction where the
    level is missing or not one of the two known values.  The model is
    regularized so that text without signal falls back to the class prior.
    """
    texts = posting_texts(postings, summaries)
    model = level_pipeline().fit(labelled(texts))
    scored = model.transform(texts)
    p = vector_to_array("probability")[1]
    predicted = F.when(p >= 0.5, F.lit(LEVELS[1])).otherwise(F.lit(LEVELS[0]))
    known = F.coalesce(F.col("job_level").isin(*LEVELS), F.lit(False))
    return scored.select("job_link", "job_title", "job_level", predicted.alias("predicted_level"),
                         F.greatest(p, 1 - p).alias("probability"),
                         F.when(known, F.col("job_level")).otherwise(predicted).alias("filled_level"))


def skill_embeddings(skill_lists: DataFrame, size: int = 32, seed: int = 5) -> DataFrame:
    """``(skill, vector)``: a vector of length 1 for every raw skill token.

    Every skill has a random direction of ``size`` signs, taken from its hash.  A
    skill's vector is the sum of the directions of all skills in its lists, itself
    included, so it stands for the counts of how often they are listed together.
    A list is summed once, whatever its length.
    """
    tokens = F.array_distinct(F.filter(skill_tokens("job_skills"), lambda t: t != ""))
    hashes = F.transform("skills", lambda t: F.array(*[F.xxhash64(t, F.lit(seed + k)) for k in range(-(-size // 64))]))
    lists = (skill_lists.where(F.col("job_skills").isNotNull()).select(tokens.alias("skills"))
             .where(F.size("skills") > 0).select("skills", F.flatten(hashes).alias("hashes")))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            skills = batch.column("skills")
            length = np.diff(skills.offsets.to_numpy())
            names = skills.flatten().dictionary_encode()
            bits = np.unpackbits(batch.column("hashes").flatten().to_numpy().view(np.uint8).reshape(len(names), -1), axis=1)
            total = np.add.reduceat(bits[:, :size] * 2.0 - 1, np.cumsum(length) - length)
            name, of = names.indices.to_numpy(), np.repeat(np.arange(len(length)), length)
            order = np.argsort(name, kind="stable")
            first = np.flatnonzero(np.r_[True, np.diff(name[order]) != 0])
            vectors = np.add.reduceat(total[of[order]], first)
            ends = np.arange(0, vectors.size + 1, size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(name[order][first])), pa.ListArray.from_arrays(ends, pa.array(vectors.reshape(-1)))], ["skill", "part"])

    sums = (lists.mapInArrow(project, "skill string, part array<double>").groupBy("skill")
            .agg(F.array(*[F.sum(F.col("part")[i]) for i in range(size)]).alias("sums")))
    norm = F.sqrt(F.aggregate("sums", F.lit(0.0), lambda a, x: a + x * x))
    return sums.withColumn("norm", norm).select(
        "skill", F.transform("sums", lambda x: F.when(F.col("norm") > 0, x / F.col("norm")).otherwise(0.0)).alias("vector"))


def summary_topics(summaries: DataFrame, k: int = 8, num_features: int = 1 << 18, seed: int = 3, max_iter: int = 10):
    """``(job_link, topic, topic_weight, mixture)``: each posting's topic mixture.

    ``topic`` is the posting's strongest topic.  The topics themselves are
    returned by :func:`topic_terms` from the same fitted model.
    """
    model, _, counts = _topic_model(summaries, k, num_features, seed, max_iter)
    mixed = model.stages[-1].transform(counts).select("job_link", vector_to_array("topicDistribution").alias("mixture"))
    best = F.array_max(F.transform("mixture", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    return mixed.select("job_link", best["i"].cast("int").alias("topic"), best["w"].alias("topic_weight"),
                        "mixture")


def fit_topics(summaries: DataFrame, k: int = 8, num_features: int = 1 << 18, seed: int = 3, max_iter: int = 10):
    """The fitted pipeline and its texts."""
    return _topic_model(summaries, k, num_features, seed, max_iter)[:2]


def _topic_model(summaries: DataFrame, k: int, num_features: int, seed: int, max_iter: int):
    """The fitted pipeline, its texts, and their word counts ``(job_link, features)``.

    Words and their counts are stored, since each round of LDA reads them again.  Every word counts but for English stop words.  LDA gives each hashed feature some weight beforehand, which would outweigh the words
    of a small corpus, so there are about eight features a word and ``num_features`` at most.
    """
    docs = link_texts(summaries)
    split = PipelineModel([
        RegexTokenizer(inputCol="text", outputCol="raw", pattern=r"[^\p{L}]+", toLowercase=True),
        StopWordsRemover(inputCol="raw", outputCol="words"),
    ])
    words = materialize(split.transform(docs).select("job_link", "words"), "topic-words")
    distinct = words.select(F.explode("words").alias("word")).agg(F.approx_count_distinct("word")).first()[0]
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=min(num_features, 1 << (8 * distinct).bit_length()))
    counts = materialize(hashing.transform(words).select("job_link", "features"), "topic-counts")
    topics = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="features").fit(counts)
    return PipelineModel([*split.stages, hashing, topics]), docs, counts


def topic_terms(model, docs: DataFrame, terms: int = 10) -> DataFrame:
    """``(topic, term, weight)``: the leading words of each fitted topic; of words with one hash, the most frequent."""
    place = F.udf(lambda v: int(v.indices[0]), "int")
    words = PipelineModel(model.stages[:2]).transform(docs).select(F.explode("words").alias("term")).groupBy("term").count()
    placed = model.stages[2].transform(words.withColumn("words", F.array("term"))).select(place("features").alias("idx"), "term", "count")
    named = placed.groupBy("idx").agg(F.max_by("term", F.struct("count", "term")).alias("term"))
    return (model.stages[3].describeTopics(terms).select("topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("z"))
            .select("topic", F.col("z.termIndices").alias("idx"), F.col("z.termWeights").alias("weight"))
            .join(named, "idx").select("topic", "term", "weight"))


def plain_phrase(text) -> F.Column:
    """Lower-cased words with one space between them; marks other than ``+#./`` and those at a word's end go."""
    kept = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}+#./ ]", " ")
    return F.trim(F.regexp_replace(F.regexp_replace(kept, r"[./]+(?=\s|$)", " "), r"\s+", " "))


def mentioned_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(job_link, phrase)``: every one of ``phrases`` (phrase) that stands in a text of a link as whole words.

    A phrase is looked for only in the texts that hold its longest word.
    """
    plain = texts.select("job_link", plain_phrase("text").alias("text"))
    words = plain.select("job_link", F.explode(F.array_distinct(F.split("text", " "))).alias("word")).distinct()
    longest = F.array_max(F.transform(F.split("phrase", " "), lambda w: F.struct(F.length(w), w.alias("word"))))["word"]
    likely = words.join(phrases.select("phrase", longest.alias("word")), "word").groupBy("job_link").agg(F.collect_set("phrase").alias("phrases"))
    spaced = lambda c: F.concat(F.lit(" "), c, F.lit(" "))
    found = F.filter("phrases", lambda p: F.contains(spaced(F.col("text")), spaced(p)))
    return plain.join(likely, "job_link").select("job_link", F.explode(found).alias("phrase")).distinct()


def skill_tagger(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame,
                 min_precision: float = 0.5, prior_mentions: float = 2.0) -> DataFrame:
    """``(job_link, skill, confidence)``: predicted skills of postings without a list.

    A skill is a normalized token (trimmed, lower-cased).  A summary mentions a skill when it holds the skill's
    words, both without marks.  On postings with a list, ``confidence`` is the share of mentions that are also
    listed; postings without a list get every mentioned skill whose confidence reaches ``min_precision``.  A
    skill with few mentions leans on the share among all skills, which counts as ``prior_mentions`` mentions.
    """
    links = postings.where(F.col("job_link").isNotNull()).select("job_link").distinct()
    listed = (skill_lists.where(F.col("job_link").isNotNull() & F.col("job_skills").isNotNull())
              .select("job_link", F.explode(skill_tokens("job_skills")).alias("s"))
              .select("job_link", normalize_skill("s").alias("skill")).where(F.col("skill") != "")
              .dropDuplicates())
    has_list = listed.select("job_link").distinct()
    texts = (summaries.where(F.col("job_link").isNotNull() & F.col("job_summary").isNotNull())
             .join(links, "job_link").select("job_link", F.col("job_summary").alias("text")))
    phrases = listed.select("skill").distinct().select(plain_phrase("skill").alias("phrase"), "skill").where(F.col("phrase") != "")
    mentions = materialize(mentioned_phrases(texts, phrases.select("phrase").distinct()).join(phrases, "phrase").select("job_link", "skill"), "mentions")
    known = mentions.join(has_list, "job_link").join(listed.withColumn("hit", F.lit(1)), ["job_link", "skill"], "left")
    rates = known.groupBy("skill").agg(F.count("*").alias("support"), F.count("hit").alias("hits"))
    overall = rates.agg((F.sum("hits") / F.sum("support")).alias("share"))
    rates = (rates.crossJoin(F.broadcast(overall))  # a single row
             .select("skill", ((F.col("hits") + F.col("share") * prior_mentions) / (F.col("support") + prior_mentions)).alias("confidence"))
             .where(F.col("confidence") >= min_precision))
    return mentions.join(has_list, "job_link", "left_anti").join(rates, "skill").select("job_link", "skill", "confidence")
