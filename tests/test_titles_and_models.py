"""Title normalizer, title clusters and learned models: rules, properties, held-out checks."""

import math
import random

from pyspark.sql import functions as F

from hirescope.plans import demand, models, runs, titles, weighted
from hirescope.schema import POSTINGS_SCHEMA
from hirescope.sources.tables import read_job_tables
from tests.conftest import data_dir


def test_title_variants_share_a_canonical_title(spark):
    # Title spellings made up for this test.
    variants = ["Data Engineer", "Data Engineer", "Data Engineer", "Sr. Data Engineer", "Senior Data Engineer",
                "Data-Engineer", "Data_Engineer", " Data  Engineer", "Data Engineer - Remote",
                "Data Engineer (m/w/d)", "Data Engineer III", "DATA ENGINEER", "Lead Data Engineer",
                "Data Engineer 100% Remote", '"Urgent" Data Engineer', "Data Engineer (Contract)",
                "Data Engineer – Night Shift"]
    rows = [(f"l{i}", None, None, None, None, t, None, None, None, None, None, None, None, None)
            for i, t in enumerate(variants + ["Nurse", "Registered Nurse", "Sales Associate", None])]
    got = {r.job_title: r.canonical_title for r in titles.title_normalizer(
        spark.createDataFrame(rows, POSTINGS_SCHEMA)).collect()}
    assert {got[v] for v in variants} == {"Data Engineer"}
    assert got["Nurse"] == "Nurse" and got["Registered Nurse"] == "Registered Nurse"
    assert got["Sales Associate"] == "Sales Associate" and None not in got


def test_titles_that_name_a_role_stay_whole(spark):
    # Made-up titles in which a level word or a part behind a separator belongs to the role.
    whole = ["Chief of Staff", "Team Lead", "Sales / Marketing Manager", "Vice President, Finance", "Staff Nurse",
             "Lead Generation Specialist"]
    rows = spark.createDataFrame([(t,) for t in whole + ["Data Engineer, Senior", "Team Lead - Remote"]], "job_title string")
    got = {r.job_title: r.clean for r in rows.select("job_title", titles.clean_title("job_title").alias("clean")).collect()}
    assert got == {t: t for t in whole} | {"Data Engineer, Senior": "Data Engineer", "Team Lead - Remote": "Team Lead"}


def test_title_clusters_follow_skills(spark):
    # Two made-up roles with disjoint skills.
    rows = []
    for i in range(30):
        rows.append(("Data Engineer" if i % 2 else "Sr. Data Engineer", "SQL, Spark, Airflow, Python"))
        rows.append(("Nurse" if i % 2 else "Registered Nurse", "Patient Care, BLS, Triage"))
    wide = spark.createDataFrame(rows, "job_title string, job_skills string")
    got = {r.job_title: r.cluster for r in titles.title_clusters(wide, k=2).collect()}
    assert got["Data Engineer"] == got["Sr. Data Engineer"]
    assert got["Nurse"] == got["Registered Nurse"] != got["Data Engineer"]


def test_link_weights_stay_off_the_driver(spark):
    # Small tables, which Spark would send whole to every task if the joins left it the choice.
    rows = weighted.skill_rows(*read_job_tables(spark, data_dir("sf0.01")), by=["job_title"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_level_classifier_holds_out(spark):
    p, s, m = read_job_tables(spark, data_dir("sf0.01"))
    texts = models.posting_texts(p, m)
    train, test = models.labelled(texts).randomSplit([0.8, 0.2], seed=1)
    pred = models.level_pipeline().fit(train).transform(test)
    acc = pred.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    share = test.select(F.avg("label")).first()[0]
    assert acc >= max(share, 1 - share) - 0.02
    out = models.job_level_classifier(p, m)
    assert out.count() == texts.count()
    assert out.where(F.col("filled_level").isNull()).count() == 0


def test_skill_embeddings_place_colisted_skills_close(spark):
    p, s, m = read_job_tables(spark, data_dir("sf0.01"))
    vectors = {r.skill: r.vector for r in models.skill_embeddings(s).collect()}
    def cos(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    pairs = [(r.skill_a, r.skill_b) for r in runs.run_skill_cooccurrence(spark, data_dir("sf0.01"))
             .orderBy(F.desc("together")).limit(200).collect()
             if r.skill_a in vectors and r.skill_b in vectors]
    rng = random.Random(0)
    names = sorted(vectors)
    random_pairs = [(rng.choice(names), rng.choice(names)) for _ in range(200)]
    near = sum(cos(vectors[a], vectors[b]) for a, b in pairs) / len(pairs)
    far = sum(cos(vectors[a], vectors[b]) for a, b in random_pairs) / len(random_pairs)
    assert near > far + 0.1


def test_summary_topic_mixtures(spark):
    # Made-up advert texts in two clearly separate themes.
    a = "spark pipelines warehouse sql airflow streaming data engineering batch jobs schema"
    b = "patient care nursing ward shifts medication triage hospital bedside clinical"
    rows = [(f"a{i}", a) for i in range(20)] + [(f"b{i}", b) for i in range(20)]
    out = models.summary_topics(spark.createDataFrame(rows, "job_link string, job_summary string"), k=2,
                                max_iter=20).collect()
    topic = {r.job_link: r.topic for r in out}
    assert all(abs(sum(r.mixture) - 1) < 1e-6 for r in out)
    assert len({topic[f"a{i}"] for i in range(20)}) == 1 and len({topic[f"b{i}"] for i in range(20)}) == 1
    assert topic["a0"] != topic["b0"]


def test_skill_tagger_learns_mentions(spark):
    # Postings, lists and summaries made up for this test.
    def posting(link):
        return (link, None, None, None, None, "Engineer", None, None, None, None, None, None, None, None)
    postings = spark.createDataFrame([posting(f"p{i}") for i in range(12)], POSTINGS_SCHEMA)
    lists = spark.createDataFrame([(f"p{i}", "Python, SQL ") for i in range(10)], "job_link string, job_skills string")
    texts = [(f"p{i}", "We use Python daily and also sql.") for i in range(10)]
    texts += [("p10", "Strong python needed"), ("p11", "No tools named here")]
    summaries = spark.createDataFrame(texts, "job_link string, job_summary string")
    got = {(r.job_link, r.skill) for r in models.skill_tagger(postings, lists, summaries).collect()}
    assert got == {("p10", "python")}


def test_skill_tagger_finds_long_skills(spark):
    # Postings, lists and summaries made up for this test.
    skill = "design of large data systems"
    postings = spark.createDataFrame([(f"p{i}",) for i in range(8)], "job_link string")
    lists = spark.createDataFrame([(f"p{i}", skill) for i in range(7)], "job_link string, job_skills string")
    summaries = spark.createDataFrame([(f"p{i}", f"You know {skill}.") for i in range(8)], "job_link string, job_summary string")
    assert [(r.job_link, r.skill) for r in models.skill_tagger(postings, lists, summaries).collect()] == [("p7", skill)]


def test_every_skill_has_a_vector(spark):
    # Made-up lists: one longer than 40 skills, one with a single skill.
    lists = spark.createDataFrame([(",".join(f"s{i}" for i in range(50)),), ("alone",), (None,), (",",)], "job_skills string")
    vectors = {r.skill: r.vector for r in models.skill_embeddings(lists).collect()}
    assert set(vectors) == {f"s{i}" for i in range(50)} | {"alone"} and any(vectors["alone"])
    assert sum(a * b for a, b in zip(vectors["s0"], vectors["s49"])) > 0.99


def test_all_texts_of_a_link_and_rare_words_count(spark):
    # Made-up summaries; "zymurgy" stands in one of them only.
    summaries = spark.createDataFrame([("a", "zymurgy zymurgy zymurgy"), ("a", "brewing"), ("a", "brewing"), ("b", "nursing")], "job_link string, job_summary string")
    assert {r.job_link: r.text for r in models.link_texts(summaries).collect()} == {"a": "brewing zymurgy zymurgy zymurgy", "b": "nursing"}
    model, docs = models.fit_topics(summaries, k=2, max_iter=2)
    terms = {r.term for r in models.topic_terms(model, docs, 1 << 18).collect()}
    assert terms == {"zymurgy", "brewing", "nursing"}


def test_rare_skills_and_short_words_count(spark):
    # Made-up rows: a skill of a single list, and two-letter words.
    postings = spark.createDataFrame([("a",), ("b",)], "job_link string")
    lists = spark.createDataFrame([("a", "Zymurgy")], "job_link string, job_skills string")
    summaries = spark.createDataFrame([("a", "zymurgy hr hr"), ("b", "Zymurgy, hr!")], "job_link string, job_summary string")
    assert [tuple(r)[:2] for r in models.skill_tagger(postings, lists, summaries).collect()] == [("b", "zymurgy")]
    model, docs = models.fit_topics(summaries, k=2, max_iter=2)
    assert {r.term for r in models.topic_terms(model, docs, 1 << 14).collect()} == {"zymurgy", "hr"}


def test_one_given_company_is_kept(spark):
    # Made-up companies; the given one is not among the largest.
    rows = [(f"{c}{i}", c) for c, n in (("big", 3), ("mid", 2), ("small", 1)) for i in range(n)]
    postings = spark.createDataFrame(rows, "job_link string, company string")
    lists = postings.select("job_link", F.lit("sql").alias("job_skills"))
    texts = postings.select("job_link", F.lit("text").alias("job_summary"))
    pair = lambda **given: tuple(demand.company_skill_overlap(postings, lists, texts, **given).first())[1:3]
    assert pair() == ("big", "mid") and pair(a="small") == ("small", "big") and pair(b="big") == ("mid", "big")


def test_topics_read_stored_word_counts(spark):
    # Made-up adverts; neither training rounds nor mixtures may split the texts into words again.
    texts = spark.createDataFrame([("a", "nursing ward"), ("b", "spark sql")], "job_link string, job_summary string")
    mixtures = models.summary_topics(texts, k=2, max_iter=2)
    assert mixtures.count() == 2
    assert "topic-counts" in mixtures.inputFiles()[0]
