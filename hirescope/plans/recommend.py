"""Further adverts for a reader: for every posting, those that ask for the most similar skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirescope.functions import normalize_skill, skill_tokens
from hirescope.operators.ranking import top_k_per_group
from hirescope.operators.similar import similar_sets
from hirescope.session import materialize


def link_skills(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(job_link, skills)``: sorted distinct skills of every wide-table link, over all of its skill lists.

    Skills are stripped and lower-cased.  A link without any has an empty array.
    """
    present = [t.select("job_link").distinct() for t in (postings, summaries)]
    tokens = (skill_lists.where("job_link is not null")
              .select("job_link", F.explode_outer(skill_tokens("job_skills")).alias("token"))
              .select("job_link", normalize_skill("token").alias("skill")).distinct())
    skills = tokens.groupBy("job_link").agg(F.array_sort(F.collect_list(F.when(F.col("skill") != "", F.col("skill")))).alias("skills"))
    return skills.join(present[0], "job_link", "left_semi").join(present[1], "job_link", "left_semi")


def similar_postings(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame, k: int = 10) -> DataFrame:
    """``(job_link, rank, similar_link, similarity)``: up to ``k`` other links for each link, most similar first.

    Similarity is the number of skills that both ask for by the number that either asks for.  Links that ask for
    exactly the same skills are compared as one set, of which each other link needs to see ``k`` + 1 at most.
    """
    links = materialize(link_skills(postings, skill_lists, summaries).where(F.size("skills") > 0), "link-skills")
    sets = materialize(links.select("skills").distinct().withColumn("name", F.monotonically_increasing_id()), "skill-sets")
    members = (top_k_per_group(links, ["skills"], ["job_link"], k + 1).groupBy("skills")
               .agg(F.array_sort(F.collect_list("job_link")).alias("members")).join(sets, "skills").select("name", "members"))
    members = materialize(members, "skill-set-members")
    near = similar_sets(sets.select("name", F.col("skills").alias("items")), k).select("name", F.explode("similar").alias("s"))
    others = near.select("name", F.col("s.likeness").alias("likeness"), F.col("s.name").alias("other"))
    itself = sets.select("name", F.lit(1.0).alias("likeness"), F.col("name").alias("other"))
    reached = (others.unionByName(itself).join(members.withColumnRenamed("name", "other"), "other")
               .groupBy("name").agg(F.array_sort(F.collect_list(F.struct((-F.col("likeness")).alias("apart"), "members"))).alias("near")))
    ranked = F.flatten(F.transform("near", lambda s: F.transform(s["members"], lambda m: F.struct(m.alias("link"), (-s["apart"]).alias("likeness")))))
    lists = reached.select("name", F.slice(ranked, 1, k + 1).alias("ranked")).join(sets, "name")
    own = links.join(lists, "skills").select("job_link", F.slice(F.filter("ranked", lambda r: r["link"] != F.col("job_link")), 1, k).alias("ranked"))
    return own.select("job_link", F.posexplode("ranked")).select(
        "job_link", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.link").alias("similar_link"), F.col("col.likeness").alias("similarity"))
