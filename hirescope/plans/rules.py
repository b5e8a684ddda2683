"""Which further skill adverts usually ask for, given skills that they already ask for."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from hirescope.plans.recommend import link_skills
from hirescope.session import materialize

# Skill sets that a task counts at a time.
PACK = 2_048


def wide_link_skills(postings: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(job_link, skills)`` as stored rows, read once for counting and once for each round of the search."""
    return materialize(link_skills(postings, skill_lists, summaries), "link-skills")


def _skill_bits(links: DataFrame, names: list[str]) -> DataFrame:
    """``bits``: for some adverts a row, and in it for every skill of ``names`` one bit an advert."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            skills = batch.column("skills")
            name = pc.index_in(skills.flatten(), value_set=pa.array(names, pa.string()))
            known = name.is_valid().to_numpy(zero_copy_only=False)
            asks = np.zeros((len(names), len(skills)), bool)
            asks[name.drop_null().to_numpy(), pc.list_parent_indices(skills).to_numpy()[known]] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(asks, axis=1).tobytes()], pa.binary())], ["bits"])

    return links.select("skills").mapInArrow(pack, "bits binary")


def _count_sets(bits: DataFrame, sets: DataFrame, names: list[str]) -> DataFrame:
    """``(skills, links)``: how many adverts ask for all skills of each of ``sets``, which are equally large."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skills, chosen, links = {}, {}, {}
        for batch in batches:
            for row, pack in enumerate(batch.column("pack").to_pylist()):
                if pack not in links:
                    skills[pack] = batch.column("sets")[row].values
                    name = pc.index_in(skills[pack].flatten(), value_set=pa.array(names, pa.string()))
                    chosen[pack], links[pack] = name.to_numpy().reshape(len(skills[pack]), -1).T, 0
                asks = np.frombuffer(batch.column("bits")[row].as_buffer(), np.uint8).reshape(len(names), -1)
                every = asks[chosen[pack][0]]
                for name in chosen[pack][1:]:
                    every &= asks[name]
                links[pack] += np.bitwise_count(every).sum(1, dtype=np.int64)
        for pack, found in links.items():
            yield pa.RecordBatch.from_arrays([skills[pack], pa.array(found)], ["skills", "links"])

    packs = sets.count() // PACK + 1
    packed = sets.groupBy(F.pmod(F.xxhash64("skills"), F.lit(packs)).alias("pack")).agg(F.collect_list("skills").alias("sets"))
    return (bits.crossJoin(packed).mapInArrow(count, "skills array<string>, links long")
            .groupBy("skills").agg(F.sum("links").alias("links")))


def frequent_sets(links: DataFrame, size: int, min_share: float) -> DataFrame:
    """``(skills, links)``: every set of skills that at least ``min_share`` of all ``size`` adverts ask for, sorted.

    Sets grow by one skill at a time: two frequent ones that differ in their last skill only make a larger one to count.
    """
    enough = F.col("links") / F.lit(max(size, 1)) >= min_share
    single = links.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count("*").alias("links"))
    found = [materialize(single.where(enough).select(F.array("skill").alias("skills"), "links"), "frequent-skills")]
    names = sorted(r.skills[0] for r in found[0].collect())
    bits = materialize(_skill_bits(links, names), "skill-bits")
    while not found[-1].isEmpty():
        ends = found[-1].select(F.expr("slice(skills, 1, size(skills) - 1)").alias("stem"), F.element_at("skills", -1).alias("last"))
        pairs = ends.join(ends.withColumnRenamed("last", "next"), "stem").where("last < next")
        larger = materialize(pairs.select(F.concat("stem", F.array("last", "next")).alias("skills")), "larger-skill-sets")
        found.append(materialize(_count_sets(bits, larger, names).where(enough), "frequent-skills"))
    return reduce(DataFrame.unionByName, found)


def skill_rules(links: DataFrame, min_share: float = 0.02, min_confidence: float = 0.5) -> DataFrame:
    """``(given_skills, next_skill, links, confidence, lift)`` for skill sets of every size.

    ``links`` has an array of distinct ``skills`` for every advert, which may be empty.  A rule's skills must stand
    together in at least ``min_share`` of all adverts, and ``next_skill`` in at least ``min_confidence`` of those
    that ask for ``given_skills``.  At most the average number of skills an advert, divided by ``min_share``, can be
    frequent, however many adverts there are; each of these skills takes one bit an advert.
    """
    size = links.count()
    sets = frequent_sets(links, size, min_share)
    rules = sets.where(F.size("skills") > 1).select("skills", "links", F.explode("skills").alias("next_skill"))
    rules = rules.select(F.array_except("skills", F.array("next_skill")).alias("given"), "next_skill", "links")
    given = sets.select(F.col("skills").alias("given"), F.col("links").alias("given_links"))
    single = sets.where(F.size("skills") == 1).select(F.col("skills")[0].alias("next_skill"), F.col("links").alias("next_links"))
    confidence = F.col("links") / F.col("given_links")
    return (rules.join(given, "given").join(single, "next_skill").where(confidence >= min_confidence)
            .select(F.array_join("given", ",").alias("given_skills"), "next_skill", "links", confidence.alias("confidence"),
                    (confidence / (F.col("next_links") / F.lit(max(size, 1)))).alias("lift")))
