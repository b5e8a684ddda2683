"""Near-copies among advert texts: duplicate targets and duplicate groups.

Agencies post the same template with small edits under many links.  The
targets point every summarised posting at the least posting whose text is a
near copy (see :mod:`hirescope.operators.near_duplicates`); a group is all
links whose pointers end at the same link, so every copy of one template
lands in one group, named by its least link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.near_duplicates import near_duplicate_targets
from hirescope.session import materialize


def near_duplicate_summaries(summaries: DataFrame) -> DataFrame:
    """``(job_link, dup_of)`` for every link with a non-empty summary."""
    return near_duplicate_targets(summaries)


def follow_pointers(copies: DataFrame) -> DataFrame:
    """``(job_link, dup_of)`` with each ``dup_of`` replaced by the link at which its chain of pointers ends.

    Pointers lead to smaller links, so chains end.  Each round halves what is left of them.
    """
    while True:
        onward = copies.select(F.col("job_link").alias("dup_of"), F.col("dup_of").alias("next"))
        followed = materialize(copies.join(onward.hint("merge"), "dup_of", "left"), "duplicate_pointers")
        copies = followed.select("job_link", F.coalesce("next", "dup_of").alias("dup_of"))
        if followed.where("next is not null").isEmpty():
            return copies


def duplicate_summary_clusters(summaries: DataFrame) -> DataFrame:
    """``(job_link, cluster, cluster_size)``: near-copy groups of advert texts.

    ``cluster`` is the least link of the group; a text with no near copy is a
    group of one.
    """
    targets = materialize(near_duplicate_targets(summaries), "duplicate_targets")
    copies = follow_pointers(targets.where(F.col("job_link") != F.col("dup_of")))
    groups = (targets.where(F.col("job_link") == F.col("dup_of")).unionByName(copies)
              .withColumnRenamed("dup_of", "cluster"))
    sizes = groups.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return groups.join(sizes, "cluster").select("job_link", "cluster", "cluster_size")
