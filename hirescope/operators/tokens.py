"""Skill-list tokens as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import skill_tokens


def explode_skills(df: DataFrame, keep=(), skills_col: str = "job_skills", alias: str = "skill",
                   with_position: bool = False) -> DataFrame:
    """One row per raw token of ``skills_col``, with the ``keep`` columns.

    A NULL list yields no row (``explode``, not ``explode_outer``).  With
    ``with_position`` the 1-based place of the token in its list is added as
    ``position``.
    """
    keep = [F.col(c) for c in keep]
    if with_position:
        exploded = df.select(*keep, F.posexplode(skill_tokens(skills_col)).alias("pos", alias))
        return exploded.select(*[c for c in exploded.columns if c not in ("pos", alias)],
                               (F.col("pos") + 1).cast("int").alias("position"), alias)
    return df.select(*keep, F.explode(skill_tokens(skills_col)).alias(alias))


def row_weight(df: DataFrame) -> F.Column:
    """The row's weight ``w`` when the rows are weighted, else 1."""
    return F.col("w") if "w" in df.columns else F.lit(1)


def count_skills(df: DataFrame, by=(), skills_col: str = "job_skills", count_col: str = "skill_count") -> DataFrame:
    """Occurrences of each raw token, per ``by`` group.

    Rows carrying a weight column ``w`` count ``w`` times.  The aggregate is
    partial per partition before the shuffle, so a skill that appears in a
    large share of the rows costs one row per partition.
    """
    keep = list(by) + (["w"] if "w" in df.columns else [])
    tokens = explode_skills(df, keep=keep, skills_col=skills_col)
    return tokens.groupBy(*by, "skill").agg(F.sum(row_weight(tokens)).cast("long").alias(count_col))
