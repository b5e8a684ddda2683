"""One-pass estimates over the wide table and the summaries.

These give dashboard figures whose exact form would need a full distinct
shuffle or sort; each uses a mergeable sketch with a stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import skill_tokens
from hirescope.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from hirescope.operators.tokens import explode_skills
from hirescope.plans.dashboard import DEFAULT_TITLE, matching_rows

QUANTILES = (0.5, 0.9, 0.99)
# Items at or above this share are reported by approx_top_skills; with the
# default 2000 counters the count error is at most 0.05% of all tokens, so
# every skill at >= 1% appears and none below 0.5% does.
REPORT_SHARE = 0.0075


def approx_distinct_companies_by_title(wide: DataFrame) -> DataFrame:
    """``(job_title, company_estimate)`` for every non-NULL title."""
    return approx_distinct(wide.where(F.col("job_title").isNotNull()), ["job_title"], F.col("company"),
                           "company_estimate")


def approx_distinct_skills(wide: DataFrame) -> DataFrame:
    """``(search_country, skill_estimate)``: distinct raw tokens per country."""
    tokens = explode_skills(wide.select("search_country", "job_skills"), keep=["search_country"])
    return approx_distinct(tokens, ["search_country"], F.col("skill"), "skill_estimate")


def approx_top_skills(wide: DataFrame, title: str | None = DEFAULT_TITLE, k: int = 2000,
                      share: float = REPORT_SHARE) -> DataFrame:
    """``(skill, count_estimate)`` for the frequent raw skills of a title search.

    ``wide`` may carry a weight column ``w`` (rows standing for several wide
    rows, see :mod:`hirescope.plans.weighted`).
    """
    rows = matching_rows(wide, title)
    weighted = "w" in rows.columns
    tokens = explode_skills(rows.select("job_skills", *(["w"] if weighted else [])), keep=["w"] if weighted else [])
    summary = frequent_items(tokens, "skill", k, weight="w" if weighted else None)
    return (summary.where(F.col("estimate") >= F.col("total") * F.lit(share))
            .select(F.col("item").alias("skill"), F.col("estimate").alias("count_estimate")))


def approx_skills_per_posting_quantiles(wide: DataFrame) -> DataFrame:
    """``(quantile, tokens_at)``: tokens per wide row (0 for a NULL list)."""
    tokens = F.when(F.col("job_skills").isNull(), F.lit(0)).otherwise(F.size(skill_tokens("job_skills")))
    return approx_quantiles(wide.select(tokens.alias("tokens")), F.col("tokens"), QUANTILES, "tokens_at")


def approx_summary_length_quantiles(summaries: DataFrame) -> DataFrame:
    """``(quantile, length_at)``: summary length in characters (code points)."""
    lengths = summaries.where(F.col("job_summary").isNotNull()).select(F.length("job_summary").alias("n"))
    return approx_quantiles(lengths, F.col("n"), QUANTILES, "length_at")
