"""1-5 scores, composite score, score cell and tiers.

Two bucket rules exist:

* ``quintile_scores`` (database dialect): equal-count buckets (SQL NTILE);
  frequency and spend ascending, recency as 6 minus its ascending bucket;
  nulls first, ties by ascending customer_id.
* ``quantile_cut_scores`` (dataframe dialect): ordinal ranks cut at quantile
  edges; recency ranked descending.

Both need the rows at a few global positions; ``valuelens.operators.selection``
finds them without sorting the customers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.rounding import ratio_half_up, round_half_even
from valuelens.functions.tiers import DEFAULT_TIER_RULES, rfm_cell, rule_match
from valuelens.operators.ranking import ntile_edges, quantile_cut_edges, rank_within_groups
from valuelens.operators.selection import buckets_by_edges


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def quintile_scores(metrics: DataFrame, buckets: int = 5, persist: bool = True) -> DataFrame:
    """Add r_score, f_score, m_score by equal-count buckets (database dialect).
    The metrics are cached unless ``persist`` is false (already materialised)."""
    if persist:
        metrics = _persist(metrics)
    values = [F.col("recency_days"), F.col("frequency"), F.col("monetary")]
    r, f, m = buckets_by_edges(metrics, values, "customer_id", ntile_edges(metrics.count(), buckets))
    return metrics.withColumns({"r_score": F.lit(buckets + 1) - r, "f_score": f, "m_score": m})


def quantile_cut_scores(metrics: DataFrame, buckets: int = 5) -> DataFrame:
    """Add r_score, f_score, m_score by cutting ordinal ranks at quantile edges
    (dataframe dialect).  Customers without a last order date are dropped."""
    metrics = _persist(metrics.filter(F.col("last_order_date").isNotNull()))
    values = [-F.col("recency_days"), F.col("frequency"), F.col("monetary")]
    r, f, m = buckets_by_edges(metrics, values, "customer_id", quantile_cut_edges(metrics.count(), buckets))
    return metrics.withColumns({"r_score": r, "f_score": f, "m_score": m})


def with_composite(scores: DataFrame, dialect: str = "database") -> DataFrame:
    """Add rfm_avg_score (mean of the three scores, 2 dp) and rfm_cell."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    total = r + f + m
    if dialect == "database":
        avg = ratio_half_up(total, F.lit(3), 2)
    else:
        avg = round_half_even(total / F.lit(3.0), 2)
    return scores.withColumn("rfm_avg_score", avg).withColumn("rfm_cell", rfm_cell(r, f, m))


def with_tier(scores: DataFrame, rules: Iterable[Sequence] = DEFAULT_TIER_RULES, with_order: bool = False) -> DataFrame:
    """Add rfm_tier (and rule_order) from the first matching rule."""
    order, tier = rule_match(F.col("r_score"), F.col("f_score"), F.col("m_score"), list(rules))
    if with_order:
        scores = scores.withColumn("rule_order", order.cast("int"))
    return scores.withColumn("rfm_tier", tier)


def with_rank_within_tier(scores: DataFrame) -> DataFrame:
    """Add rank_within_tier: RANK() of monetary descending within rfm_tier."""
    return rank_within_groups(scores, "rfm_tier", F.col("monetary"), "customer_id", "rank_within_tier")
