"""Summaries per tier, cell and segment.

Every summary is one hash aggregate with map-side partial aggregation; the
share of the grand total is a window over the already-aggregated rows, whose
count is bounded by the number of tiers, cells or segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.rounding import cents, decimal_mean_half_up, ratio_half_even, ratio_half_up


def _all_rows():
    return Window.partitionBy()


def tier_summary(scores: DataFrame) -> DataFrame:
    """Database dialect: per tier, customer count, mean recency and frequency
    (1 dp), mean spend and total revenue (0 dp) and revenue share (1 dp) of
    the unrounded totals; exact decimal rounding, halves away from zero.
    Ordered by total revenue descending, then tier."""
    agg = scores.groupBy("rfm_tier").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("recency_days").alias("_rs"),
        F.count("recency_days").alias("_rn"),
        F.sum("frequency").alias("_fs"),
        F.count("frequency").alias("_fn"),
        F.sum("monetary").alias("_ms"),
        F.count("monetary").alias("_mn"),
    )
    cents = (F.col("_ms") * F.lit(100)).cast("decimal(38,0)")
    grand = F.sum(cents).over(_all_rows())
    out = agg.select(
        "rfm_tier",
        F.col("customer_count").cast("bigint").alias("customer_count"),
        ratio_half_up(F.col("_rs"), F.col("_rn"), 1).alias("avg_recency_days"),
        ratio_half_up(F.col("_fs"), F.col("_fn"), 1).alias("avg_frequency"),
        decimal_mean_half_up(F.col("_ms"), F.col("_mn"), 2, 0).alias("avg_monetary"),
        F.round(F.col("_ms"), 0).cast("double").alias("total_revenue"),
        ratio_half_up(cents * F.lit(100), grand, 1).alias("revenue_share_pct"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("rfm_tier"))


def rounded_share_summary(scores: DataFrame, label: str, count_name: str, extra_means: dict | None = None,
                          share_name: str = "pct") -> DataFrame:
    """Dataframe dialect: per ``label``, count, mean and total of monetary
    rounded to 1 dp halves to even, and the share of the rounded totals
    (1 dp, halves to even).  ``extra_means`` maps output names to integer
    columns whose mean is reported too.  Money is summed in exact cents, so
    the result does not depend on how rows were split across tasks."""
    extra_means = extra_means or {}
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for name, src in extra_means.items():
        aggs += [F.sum(src).alias(f"_{name}_s"), F.count(src).alias(f"_{name}_n")]
    aggs += [F.sum(cents(F.col("monetary"))).alias("_cents"), F.count("monetary").alias("_mn")]
    agg = scores.groupBy(label).agg(*aggs)
    cols = [F.col(label), F.col(count_name).cast("bigint").alias(count_name)]
    cols += [ratio_half_even(F.col(f"_{name}_s"), F.col(f"_{name}_n"), 1).alias(name) for name in extra_means]
    cols += [
        ratio_half_even(F.col("_cents"), F.col("_mn") * F.lit(100), 1).alias("avg_monetary"),
        ratio_half_even(F.col("_cents"), F.lit(100), 1).alias("total_revenue"),
    ]
    rounded = agg.select(*cols)
    tenths = F.round(F.col("total_revenue") * F.lit(10.0)).cast("decimal(38,0)")
    grand = F.sum(tenths).over(_all_rows())
    share = ratio_half_even(tenths * F.lit(100), grand, 1)
    return rounded.withColumn(share_name, share).orderBy(F.col("total_revenue").desc_nulls_last(), F.col(label))


def tier_summary_rounded(scores: DataFrame) -> DataFrame:
    """Dataframe dialect tier summary: customers, avg_monetary, total_revenue, pct."""
    return rounded_share_summary(scores, "rfm_tier", "customers")


def rfm_cell_counts(scores: DataFrame) -> DataFrame:
    """Customers and exact revenue per score cell that occurs, with its tier."""
    return scores.groupBy("rfm_cell").agg(
        F.first("rfm_tier").alias("rfm_tier"),
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.sum("monetary").cast("decimal(18,2)").alias("total_monetary"),
    )


def headline_results(scores: DataFrame) -> DataFrame:
    """Customers scored, Champions' share of customers and revenue (1 dp,
    halves away from zero) and At-Risk customers with 90+ days recency."""
    champ = F.col("rfm_tier") == "Champions"
    agg = scores.agg(
        F.count(F.lit(1)).alias("customers_scored"),
        F.count_if(champ).alias("_champs"),
        F.sum(F.when(champ, F.col("monetary"))).alias("_champ_rev"),
        F.sum("monetary").alias("_rev"),
        F.count_if((F.col("rfm_tier") == "At-Risk") & (F.col("recency_days") >= 90)).alias("at_risk_90_plus"),
    )

    def whole_cents(c: str):
        return (F.coalesce(F.col(c), F.lit(0)) * F.lit(100)).cast("decimal(38,0)")

    return agg.select(
        F.col("customers_scored").cast("bigint"),
        ratio_half_up(F.col("_champs") * F.lit(100), F.col("customers_scored"), 1).alias("champions_customer_pct"),
        F.when(F.col("_rev").isNotNull(), ratio_half_up(whole_cents("_champ_rev") * F.lit(100), whole_cents("_rev"), 1)).alias(
            "champions_revenue_pct"
        ),
        F.col("at_risk_90_plus").cast("bigint"),
    )
