"""Scoring of a cleaned order delivery in the dataframe dialect.

The delivery is validated and its outliers removed (``validate_delivery``),
the clean rows are written as headed CSV, read back, typed, and scored with
the lenient status filter, elapsed-day recency and quantile-cut scores.  The
scores are written as headed CSV and summarised per tier with shares of the
rounded totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from valuelens.functions.parsing import typed_orders
from valuelens.functions.sqltext import cents, half_even, half_even_ratio
from valuelens.operators import reports as R
from valuelens.plans.quality import VALIDATE_CLEAN_ORDERS_SQL, _amount, _id, _present, _time, validate_delivery
from valuelens.plans.scoring import _CELL, _TIER_CASE, TABLE_SNAPSHOT, score_customers_lenient
from valuelens.session import cut_lineage, fresh_work_path
from valuelens.sources.tables import FEED_SCHEMA, publish_view, read_csv, read_feed, write_csv

LENIENT_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("last_order_date", T.TimestampNTZType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("rfm_avg_score", T.DoubleType()),
        T.StructField("rfm_cell", T.StringType()),
        T.StructField("rfm_tier", T.StringType()),
    ]
)


def score_clean_delivery(spark: SparkSession, clean_path: str, snapshot=TABLE_SNAPSHOT,
                         scores_path: str | None = None):
    """Score the clean delivery written at ``clean_path``.

    Returns ``(scores, summary)``.  The scores are materialised once; with
    ``scores_path`` they are also written there as headed CSV, replacing
    earlier output.
    """
    clean = read_csv(spark, clean_path, FEED_SCHEMA)
    scores = cut_lineage(score_customers_lenient(typed_orders(clean), snapshot))
    if scores_path:
        write_csv(scores, scores_path)
    return scores, R.tier_summary_rounded(scores)


def _clean_and_score(spark: SparkSession, tables_dir: str, snapshot, clean_path, scores_path):
    clean_path = clean_path or fresh_work_path(spark, "clean-orders")
    scores_path = scores_path or fresh_work_path(spark, "scores")
    validate_delivery(read_feed(spark, tables_dir), clean_path=clean_path)
    return score_clean_delivery(spark, clean_path, snapshot, scores_path)


def clean_orders_rfm_scoring_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT,
                                         clean_path: str | None = None,
                                         scores_path: str | None = None) -> DataFrame:
    """Validate and clean the delivery, then score its customers (dataframe
    dialect); the rounded tier summary is published as a view alongside."""
    scores, summary = _clean_and_score(spark, tables_dir, snapshot, clean_path, scores_path)
    publish_view(summary, "tier_summary_rounded")
    return scores


def tier_summary_rounded_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT,
                                     clean_path: str | None = None,
                                     scores_path: str | None = None) -> DataFrame:
    """Per-tier summary of the cleaned delivery's scores (dataframe dialect)."""
    _, summary = _clean_and_score(spark, tables_dir, snapshot, clean_path, scores_path)
    return summary


ORDERS_TO_SEGMENTS_COLUMNS = [f.name for f in LENIENT_SCORES_SCHEMA] + ["cluster", "segment"]


def orders_to_segments_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT,
                                   k: int = 5, n_starts: int = 10, seed: int = 42,
                                   folder: str | None = None) -> DataFrame:
    """Raw delivery to named segments in one application: validate and clean,
    score in the dataframe dialect, then cluster the scores' recency,
    frequency and spend.  Clean orders, scores and segments are written into
    ``folder``, by default a new one for each run."""
    from valuelens.plans.segmentation import segment_customers, segment_names

    folder = folder or fresh_work_path(spark, "orders-to-segments")
    clean_path, scores_path, segments_path = (f"{folder}/{name}" for name in ("clean_orders", "rfm_scores", "rfm_segments"))
    _clean, report, _fences = validate_delivery(read_feed(spark, tables_dir), clean_path=clean_path)
    publish_view(report, "delivery_validation_report")
    scores, summary = score_clean_delivery(spark, clean_path, snapshot, scores_path)
    publish_view(summary, "tier_summary_rounded")
    extra = [c for c in scores.columns if c not in ("customer_id",)]
    result = segment_customers(scores, segment_names(spark, tables_dir), k, n_starts, seed, extra=extra,
                               diagnostics=False)
    segments = result.segments.select(*ORDERS_TO_SEGMENTS_COLUMNS)
    write_csv(segments, segments_path)
    return segments


# ------------------------------------------------------------ reference SQL

_CLEAN_TYPED = f"""
SELECT {_id('customer_id')} AS customer_id, {_id('order_id')} AS order_id, {_time('order_date')} AS order_date,
       {_amount('order_value')} AS order_value, {_present('order_status')} AS order_status
FROM ({VALIDATE_CLEAN_ORDERS_SQL}) c
"""

_CLEAN_METRICS = f"""
SELECT customer_id, max(order_date) AS last_order_date, count(order_id) AS frequency,
       {half_even("coalesce(CAST(sum(order_value) AS DOUBLE), 0.0)", 2)} AS monetary,
       CAST(floor((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(max(order_date))) / 86400000000.0) AS INTEGER)
         AS recency_days
FROM ({_CLEAN_TYPED}) t
WHERE customer_id IS NOT NULL AND (order_status IS NULL OR order_status NOT IN ('cancelled', 'returned'))
GROUP BY customer_id
"""

CLEAN_ORDERS_RFM_SCORING_SQL = f"""
WITH m AS (SELECT * FROM ({_CLEAN_METRICS}) x WHERE last_order_date IS NOT NULL),
p AS (
  SELECT m.*, count(*) OVER () AS n,
    row_number() OVER (ORDER BY recency_days DESC NULLS LAST, customer_id ASC) AS pr,
    row_number() OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC) AS pf,
    row_number() OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC) AS pm
  FROM m
), s AS (
  SELECT p.*,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pf - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pm - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM p
)
SELECT customer_id, last_order_date, frequency, monetary, recency_days, r_score, f_score, m_score,
       {half_even("(r_score + f_score + m_score) / 3.0", 2)} AS rfm_avg_score,
       {_CELL} AS rfm_cell, {_TIER_CASE} AS rfm_tier
FROM s
"""

TIER_SUMMARY_ROUNDED_SQL = f"""
WITH a AS (
  SELECT rfm_tier, count(*) AS customers,
         {half_even_ratio(f"sum({cents('monetary')})", "count(monetary) * 100", 1)} AS avg_monetary,
         {half_even_ratio(f"sum({cents('monetary')})", "100", 1)} AS total_revenue
  FROM ({CLEAN_ORDERS_RFM_SCORING_SQL}) s GROUP BY rfm_tier
)
SELECT rfm_tier, customers, avg_monetary, total_revenue,
       {half_even_ratio("100 * round(total_revenue * 10)", "sum(round(total_revenue * 10)) OVER ()", 1)} AS pct
FROM a
"""


def scores_csv_roundtrip_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Customer scores of the cleaned delivery as read back from the headed
    CSV the scoring step writes: the written file keeps every value."""
    # a folder of its own, so a later run cannot replace what this one reads
    scores_path = fresh_work_path(spark, "rfm-scores")
    _clean_and_score(spark, tables_dir, snapshot, None, scores_path)
    return read_csv(spark, scores_path, LENIENT_SCORES_SCHEMA)


SCORES_CSV_ROUNDTRIP_SQL = CLEAN_ORDERS_RFM_SCORING_SQL
