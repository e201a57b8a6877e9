"""RFM scoring jobs: metrics, scores, tiers, ranks and tier reports.

``score_customers`` is the database-dialect scoring chain: valid orders ->
per-customer metrics (with the average order gap folded into the same
aggregate) -> NTILE quintiles -> composite score, cell and tier -> rank of
spend within tier.  ``score_customers_lenient`` is the dataframe dialect.
Every ``*_from_tables(spark, tables_dir)`` function reads the stored tables
under ``tables_dir`` and returns one report DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.sqltext import half_even, half_up_ratio
from valuelens.functions.tiers import DEFAULT_TIER_RULES, rfm_cell, rule_match, rules_from_table
from valuelens.operators import metrics as M
from valuelens.operators import reports as R
from valuelens.operators import scoring as S
from valuelens.sources.tables import read_ledger, read_table, store_table

# The snapshot the stored tables are scored at.
TABLE_SNAPSHOT = dt.datetime(2025, 1, 1)

SCORE_COLUMNS = [
    "customer_id",
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_gap_days",
    "r_score",
    "f_score",
    "m_score",
    "rfm_avg_score",
    "rfm_cell",
    "rfm_tier",
    "rank_within_tier",
]

LENIENT_SCORE_COLUMNS = [
    "customer_id",
    "last_order_date",
    "frequency",
    "monetary",
    "recency_days",
    "r_score",
    "f_score",
    "m_score",
    "rfm_avg_score",
    "rfm_cell",
    "rfm_tier",
]


# ---------------------------------------------------------------- composable


def quintile_scored(orders: DataFrame, snapshot=TABLE_SNAPSHOT, with_gap: bool = False) -> DataFrame:
    """Database-dialect metrics and NTILE scores of every customer."""
    metrics = M.rfm_metrics(M.valid_orders(orders), snapshot, with_gap=with_gap)
    return S.quintile_scores(metrics)


def score_customers(orders: DataFrame, snapshot=TABLE_SNAPSHOT, rules=DEFAULT_TIER_RULES) -> DataFrame:
    """Database-dialect scores of every customer (null id is one customer),
    ordered by composite score descending, then customer_id."""
    scored = quintile_scored(orders, snapshot, with_gap=True)
    scored = S.with_tier(S.with_composite(scored, "database"), rules)
    ranked = S.with_rank_within_tier(scored)
    return ranked.select(*SCORE_COLUMNS).orderBy(
        F.col("rfm_avg_score").desc_nulls_last(), F.col("customer_id").asc_nulls_first()
    )


def score_customers_lenient(orders: DataFrame, snapshot=TABLE_SNAPSHOT, rules=DEFAULT_TIER_RULES) -> DataFrame:
    """Dataframe-dialect scores: lenient status filter, elapsed-day recency,
    quantile-cut scores, rounding halves to even."""
    metrics = M.rfm_metrics_elapsed(M.valid_orders_lenient(orders), snapshot)
    scored = S.quantile_cut_scores(metrics)
    scored = S.with_tier(S.with_composite(scored, "dataframe"), rules)
    return scored.select(*LENIENT_SCORE_COLUMNS)


DIALECTS = ("database", "dataframe")


def score(orders: DataFrame, dialect: str = "database", snapshot=TABLE_SNAPSHOT, rules=DEFAULT_TIER_RULES) -> DataFrame:
    """Score customers in either dialect: ``database`` (NTILE quintiles,
    case-insensitive status filter, calendar-day recency, exact decimal
    rounding) or ``dataframe`` (quantile-cut ranks, exact-text status filter,
    elapsed-day recency, half-to-even rounding)."""
    if dialect == "database":
        return score_customers(orders, snapshot, rules)
    if dialect == "dataframe":
        return score_customers_lenient(orders, snapshot, rules)
    raise ValueError(f"dialect must be one of {DIALECTS}, not {dialect!r}")


def publish_scores(scores: DataFrame, scores_table: str = "rfm_scores", summary_table: str = "rfm_tier_summary") -> DataFrame:
    """Store scored customers and their tier summary as reporting tables, each
    replacing the last; returns the stored scores."""
    stored = store_table(scores, scores_table)
    store_table(R.tier_summary(stored), summary_table)
    return stored


def dashboard_tables(orders: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Score all customers as of ``today`` (UTC; read once, when the job starts)
    and store the tables ``dashboard_scores`` and ``dashboard_tier_summary``,
    both with ``snapshot_date``.  Returns the stored scores."""
    today = today or dt.datetime.now(dt.timezone.utc).date()
    date = F.lit(today).alias("snapshot_date")
    stored = store_table(score_customers(orders, today).select(date, "*"), "dashboard_scores")
    store_table(R.tier_summary(stored).select(date, "*"), "dashboard_tier_summary")
    return stored


# ------------------------------------------------------------- table jobs


def valid_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that count for scoring, database dialect."""
    return M.valid_orders(read_ledger(spark, tables_dir))


def valid_orders_lenient_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that count for scoring, dataframe dialect."""
    return M.valid_orders_lenient(read_ledger(spark, tables_dir))


def rfm_metrics_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Per-customer recency, frequency and spend, database dialect."""
    return M.rfm_metrics(M.valid_orders(read_ledger(spark, tables_dir)), snapshot)


def rfm_metrics_elapsed_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Per-customer last order, elapsed-day recency, count and spend, dataframe dialect."""
    return M.rfm_metrics_elapsed(M.valid_orders_lenient(read_ledger(spark, tables_dir)), snapshot)


def order_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the previous valid order, per valid order."""
    return M.order_gaps(M.valid_orders(read_ledger(spark, tables_dir)))


def avg_order_gap_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average days between consecutive valid orders per customer."""
    return M.avg_order_gap(M.valid_orders(read_ledger(spark, tables_dir)))


def quintile_scores_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Metrics plus NTILE recency, frequency and spend scores."""
    scored = quintile_scored(read_ledger(spark, tables_dir), snapshot)
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def quantile_cut_scores_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Quantile-cut scores, composite score and cell, dataframe dialect."""
    metrics = M.rfm_metrics_elapsed(M.valid_orders_lenient(read_ledger(spark, tables_dir)), snapshot)
    scored = S.with_composite(S.quantile_cut_scores(metrics), "dataframe")
    return scored.select("customer_id", "r_score", "f_score", "m_score", "rfm_avg_score", "rfm_cell")


def customer_tiers_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Composite score, cell and rule tier of every customer, database dialect."""
    scored = S.with_tier(S.with_composite(quintile_scored(read_ledger(spark, tables_dir), snapshot), "database"))
    return scored.select("customer_id", "r_score", "f_score", "m_score", "rfm_avg_score", "rfm_cell", "rfm_tier")


def rank_within_tier_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Rank of spend within tier, ties sharing a rank."""
    scored = S.with_tier(quintile_scored(read_ledger(spark, tables_dir), snapshot))
    return S.with_rank_within_tier(scored).select("customer_id", "rfm_tier", "monetary", "rank_within_tier")


def sql_rfm_scoring_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT,
                                publish: bool = True) -> DataFrame:
    """Score every customer of the stored order table (database dialect) and
    store the scores and the tier summary as reporting tables."""
    scores = score_customers(read_ledger(spark, tables_dir), snapshot)
    if not publish:
        return scores
    return publish_scores(scores).orderBy(F.col("rfm_avg_score").desc_nulls_last(), F.col("customer_id").asc_nulls_first())


def daily_dashboard_tables_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's scores of the stored orders, kept for a dashboard."""
    return dashboard_tables(read_ledger(spark, tables_dir))


def tier_summary_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Per-tier customers, means, revenue and revenue share, database dialect."""
    scored = S.with_tier(quintile_scored(read_ledger(spark, tables_dir), snapshot))
    return R.tier_summary(scored)


def rfm_cell_counts_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Customers and revenue per occurring score cell, with its tier."""
    scored = S.with_tier(S.with_composite(quintile_scored(read_ledger(spark, tables_dir), snapshot)))
    return R.rfm_cell_counts(scored)


def top_customers_per_tier(scores: DataFrame, k: int = 10) -> DataFrame:
    """Customers whose spend rank within their tier is at most ``k`` (ties
    at the cut included)."""
    return scores.filter(F.col("rank_within_tier") <= k).select(
        "rfm_tier", "rank_within_tier", "customer_id", "monetary", "recency_days", "frequency"
    )


def top_customers_per_tier_from_tables(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top ``k`` spenders of each tier, ties at the cut included."""
    return top_customers_per_tier(score_customers(read_ledger(spark, tables_dir)), k)


def headline_results_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored, Champions' shares and At-Risk customers with 90+ days."""
    scored = S.with_tier(quintile_scored(read_ledger(spark, tables_dir)))
    return R.headline_results(scored)


def at_risk_winback(scores: DataFrame, min_days: int = 90) -> DataFrame:
    """At-Risk customers silent for ``min_days`` or more, biggest spenders first."""
    return (
        scores.filter((F.col("rfm_tier") == "At-Risk") & (F.col("recency_days") >= min_days))
        .select("customer_id", "recency_days", "frequency", "monetary", "avg_order_gap_days", "rank_within_tier")
        .orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_id").asc_nulls_first())
    )


def at_risk_winback_list_from_tables(spark: SparkSession, tables_dir: str, min_days: int = 90) -> DataFrame:
    """Win-back list of At-Risk customers."""
    return at_risk_winback(score_customers(read_ledger(spark, tables_dir)), min_days)


def scores_ranked_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored customers with their 1-based place by composite score."""
    from valuelens.operators.ranking import with_position

    scores = S.with_tier(S.with_composite(quintile_scored(read_ledger(spark, tables_dir)), "database"))
    order = [F.col("rfm_avg_score").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]
    placed = with_position(scores, order, "position")
    return placed.select("position", "customer_id", "rfm_avg_score", "rfm_cell", "rfm_tier", "monetary")


def table_driven_tiers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiers from the stored rule table: first rule, by order, that matches."""
    rules = rules_from_table(read_table(spark, tables_dir, "tier_rules"))
    scored = S.with_tier(quintile_scored(read_ledger(spark, tables_dir)), rules, with_order=True)
    return scored.select("customer_id", "r_score", "f_score", "m_score", "rule_order", "rfm_tier")


def tier_rule_grid_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tier the stored rule table gives each of the 125 score cells."""
    rules = rules_from_table(read_table(spark, tables_dir, "tier_rules"))
    cells = spark.range(125).select(
        (F.floor(F.col("id") / 25) + 1).cast("int").alias("r_score"),
        (F.floor(F.col("id") / 5) % 5 + 1).cast("int").alias("f_score"),
        (F.col("id") % 5 + 1).cast("int").alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    order, tier = rule_match(r, f, m, rules)
    return cells.select("r_score", "f_score", "m_score", rfm_cell(r, f, m).alias("rfm_cell"),
                        order.cast("int").alias("rule_order"), tier.alias("rfm_tier"))


def dialect_comparison_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Customers whose cell or tier differs between the two scoring dialects."""
    orders = read_ledger(spark, tables_dir)
    db = S.with_tier(S.with_composite(quintile_scored(orders, snapshot))).filter(F.col("customer_id").isNotNull())
    df = score_customers_lenient(orders, snapshot)
    left = db.select("customer_id", F.col("rfm_cell").alias("db_cell"), F.col("rfm_tier").alias("db_tier"))
    right = df.select("customer_id", F.col("rfm_cell").alias("df_cell"), F.col("rfm_tier").alias("df_tier"))
    both = left.join(right, "customer_id", "full_outer")
    differs = ~F.col("db_cell").eqNullSafe(F.col("df_cell")) | ~F.col("db_tier").eqNullSafe(F.col("df_tier"))
    return both.filter(differs).select("customer_id", "db_cell", "db_tier", "df_cell", "df_tier")


def status_revenue_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and exact revenue per calendar month and lower-cased status."""
    ledger = read_ledger(spark, tables_dir)
    return (
        ledger.groupBy(
            F.trunc(F.col("order_date").cast("date"), "month").alias("order_month"),
            F.lower("order_status").alias("order_status"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("order_value").cast("decimal(18,2)").alias("revenue"))
    )


# ------------------------------------------------------------ reference SQL
# Statements over the stored tables (as views named after them) that state
# what the jobs above return at the table snapshot; the tests compare each
# job with its statement.

_HU = half_up_ratio
_HE = half_even

VALID_ORDERS_SQL = """
SELECT * FROM order_ledger
WHERE order_status IS NOT NULL AND lower(order_status) NOT IN ('cancelled', 'returned')
"""

VALID_ORDERS_LENIENT_SQL = """
SELECT * FROM order_ledger
WHERE order_status IS NULL OR order_status NOT IN ('cancelled', 'returned')
"""

RFM_METRICS_SQL = f"""
SELECT customer_id,
       CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2025-01-01') AS INTEGER) AS recency_days,
       count(order_id) AS frequency,
       CAST(round(sum(order_value), 2) AS DECIMAL(18,2)) AS monetary
FROM ({VALID_ORDERS_SQL}) v
GROUP BY customer_id
"""

RFM_METRICS_ELAPSED_SQL = f"""
SELECT customer_id,
       max(order_date) AS last_order_date,
       count(order_id) AS frequency,
       {_HE("coalesce(CAST(sum(order_value) AS DOUBLE), 0.0)", 2)} AS monetary,
       CAST(floor((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(max(order_date))) / 86400000000.0) AS INTEGER)
         AS recency_days
FROM ({VALID_ORDERS_LENIENT_SQL}) v
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

ORDER_GAPS_SQL = f"""
SELECT customer_id, order_date,
       CAST(date_diff('day',
            CAST(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST) AS DATE),
            CAST(order_date AS DATE)) AS INTEGER) AS days_between_orders
FROM ({VALID_ORDERS_SQL}) v
"""

AVG_ORDER_GAP_SQL = f"""
SELECT customer_id, {_HU("sum(days_between_orders)", "count(days_between_orders)", 1)} AS avg_order_gap_days
FROM ({ORDER_GAPS_SQL}) g
WHERE days_between_orders IS NOT NULL
GROUP BY customer_id
"""

QUINTILE_SCORES_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary,
  CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS r_score,
  CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS f_score,
  CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS m_score
FROM ({RFM_METRICS_SQL}) m
"""

_TIER_CASE = """CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN f_score >= 4 AND m_score >= 4 THEN 'Loyal Customers'
    WHEN r_score >= 3 AND f_score <= 2 THEN 'Potential Loyalists'
    WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At-Risk'
    ELSE 'Lost' END"""

_CELL = "CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)"

_TIERED_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       {_HU("r_score + f_score + m_score", "3", 2)} AS rfm_avg_score,
       {_CELL} AS rfm_cell,
       {_TIER_CASE} AS rfm_tier
FROM ({QUINTILE_SCORES_SQL}) q
"""

CUSTOMER_TIERS_SQL = f"""
SELECT customer_id, r_score, f_score, m_score, rfm_avg_score, rfm_cell, rfm_tier
FROM ({_TIERED_SQL}) t
"""

RANK_WITHIN_TIER_SQL = f"""
SELECT customer_id, rfm_tier, monetary,
       CAST(rank() OVER (PARTITION BY rfm_tier ORDER BY monetary DESC NULLS LAST) AS INTEGER) AS rank_within_tier
FROM ({_TIERED_SQL}) t
"""

SQL_RFM_SCORING_SQL = f"""
SELECT t.customer_id, t.recency_days, t.frequency, t.monetary, g.avg_order_gap_days,
       t.r_score, t.f_score, t.m_score, t.rfm_avg_score, t.rfm_cell, t.rfm_tier,
       CAST(rank() OVER (PARTITION BY t.rfm_tier ORDER BY t.monetary DESC NULLS LAST) AS INTEGER)
         AS rank_within_tier
FROM ({_TIERED_SQL}) t
LEFT JOIN ({AVG_ORDER_GAP_SQL}) g ON t.customer_id = g.customer_id
"""

TIER_SUMMARY_SQL = f"""
SELECT rfm_tier,
       count(*) AS customer_count,
       {_HU("sum(recency_days)", "count(recency_days)", 1)} AS avg_recency_days,
       {_HU("sum(frequency)", "count(frequency)", 1)} AS avg_frequency,
       {_HU("sum(monetary) * 100", "count(monetary) * 100", 0)} AS avg_monetary,
       CAST(round(sum(monetary), 0) AS DOUBLE) AS total_revenue,
       {_HU("sum(monetary) * 100 * 100", "sum(sum(monetary) * 100) OVER ()", 1)} AS revenue_share_pct
FROM ({_TIERED_SQL}) t
GROUP BY rfm_tier
"""

RFM_CELL_COUNTS_SQL = f"""
SELECT rfm_cell, any_value(rfm_tier) AS rfm_tier, count(*) AS customer_count,
       CAST(sum(monetary) AS DECIMAL(18,2)) AS total_monetary
FROM ({_TIERED_SQL}) t
GROUP BY rfm_cell
"""

TOP_CUSTOMERS_PER_TIER_SQL = f"""
SELECT rfm_tier, rank_within_tier, customer_id, monetary, recency_days, frequency
FROM ({SQL_RFM_SCORING_SQL}) s
WHERE rank_within_tier <= 10
"""

HEADLINE_RESULTS_SQL = f"""
SELECT count(*) AS customers_scored,
       {_HU("100 * count(*) FILTER (WHERE rfm_tier = 'Champions')", "count(*)", 1)} AS champions_customer_pct,
       (CASE WHEN sum(monetary) IS NULL THEN NULL ELSE
        {_HU("100 * 100 * coalesce(sum(monetary) FILTER (WHERE rfm_tier = 'Champions'), 0)",
             "100 * sum(monetary)", 1)} END) AS champions_revenue_pct,
       count(*) FILTER (WHERE rfm_tier = 'At-Risk' AND recency_days >= 90) AS at_risk_90_plus
FROM ({_TIERED_SQL}) t
"""

AT_RISK_WINBACK_LIST_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary, avg_order_gap_days, rank_within_tier
FROM ({SQL_RFM_SCORING_SQL}) s
WHERE rfm_tier = 'At-Risk' AND recency_days >= 90
"""

SCORES_RANKED_SQL = f"""
SELECT row_number() OVER (ORDER BY rfm_avg_score DESC, customer_id ASC NULLS FIRST) AS position,
       customer_id, rfm_avg_score, rfm_cell, rfm_tier, monetary
FROM ({SQL_RFM_SCORING_SQL}) s
"""

TIER_RULE_GRID_SQL = """
WITH cells AS (
  SELECT CAST(r AS INTEGER) AS r_score, CAST(f AS INTEGER) AS f_score, CAST(m AS INTEGER) AS m_score
  FROM range(1, 6) a(r), range(1, 6) b(f), range(1, 6) c(m)
), hits AS (
  SELECT c.r_score, c.f_score, c.m_score, min(t.rule_order) AS rule_order
  FROM cells c LEFT JOIN tier_rules t
    ON (t.r_min IS NULL OR c.r_score >= t.r_min) AND (t.r_max IS NULL OR c.r_score <= t.r_max)
   AND (t.f_min IS NULL OR c.f_score >= t.f_min) AND (t.f_max IS NULL OR c.f_score <= t.f_max)
   AND (t.m_min IS NULL OR c.m_score >= t.m_min) AND (t.m_max IS NULL OR c.m_score <= t.m_max)
  GROUP BY c.r_score, c.f_score, c.m_score
)
SELECT h.r_score, h.f_score, h.m_score,
       CAST(h.r_score AS VARCHAR) || CAST(h.f_score AS VARCHAR) || CAST(h.m_score AS VARCHAR) AS rfm_cell,
       CAST(h.rule_order AS INTEGER) AS rule_order, t.tier AS rfm_tier
FROM hits h LEFT JOIN tier_rules t ON t.rule_order = h.rule_order
"""

TABLE_DRIVEN_TIERS_SQL = f"""
SELECT q.customer_id, q.r_score, q.f_score, q.m_score, g.rule_order, g.rfm_tier
FROM ({QUINTILE_SCORES_SQL}) q
LEFT JOIN ({TIER_RULE_GRID_SQL}) g
  ON q.r_score = g.r_score AND q.f_score = g.f_score AND q.m_score = g.m_score
"""

QUANTILE_CUT_SCORES_SQL = f"""
WITH m AS (SELECT * FROM ({RFM_METRICS_ELAPSED_SQL}) x WHERE last_order_date IS NOT NULL),
p AS (
  SELECT customer_id, count(*) OVER () AS n,
    row_number() OVER (ORDER BY recency_days DESC NULLS LAST, customer_id ASC) AS pr,
    row_number() OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC) AS pf,
    row_number() OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC) AS pm
  FROM m
), s AS (
  SELECT customer_id,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pf - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pm - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM p
)
SELECT customer_id, r_score, f_score, m_score,
       {_HE("(r_score + f_score + m_score) / 3.0", 2)} AS rfm_avg_score,
       {_CELL} AS rfm_cell
FROM s
"""

DIALECT_COMPARISON_SQL = f"""
WITH db AS (SELECT customer_id, rfm_cell AS db_cell, rfm_tier AS db_tier FROM ({CUSTOMER_TIERS_SQL}) t
            WHERE customer_id IS NOT NULL),
df AS (SELECT customer_id, rfm_cell AS df_cell,
              {_TIER_CASE} AS df_tier
       FROM ({QUANTILE_CUT_SCORES_SQL}) q)
SELECT coalesce(db.customer_id, df.customer_id) AS customer_id, db_cell, db_tier, df_cell, df_tier
FROM db FULL OUTER JOIN df ON db.customer_id = df.customer_id
WHERE db_cell IS DISTINCT FROM df_cell OR db_tier IS DISTINCT FROM df_tier
"""

STATUS_REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, lower(order_status) AS order_status,
       count(*) AS orders, CAST(sum(order_value) AS DECIMAL(18,2)) AS revenue
FROM order_ledger
GROUP BY 1, 2
"""


# ----------------------------------------------------------- history jobs

HISTORY_FIRST = dt.date(2022, 2, 1)
HISTORY_LAST = dt.date(2025, 1, 1)


def monthly_tier_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue per tier at every month start of the history."""
    from valuelens.operators.history import month_starts, tiers_at_snapshots

    valid = M.valid_orders(read_ledger(spark, tables_dir))
    tiers = tiers_at_snapshots(valid, month_starts(HISTORY_FIRST, HISTORY_LAST))
    return tiers.groupBy("snapshot_date", "rfm_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.sum("monetary").cast("decimal(18,2)").alias("total_revenue"),
    )


def tier_migration(valid: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Customers per (tier at ``before``, tier at ``after``) pair; a side
    where the customer was not scored is null."""
    from valuelens.operators.history import tiers_at_snapshots

    tiers = tiers_at_snapshots(valid, [before, after]).select("snapshot_date", "customer_id", "rfm_tier")
    b = tiers.filter(F.col("snapshot_date") == F.lit(before)).select(
        F.col("customer_id").alias("_cb"), F.col("rfm_tier").alias("tier_before"))
    a = tiers.filter(F.col("snapshot_date") == F.lit(after)).select(
        F.col("customer_id").alias("_ca"), F.col("rfm_tier").alias("tier_after"))
    both = b.join(a, F.col("_cb").eqNullSafe(F.col("_ca")), "full_outer")
    return both.groupBy("tier_before", "tier_after").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


def tier_migration_from_tables(spark: SparkSession, tables_dir: str, before: dt.date = dt.date(2024, 7, 1),
                               after: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """How customers moved between tiers from one snapshot to a later one."""
    return tier_migration(M.valid_orders(read_ledger(spark, tables_dir)), before, after)


def _history_scores_sql(snapshot: str) -> str:
    metrics = f"""
SELECT customer_id,
       CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '{snapshot}') AS INTEGER) AS recency_days,
       count(order_id) AS frequency,
       CAST(round(sum(order_value), 2) AS DECIMAL(18,2)) AS monetary
FROM ({VALID_ORDERS_SQL}) v
WHERE order_date < TIMESTAMP '{snapshot}'
GROUP BY customer_id"""
    return f"""
SELECT DATE '{snapshot}' AS snapshot_date, customer_id, monetary, {_TIER_CASE} AS rfm_tier FROM (
SELECT customer_id, monetary,
  6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS r_score,
  ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS f_score,
  ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS m_score
FROM ({metrics}) m) q"""


def _month_starts_text() -> list[str]:
    from valuelens.operators.history import month_starts

    return [d.isoformat() for d in month_starts(HISTORY_FIRST, HISTORY_LAST)]


MONTHLY_TIER_HISTORY_SQL = f"""
SELECT snapshot_date, rfm_tier, count(*) AS customer_count, CAST(sum(monetary) AS DECIMAL(18,2)) AS total_revenue
FROM ({" UNION ALL ".join(_history_scores_sql(s) for s in _month_starts_text())}) h
GROUP BY snapshot_date, rfm_tier
"""

TIER_MIGRATION_SQL = f"""
SELECT b.rfm_tier AS tier_before, a.rfm_tier AS tier_after, count(*) AS customers
FROM ({_history_scores_sql('2024-07-01')}) b
FULL OUTER JOIN ({_history_scores_sql('2025-01-01')}) a ON b.customer_id IS NOT DISTINCT FROM a.customer_id
GROUP BY 1, 2
"""


def reporting_views_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the stored orders, store the reporting tables, and read the tier
    summary back through SQL as a reporting tool would."""
    sql_rfm_scoring_from_tables(spark, tables_dir, publish=True)
    return spark.sql("SELECT * FROM rfm_tier_summary")


REPORTING_VIEWS_SQL = TIER_SUMMARY_SQL
