"""What customers do after they were scored or first bought.

* ``cohort_retention`` follows customers by the month of their first order;
* ``early_risk_signal`` finds active-looking customers who are silent for
  longer than ever before;
* ``tier_outcomes`` checks whether tiers predict later orders;
* ``revenue_bridge`` explains each quarter's change in revenue by its customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.functions.rounding import ratio_half_up
from valuelens.operators import metrics as M
from valuelens.operators import scoring as S
from valuelens.plans.scoring import ORDER_GAPS_SQL, SQL_RFM_SCORING_SQL, TABLE_SNAPSHOT, VALID_ORDERS_SQL, quintile_scored
from valuelens.sources.tables import read_ledger

SCORED_ON = dt.datetime(2024, 7, 1)


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(18,2)")


def cohort_retention(valid: DataFrame) -> DataFrame:
    """Active customers and revenue per cohort and month since its first order.

    A customer's cohort is the month of their earliest order.  Orders are
    added up per customer and month first, so later steps see at most one row
    per customer and calendar month.
    """
    dated = valid.where("customer_id is not null and order_date is not null")
    monthly = dated.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("order_value").alias("spend"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    number = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", number.cast("int").alias("month_no"))
        .agg(F.count(F.lit(1)).alias("active_customers"), _money(F.sum("spend")).alias("revenue"))
    )
    # every customer of a cohort is active in its month 0
    size = F.max(F.when(F.col("month_no") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", size).select(
        "cohort_month", "month_no", "cohort_customers", "active_customers",
        ratio_half_up(F.col("active_customers") * 100, F.col("cohort_customers"), 1).alias("retention_pct"), "revenue",
    )


def early_risk_signal(orders: DataFrame, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Customers outside the tiers At-Risk and Lost whose silence up to the
    snapshot is longer than any gap between two of their orders."""
    gaps = (
        M.order_gaps(M.valid_orders(orders))
        .where("customer_id is not null and days_between_orders is not null")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("gaps"), F.max("days_between_orders").alias("longest_gap_days"))
    )
    scored = S.with_tier(quintile_scored(orders, snapshot, with_gap=True)).where(~F.col("rfm_tier").isin("At-Risk", "Lost"))
    return scored.join(gaps, "customer_id").where("recency_days > longest_gap_days").select(
        "customer_id", "rfm_tier", "recency_days", "gaps", "avg_order_gap_days", "longest_gap_days", "monetary"
    )


def tier_outcomes(orders: DataFrame, scored_on: dt.datetime = SCORED_ON, until: dt.datetime = TABLE_SNAPSHOT) -> DataFrame:
    """Per tier at ``scored_on``: customers, and what they ordered from then
    until ``until``.  Later buyers who had no score form a row without tier."""
    start, end = M.snapshot_literal(scored_on), M.snapshot_literal(until)
    tiers = S.with_tier(quintile_scored(orders.where(F.col("order_date") < start), scored_on)).select("customer_id", "rfm_tier")
    later = (
        M.valid_orders(orders)
        .where((F.col("order_date") >= start) & (F.col("order_date") < end))
        .groupBy(F.col("customer_id").alias("buyer"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("spend"))
    )
    both = tiers.join(later, F.col("customer_id").eqNullSafe(F.col("buyer")), "full")
    return (
        both.groupBy("rfm_tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("orders").alias("returning_customers"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("later_orders"),
            _money(F.sum("spend")).alias("later_revenue"),
        )
        .select(
            "rfm_tier", "customers", "returning_customers",
            ratio_half_up(F.col("returning_customers") * 100, F.col("customers"), 1).alias("returning_pct"),
            "later_orders", "later_revenue",
        )
    )


def revenue_bridge(valid: DataFrame, first: dt.date = dt.date(2022, 4, 1), last: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Per quarter and group of customers: their revenue in it and in the one before.

    Quarters start between ``first`` and ``last``.  Groups are new, won back, grown,
    shrunk, steady and lost.  Orders are added up per customer and quarter first;
    each such row tells about its own quarter and, if the customer then stays away,
    about the next.
    """
    dated = valid.where("customer_id is not null and order_date is not null")
    spends = dated.groupBy("customer_id", F.trunc("order_date", "quarter").alias("quarter")).agg(_money(F.sum("order_value")).alias("spend"))
    order = Window.partitionBy("customer_id").orderBy("quarter")
    near = spends.withColumns({"earlier": F.lag("quarter").over(order), "earlier_spend": F.lag("spend").over(order), "later": F.lead("quarter").over(order)})
    following, none = F.add_months("quarter", 3), F.lit(0).cast("decimal(18,2)")
    stayed = F.add_months("earlier", 3) == F.col("quarter")
    group = (
        F.when(F.col("earlier").isNull(), "new")
        .when(~stayed, "won back")
        .when(F.col("spend") > F.col("earlier_spend"), "grown")
        .when(F.col("spend") < F.col("earlier_spend"), "shrunk")
        .otherwise("steady")
    )
    own = F.struct(F.col("quarter").alias("quarter_start"), group.alias("customer_group"), F.when(stayed, F.col("earlier_spend")).otherwise(none).alias("before"), F.col("spend").alias("after"))
    lost = F.struct(following.alias("quarter_start"), F.lit("lost").alias("customer_group"), F.col("spend").alias("before"), none.alias("after"))
    gone = F.coalesce(F.col("later") != following, F.lit(True))
    moves = near.select(F.inline(F.when(gone, F.array(own, lost)).otherwise(F.array(own))))
    return (
        moves.where(F.col("quarter_start").between(F.lit(first), F.lit(last)))
        .groupBy("quarter_start", "customer_group")
        .agg(F.count(F.lit(1)).alias("customers"), _money(F.sum("before")).alias("revenue_before"), _money(F.sum("after")).alias("revenue_after"))
        .withColumn("revenue_change", _money(F.col("revenue_after") - F.col("revenue_before")))
    )


def cohort_retention_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of the stored orders' cohorts."""
    return cohort_retention(M.valid_orders(read_ledger(spark, tables_dir)))


def early_risk_signal_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the stored orders who are silent for longer than ever."""
    return early_risk_signal(read_ledger(spark, tables_dir))


def tier_outcomes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half a year of orders after scoring, per tier."""
    return tier_outcomes(read_ledger(spark, tables_dir))


def revenue_bridge_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly changes in the revenue of the stored orders."""
    return revenue_bridge(M.valid_orders(read_ledger(spark, tables_dir)))


COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, order_value FROM ({VALID_ORDERS_SQL})
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY 1),
cells AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS month_no,
                 count(DISTINCT customer_id) AS active_customers, coalesce(sum(order_value), 0) AS revenue
          FROM o JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(month_no AS INTEGER) AS month_no, cohort_customers, active_customers,
       CAST((2000 * active_customers + cohort_customers) // (2 * cohort_customers) AS DOUBLE) / 10 AS retention_pct,
       CAST(revenue AS DECIMAL(18,2)) AS revenue
FROM cells JOIN sizes USING (cohort_month)
"""

EARLY_RISK_SIGNAL_SQL = f"""
WITH s AS ({SQL_RFM_SCORING_SQL}),
g AS (SELECT customer_id, count(days_between_orders) AS gaps, max(days_between_orders) AS longest_gap_days
      FROM ({ORDER_GAPS_SQL}) GROUP BY 1)
SELECT customer_id, rfm_tier, recency_days, gaps, avg_order_gap_days, CAST(longest_gap_days AS INTEGER) AS longest_gap_days, monetary
FROM s JOIN g USING (customer_id)
WHERE gaps > 0 AND rfm_tier NOT IN ('At-Risk', 'Lost') AND recency_days > longest_gap_days
"""

REVENUE_BRIDGE_SQL = f"""
WITH o AS (SELECT customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS q, order_value FROM ({VALID_ORDERS_SQL})
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
s AS (SELECT customer_id, q, coalesce(sum(order_value), 0) AS spend FROM o GROUP BY 1, 2),
firsts AS (SELECT customer_id, min(q) AS first_q FROM o GROUP BY 1),
quarters AS (SELECT CAST(d AS DATE) AS quarter_start FROM generate_series(DATE '2022-04-01', DATE '2024-10-01', INTERVAL 3 MONTH) t(d)),
now AS (SELECT quarter_start, customer_id, spend FROM quarters JOIN s ON q = quarter_start),
ago AS (SELECT quarter_start, customer_id, spend FROM quarters JOIN s ON q = quarter_start - INTERVAL 3 MONTH),
both_sides AS (SELECT quarter_start, customer_id, ago.spend AS b, now.spend AS a FROM now FULL JOIN ago USING (quarter_start, customer_id))
SELECT quarter_start,
       CASE WHEN a IS NULL THEN 'lost' WHEN first_q = quarter_start THEN 'new' WHEN b IS NULL THEN 'won back'
            WHEN a > b THEN 'grown' WHEN a < b THEN 'shrunk' ELSE 'steady' END AS customer_group,
       count(*) AS customers, CAST(coalesce(sum(b), 0) AS DECIMAL(18,2)) AS revenue_before,
       CAST(coalesce(sum(a), 0) AS DECIMAL(18,2)) AS revenue_after,
       CAST(coalesce(sum(a), 0) - coalesce(sum(b), 0) AS DECIMAL(18,2)) AS revenue_change
FROM both_sides JOIN firsts USING (customer_id) GROUP BY 1, 2
"""
