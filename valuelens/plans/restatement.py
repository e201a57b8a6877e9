"""How tier figures of past reports have changed since.

Orders, returns and cancellations are loaded after a report was made.  Each month's
tiers are computed twice: from what was known then, and from what is known now.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators.history import metrics_as_known, month_starts, with_tiers_of_versions
from valuelens.operators.metrics import valid_orders
from valuelens.plans.scoring import SQL_RFM_SCORING_SQL
from valuelens.sources.tables import read_ledger

REPORT_DATES = month_starts(dt.date(2022, 2, 1), dt.date(2025, 1, 1))


def restated_tier_history(ledger: DataFrame, report_dates: Sequence[dt.date] = REPORT_DATES) -> DataFrame:
    """Customers and revenue of each tier and report date, as reported and restated,
    and how many customers have left the tier they were reported in.

    Both versions count an order once, by its row loaded last.  Customers without id
    count as one.
    """
    versions = ["reported", "restated"]
    both = with_tiers_of_versions(metrics_as_known(ledger, report_dates, valid_orders), versions)
    moved = ~F.col("reported_tier").eqNullSafe(F.col("restated_tier"))
    rows = [
        F.struct(F.col(f"{version}_tier").alias("rfm_tier"), F.lit(version).alias("version"), F.col(f"{version}_monetary").alias("spend"), moved.alias("moved"))
        for version in versions
    ]
    cells = both.select(F.col("snapshot_date").alias("report_date"), F.inline(F.array(*rows))).where("rfm_tier is not null")
    reported = F.col("version") == "reported"

    def revenue(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("spend"))), F.lit(0)).cast("decimal(18,2)")

    return cells.groupBy("report_date", "rfm_tier").agg(
        F.count_if(reported).alias("reported_customers"),
        F.count_if(~reported).alias("restated_customers"),
        revenue(reported).alias("reported_revenue"),
        revenue(~reported).alias("restated_revenue"),
        F.count_if(reported & F.col("moved")).alias("moved_out"),
    )


def restated_tier_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported and restated tiers of the stored orders, month by month."""
    return restated_tier_history(read_ledger(spark, tables_dir))


def _scored_sql(day: dt.date, known: str) -> str:
    current = f"""(SELECT * FROM (SELECT * FROM order_ledger WHERE order_id IS NOT NULL AND {known}
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, order_status DESC NULLS LAST,
        order_date DESC NULLS LAST, order_value DESC NULLS LAST, customer_id DESC NULLS LAST) = 1)
      WHERE order_date < TIMESTAMP '{day} 00:00:00')"""
    return SQL_RFM_SCORING_SQL.replace("FROM order_ledger", f"FROM {current} o").replace("2025-01-01", str(day))


def restated_tiers_sql(day: dt.date) -> str:
    """SQL for the figures of one report date."""
    reported, restated = _scored_sql(day, f"loaded_at < TIMESTAMP '{day} 00:00:00'"), _scored_sql(day, "true")
    return f"""
WITH a AS ({reported}), b AS ({restated}),
j AS (SELECT a.rfm_tier AS before, b.rfm_tier AS after, a.monetary AS m, b.monetary AS n
      FROM a FULL JOIN b ON a.customer_id IS NOT DISTINCT FROM b.customer_id)
SELECT DATE '{day}' AS report_date, rfm_tier, count(*) FILTER (WHERE before = rfm_tier) AS reported_customers,
       count(*) FILTER (WHERE after = rfm_tier) AS restated_customers,
       CAST(coalesce(sum(m) FILTER (WHERE before = rfm_tier), 0) AS DECIMAL(18,2)) AS reported_revenue,
       CAST(coalesce(sum(n) FILTER (WHERE after = rfm_tier), 0) AS DECIMAL(18,2)) AS restated_revenue,
       count(*) FILTER (WHERE before = rfm_tier AND after IS DISTINCT FROM before) AS moved_out
FROM j JOIN (SELECT DISTINCT unnest([before, after]) AS rfm_tier FROM j) t ON rfm_tier IN (before, after)
GROUP BY rfm_tier
"""
