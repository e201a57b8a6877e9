"""Follow-up reports and dashboard tables."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from valuelens.operators import metrics as M
from valuelens.plans import behaviour as B
from valuelens.plans import scoring as P
from valuelens.sources.tables import read_ledger


@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_reports_match_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(B.cohort_retention_from_tables(spark, tables_dir), duck(tables_dir), B.COHORT_RETENTION_SQL)
    assert_same(B.early_risk_signal_from_tables(spark, tables_dir), duck(tables_dir), B.EARLY_RISK_SIGNAL_SQL)
    assert_same(B.revenue_bridge_from_tables(spark, tables_dir), duck(tables_dir), B.REVENUE_BRIDGE_SQL)


def test_outcomes_add_up(spark, tables_odd):
    orders = read_ledger(spark, tables_odd)
    later = M.valid_orders(orders).where("order_date >= '2024-07-01' and order_date < '2025-01-01'")
    found = B.tier_outcomes(orders).toPandas()
    count, revenue = later.agg(F.count("*"), F.sum("order_value")).first()
    assert (found["later_orders"].sum(), found["later_revenue"].sum()) == (count, revenue)
    assert found["returning_customers"].sum() == later.select(F.coalesce("customer_id", F.lit(-1))).distinct().count()
    scored = P.score_customers(orders.where("order_date < '2024-07-01'"), B.SCORED_ON).groupBy("rfm_tier").count().collect()
    assert dict(scored) == {r.rfm_tier: r.customers for r in found.itertuples() if r.rfm_tier}


def test_dashboard_tables_are_replaced(spark, tables_small):
    orders = read_ledger(spark, tables_small)
    first = P.dashboard_tables(orders, dt.date(2025, 1, 1))
    second = P.dashboard_tables(orders, dt.date(2025, 1, 11))
    assert {r[0] for r in spark.table("dashboard_scores").select("snapshot_date").distinct().collect()} == {dt.date(2025, 1, 11)}
    assert spark.table("dashboard_tier_summary").agg(F.sum("customer_count")).first()[0] == second.count()
    moved = first.select("customer_id", F.col("recency_days") + 10, "rfm_cell", "rank_within_tier")
    assert moved.exceptAll(second.select("customer_id", "recency_days", "rfm_cell", "rank_within_tier")).isEmpty()
