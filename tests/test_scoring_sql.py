"""Scoring jobs against their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from valuelens.plans import scoring as P

CASES = [
    (P.valid_orders_from_tables, P.VALID_ORDERS_SQL),
    (P.valid_orders_lenient_from_tables, P.VALID_ORDERS_LENIENT_SQL),
    (P.rfm_metrics_from_tables, P.RFM_METRICS_SQL),
    (P.rfm_metrics_elapsed_from_tables, P.RFM_METRICS_ELAPSED_SQL),
    (P.order_gaps_from_tables, P.ORDER_GAPS_SQL),
    (P.avg_order_gap_from_tables, P.AVG_ORDER_GAP_SQL),
    (P.quintile_scores_from_tables, P.QUINTILE_SCORES_SQL),
    (P.quantile_cut_scores_from_tables, P.QUANTILE_CUT_SCORES_SQL),
    (P.customer_tiers_from_tables, P.CUSTOMER_TIERS_SQL),
    (P.rank_within_tier_from_tables, P.RANK_WITHIN_TIER_SQL),
    (P.sql_rfm_scoring_from_tables, P.SQL_RFM_SCORING_SQL),
    (P.tier_summary_from_tables, P.TIER_SUMMARY_SQL),
    (P.rfm_cell_counts_from_tables, P.RFM_CELL_COUNTS_SQL),
    (P.top_customers_per_tier_from_tables, P.TOP_CUSTOMERS_PER_TIER_SQL),
    (P.headline_results_from_tables, P.HEADLINE_RESULTS_SQL),
    (P.at_risk_winback_list_from_tables, P.AT_RISK_WINBACK_LIST_SQL),
    (P.scores_ranked_from_tables, P.SCORES_RANKED_SQL),
    (P.table_driven_tiers_from_tables, P.TABLE_DRIVEN_TIERS_SQL),
    (P.tier_rule_grid_from_tables, P.TIER_RULE_GRID_SQL),
    (P.dialect_comparison_from_tables, P.DIALECT_COMPARISON_SQL),
    (P.status_revenue_by_month_from_tables, P.STATUS_REVENUE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


HISTORY = [
    (P.monthly_tier_history_from_tables, P.MONTHLY_TIER_HISTORY_SQL),
    (P.tier_migration_from_tables, P.TIER_MIGRATION_SQL),
]


@pytest.mark.parametrize("job,sql", HISTORY, ids=[c[0].__name__ for c in HISTORY])
def test_history_matches_reference_sql(spark, tables_mid, job, sql):
    assert_same(job(spark, tables_mid), duck(tables_mid), sql)
