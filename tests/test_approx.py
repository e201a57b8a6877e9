"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import numpy as np

from compare import duck
from valuelens.plans import approx as A
from valuelens.plans import quality as QP
from valuelens.plans import scoring as SP


def _rank_ok(values: np.ndarray, got: float, p: float, tol: float) -> bool:
    """Some copy of ``got`` in the sorted data sits within tol*n of ceil(p n)."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    target = math.ceil(p * n)
    return hi >= lo and (lo - tol * n <= target <= hi + tol * n)


def test_approx_fences(spark, tables_mid):
    got = A.approx_iqr_fences_from_tables(spark, tables_mid).collect()[0]
    values = np.array([r[0] for r in duck(tables_mid).sql(
        f"SELECT CAST(order_value AS DOUBLE) FROM ({QP.PARSE_RAW_ORDERS_SQL}) t WHERE order_value IS NOT NULL"
    ).fetchall()])
    assert got["n_values"] == len(values)
    assert _rank_ok(values, got["q1"], 0.25, 0.001) and _rank_ok(values, got["q3"], 0.75, 0.001)
    assert got["lower_fence"] == got["q1"] - 3 * (got["q3"] - got["q1"])


def test_approx_spend_percentiles(spark, tables_mid):
    values = np.array([r[0] for r in duck(tables_mid).sql(
        "SELECT monetary FROM customer_rfm WHERE recency_days IS NOT NULL AND monetary IS NOT NULL "
        "AND isfinite(monetary)").fetchall()])
    for row in A.approx_spend_percentiles_from_tables(spark, tables_mid).collect():
        assert _rank_ok(values, row["percentile"], row["p"], 0.001)


def test_approx_distinct_customers(spark, tables_mid):
    exact = dict(duck(tables_mid).sql(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) "
        f"FROM ({SP.VALID_ORDERS_SQL}) v WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r["order_month"]: r["customers"] for r in A.approx_distinct_customers_by_month_from_tables(
        spark, tables_mid).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.02 * n


def test_approx_scores_monotone_and_close(spark, tables_mid):
    exact = duck(tables_mid).sql(SP.QUINTILE_SCORES_SQL).df()
    got = A.approx_rfm_scores_from_tables(spark, tables_mid).toPandas()
    assert len(got) == len(exact)
    merged = exact.dropna(subset=["customer_id"]).merge(got.dropna(subset=["customer_id"]), on="customer_id",
                                                        suffixes=("_x", "_a"))
    assert len(merged) == exact.customer_id.notna().sum()
    for metric, score, ascending in (("frequency", "f_score", True), ("monetary", "m_score", True),
                                     ("recency_days", "r_score", False)):
        assert (merged[f"{score}_x"] - merged[f"{score}_a"]).abs().max() <= 1
        ordered = merged.dropna(subset=[metric]).sort_values(metric, ascending=ascending)
        assert ordered[f"{score}_a"].is_monotonic_increasing
        assert (ordered.groupby(metric)[f"{score}_a"].nunique() == 1).all()


def test_a_long_run_of_nulls_gets_its_middle_score(spark):
    metrics = spark.range(100).selectExpr("id as customer_id", "int(if(id < 90, null, id)) as recency_days", "id as frequency", "cast(id as decimal(18,2)) as monetary")
    scores = {r["customer_id"]: r["r_score"] for r in A.approx_scores(metrics).collect()}
    assert [scores[i] for i in (0, 89, 90, 99)] == [3, 3, 1, 1]
