"""Laws the jobs must keep, checked on the stored tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from valuelens.operators import metrics as M
from valuelens.operators import quality as Q
from valuelens.operators import scoring as S
from valuelens.plans import quality as QP
from valuelens.plans import scoring as SP
from valuelens.sources.tables import read_feed, read_ledger


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_folded_gap_equals_window_and_join(spark, tables_odd):
    valid = M.valid_orders(read_ledger(spark, tables_odd))
    folded = M.rfm_metrics(valid, SP.TABLE_SNAPSHOT, with_gap=True)
    joined = M.with_avg_gap(M.rfm_metrics(valid, SP.TABLE_SNAPSHOT), M.avg_order_gap(valid))
    cols = ["customer_id", "recency_days", "frequency", "monetary", "avg_order_gap_days"]
    assert _rows(folded.select(*cols)) == _rows(joined.select(*cols))


def test_scores_do_not_depend_on_partitioning(spark, tables_mid):
    ledger = read_ledger(spark, tables_mid)
    a = SP.score_customers(ledger)
    b = SP.score_customers(ledger.repartition(13, "order_id"))
    assert _rows(a) == _rows(b)


def test_scores_never_fall_as_metric_improves(spark, tables_mid):
    scored = SP.quintile_scored(read_ledger(spark, tables_mid)).toPandas()
    for metric, score, ascending in (("frequency", "f_score", True), ("monetary", "m_score", True),
                                     ("recency_days", "r_score", False)):
        ordered = scored.dropna(subset=[metric]).sort_values([metric], ascending=ascending)
        grouped = ordered.groupby(metric, sort=False)[score]
        lows, highs = grouped.min().to_numpy(), grouped.max().to_numpy()
        assert (lows[1:] >= highs[:-1]).all()


def test_tier_revenue_adds_up(spark, tables_mid):
    ledger = read_ledger(spark, tables_mid)
    scored = S.with_tier(SP.quintile_scored(ledger))
    total = scored.agg(F.sum("monetary")).collect()[0][0]
    valid_total = M.valid_orders(ledger).agg(F.sum("order_value")).collect()[0][0]
    assert total == valid_total


def test_clean_plus_flagged_is_input(spark, tables_odd, scratch_dir):
    raw = read_feed(spark, tables_odd)
    clean, _, fences = QP.validate_delivery(raw, 3.0, f"{scratch_dir}/clean-law")
    flagged = Q.flag_outliers(raw, fences).filter("is_outlier").drop("is_outlier")
    assert _rows(clean.unionByName(flagged)) == _rows(raw)
