"""Tiers at many snapshots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from valuelens.operators.history import metrics_at_snapshots, month_starts, tiers_at_snapshots
from valuelens.sources.tables import LEDGER_SCHEMA

MONTHS = month_starts(dt.date(2022, 2, 1), dt.date(2025, 1, 1))


def _orders(spark):
    """Made-up orders; some have no customer, others no value."""
    rows = []
    for n in range(60):
        day = dt.datetime(2022, 1, 1) + dt.timedelta(days=n * n % 700)
        value = None if n % 11 == 0 else Decimal(n % 7)
        rows.append((None if n % 13 == 0 else n % 40, n, day, value, "completed", day))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_scores_are_equal_count_buckets_of_each_snapshot(spark):
    found = tiers_at_snapshots(_orders(spark), MONTHS)
    for score, value in (("f_score", "frequency"), ("m_score", "monetary")):
        order = Window.partitionBy("snapshot_date").orderBy(F.col(value).asc_nulls_first(), F.col("customer_id").asc_nulls_first())
        assert found.withColumn("wanted", F.ntile(5).over(order)).where(F.col(score) != F.col("wanted")).count() == 0
    assert found.count() == metrics_at_snapshots(_orders(spark), MONTHS).count() > 0


def test_cached_rows_do_not_grow_with_snapshots(spark, monkeypatch):
    day = dt.datetime(2022, 1, 1)
    orders = spark.createDataFrame([(c, c, day, Decimal(c), "completed", day) for c in range(7)], LEDGER_SCHEMA)
    frame, cached = type(orders), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: cached.append(self.count()) or persist(self, *level))
    assert tiers_at_snapshots(orders, MONTHS).count() == 7 * len(MONTHS)
    assert cached == [7]
