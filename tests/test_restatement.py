"""Reported and restated tiers."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from valuelens.operators import ranking
from valuelens.plans import restatement as R
from valuelens.sources.tables import LEDGER_SCHEMA, read_ledger

DATES = [dt.date(2022, 2, 1), dt.date(2023, 6, 1), dt.date(2025, 1, 1)]


@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_history_matches_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    found = R.restated_tier_history_from_tables(spark, tables_dir).cache()
    for day in DATES:
        assert_same(found.where(F.col("report_date") == F.lit(day)), duck(tables_dir), R.restated_tiers_sql(day))


def test_repeated_rows_change_nothing(spark, tables_odd):
    ledger = read_ledger(spark, tables_odd)
    once, twice = (R.restated_tier_history(rows, DATES).collect() for rows in (ledger, ledger.union(ledger)))
    assert sorted(once) == sorted(twice)


def test_customers_are_scored_without_a_sort(spark, monkeypatch):
    monkeypatch.setattr(ranking, "in_slices", None)  # what sorts all rows
    day = dt.datetime(2023, 1, 1)
    orders = [(c, c, day, None, "completed", day) for c in range(1, 8)]  # made up
    found = R.restated_tier_history(spark.createDataFrame(orders, LEDGER_SCHEMA), DATES).groupBy("report_date")
    found = found.agg(F.sum("reported_customers"), F.sum("restated_customers"), F.sum("moved_out")).collect()
    assert sorted(tuple(r) for r in found) == [(DATES[1], 7, 7, 0), (DATES[2], 7, 7, 0)]
