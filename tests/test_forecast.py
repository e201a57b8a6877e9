"""Repurchase forecasts against what customers did afterwards."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from valuelens.operators.metrics import valid_orders
from valuelens.plans.forecast import FORECAST_FROM, FORECAST_TO, repurchase_forecast
from valuelens.sources.tables import read_ledger


def _ranking_quality(happened, score):
    """Area under the ROC curve; ties count half."""
    values, places, sizes = np.unique(score, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(sizes) - (sizes - 1) / 2)[places]
    positive = happened.sum()
    return (ranks[happened].sum() - positive * (positive + 1) / 2) / (positive * (len(happened) - positive))


def test_forecast_beats_recency_and_is_calibrated(spark, tables_mid):
    orders = valid_orders(read_ledger(spark, tables_mid)).where("customer_id is not null and order_date is not null")
    found = repurchase_forecast(orders)
    before, after = F.col("order_date") < F.lit(FORECAST_FROM), F.col("order_date").between(F.lit(FORECAST_FROM), F.lit(FORECAST_TO) - F.expr("interval 1 second"))
    actual = orders.groupBy("customer_id").agg(F.max(F.when(before, F.unix_timestamp(F.col("order_date").cast("timestamp")))).alias("last"), F.max(after).alias("came"))
    rows = found.join(actual, "customer_id").toPandas()
    assert len(rows) == found.count() == actual.where("last is not null").count()
    assert rows["probability"].between(0, 1).all()
    came = rows["came"].to_numpy(bool)
    assert _ranking_quality(came, rows["probability"]) >= _ranking_quality(came, rows["last"])
    assert abs(rows["probability"].mean() - came.mean()) <= 0.05

    # without the later orders the forecast is the same
    again = repurchase_forecast(orders.where(before)).join(found.withColumnRenamed("probability", "first"), "customer_id").toPandas()
    assert len(again) == len(rows) and np.abs(again["probability"] - again["first"]).max() < 1e-6


def test_forecast_of_new_customers_only(spark):
    orders = spark.createDataFrame([(1, dt.datetime(2024, 6, 1), 2.0), (None, dt.datetime(2024, 6, 1), 2.0), (2, dt.datetime(2024, 8, 1), 2.0)], "customer_id long, order_date timestamp_ntz, order_value double")
    assert [tuple(r) for r in repurchase_forecast(orders).collect()] == [(1, 0.5)]
    assert repurchase_forecast(orders.limit(0)).count() == 0
