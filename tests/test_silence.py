"""Silence alarms over a stream of made-up orders."""

from __future__ import annotations

import datetime as dt
import tempfile

from valuelens.sources.tables import LEDGER_SCHEMA
from valuelens.streaming.silence import ALARM_SCHEMA, STATE_SCHEMA, stream_silence_alarms, take_in_orders


def order(customer, day, loaded_after=0, status="completed"):
    date = None if day is None else dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day)
    loaded = (date or dt.datetime(2024, 1, 1)) + dt.timedelta(days=loaded_after)
    return customer, 1, date, None, status, loaded


def alarms(spark, parts):
    """Alarms after each part has landed and the job was started once more."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in parts:
        spark.createDataFrame(part, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream_silence_alarms(spark, f"{root}/landing", f"{root}/alarms", f"{root}/checkpoint")
        rows = spark.read.schema(ALARM_SCHEMA).parquet(f"{root}/alarms").collect()
        yield sorted((r[0], (r[1] - dt.date(2024, 1, 1)).days, r[2], (r[3] - dt.date(2024, 1, 1)).days) for r in rows)


def test_alarm_comes_before_the_next_order_and_once(spark):
    others = [order(9, 30), order(None, 31), order(9, None), order(9, 31, status=None)]
    parts = [
        [order(1, 0), order(1, 5), order(1, 5), order(2, 0), order(2, 4), order(3, 2)],
        others,  # time moves on: customers 1 and 2 are silent
        [order(1, 40), order(2, 41), order(1, 40)],
        [order(9, 120, loaded_after=3)],
    ]
    steps = list(alarms(spark, parts))
    assert steps[0] == []
    assert steps[1] == steps[2] == [(1, 5, 5, 11), (2, 4, 4, 9)]
    assert steps[3] == [(1, 5, 5, 11), (1, 40, 35, 76), (2, 4, 4, 9), (2, 41, 37, 79)]


def test_late_and_same_day_orders(spark):
    rows = [
        order(1, 0), order(1, 3), order(1, 7),  # on the alarm day itself: too late to stop it
        order(2, 0), order(2, 3), order(2, 6, loaded_after=3),  # in time, loaded late
        order(3, 0), order(3, 3), order(3, 6, loaded_after=4), order(3, 5, status="Returned"),  # do not count
    ]
    rows.sort(key=lambda r: r[-1])
    end = [order(None, 60)]
    expected = [(1, 3, 3, 7), (1, 7, 4, 12), (2, 6, 3, 10), (3, 3, 3, 7)]
    *_, whole = alarms(spark, [rows, end])
    *_, cut = alarms(spark, [rows[:4], rows[4:7], rows[7:], end])
    assert whole == cut == expected


def test_customers_are_advanced_together(spark):
    orders = spark.createDataFrame([order(1, 0), order(1, 2), order(2, 30)], LEDGER_SCHEMA)
    found = take_in_orders(spark.createDataFrame([], STATE_SCHEMA), orders)
    assert [r["longest"] for r in found.where("alarm").collect()] == [2]
    assert "Pandas" not in found._jdf.queryExecution().executedPlan().toString()  # no call for each customer
