"""Fences from stored summaries against the values themselves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from math import ceil

import pytest
from pyspark.sql import functions as F

from valuelens.functions.parsing import parse_amount
from valuelens.plans import outlier_watch as O
from valuelens.sources.tables import read_feed


def values_by_day(raw):
    days = {}
    for day, value in raw.select(F.to_date("received_at"), parse_amount("order_value")).collect():
        days.setdefault(day, []).extend([] if value is None else [value])
    return days


def check(rows, days):
    assert sorted(r["arrival_date"] for r in rows) == sorted(days)
    for r in rows:
        day = r["arrival_date"]
        history = sorted(v for back in range(1, 29) for v in days.get(day - dt.timedelta(days=back), []))
        n = len(history)
        assert (r["n_values"], r["history_values"]) == (len(days[day]), n)
        if not n:
            assert r["q1"] is r["lower_fence"] is r["outliers"] is None
            continue
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            ranks = [i for i, v in enumerate(history, 1) if v == q]
            assert ranks[0] - 0.001 * n <= ceil(p * n) <= ranks[-1] + 0.001 * n
        spread = 3 * (r["q3"] - r["q1"])
        assert (r["lower_fence"], r["upper_fence"]) == (r["q1"] - spread, r["q3"] + spread)
        assert r["outliers"] == sum(v < r["lower_fence"] or v > r["upper_fence"] for v in days[day])


@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_fences_hold_for_the_values_before(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    check(O.delivery_outlier_watch_from_tables(spark, tables_dir).collect(), values_by_day(read_feed(spark, tables_dir)))


def test_quartiles_of_more_values_than_a_summary_holds(spark):
    start = F.lit("2024-03-01").cast("timestamp_ntz")
    rows = spark.range(400_000).select(
        (F.pmod(F.xxhash64("id"), F.lit(10_000_000)) / 100).cast("decimal(18,2)").cast("string").alias("order_value"),
        (start + F.make_dt_interval((F.col("id") % 4).cast("int"))).alias("received_at"),
    )
    found = O.watch_outliers(rows, O.summarise_values(rows)).collect()
    check(found, values_by_day(rows))


def test_summaries_of_one_day_add_up(spark):
    day, next_day = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    schema = "order_value string, received_at timestamp_ntz"
    parts = [spark.createDataFrame([(str(v), day) for v in values], schema) for values in ([1, 2], [3, 4], ["none"])]
    today = spark.createDataFrame([("12", next_day), ("-9", next_day), (None, next_day)], schema)
    summaries = O.summarise_values(parts[0]).union(O.summarise_values(parts[1])).union(O.summarise_values(parts[2]))
    row = O.watch_outliers(today, summaries).first()
    assert row[1:] == (2, 4, Decimal(1), Decimal(3), Decimal(-5), Decimal(9), 2)
