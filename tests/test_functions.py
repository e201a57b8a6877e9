"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from valuelens.functions import parsing as P
from valuelens.functions.rounding import ratio_half_even, ratio_half_up, round_half_even
from valuelens.functions.tiers import DEFAULT_TIER_RULES, tier_of
from valuelens.operators.ranking import ntile_edges, quantile_cut_edges, with_position
from valuelens.operators.selection import buckets_by_edges


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens(spark):
    got = _one(spark, P.is_missing, [None, "", "NA", "N/A", "NaN", "nan", "NULL", "null", " NA", "na", "0"])
    assert got == [True] * 8 + [False] * 3


def test_parse_id(spark):
    got = _one(spark, P.parse_id, ["12345", "12345.0", " 12", "12 ", "12.5", "1e5", "-3", "", "NA", None,
                                   "99999999999999999999"])
    assert got == [12345, 12345, 12, 12, None, None, None, None, None, None, None]


def test_parse_amount(spark):
    got = _one(spark, P.parse_amount, ["12.00", "-0.00", " 12.5", "$12.00", "abc", "1.234", "7", "-5.1", "NaN"])
    assert got == [Decimal("12.00"), Decimal("0.00"), Decimal("12.50"), None, None, None, Decimal("7.00"),
                   Decimal("-5.10"), None]


def test_parse_order_time(spark):
    got = _one(spark, P.parse_order_time, [
        "2024-01-02 03:04:05", "2024-01-02", "2024-01-02T03:04:05", "01/02/2024", " 2024-01-02 ",
        "2024-02-30", "02/30/2024", "2024-02-29", "not-a-date", "2024-1-2", "2024-01-02 24:00:00", "", None,
    ])
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5),
                   dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2), None, None, dt.datetime(2024, 2, 29),
                   None, None, None, None, None]


def test_status_rules(spark):
    values = ["completed", "Cancelled", "SHIPPED", " completed", "completed ", "refunded", "", None,
              "completed "]
    assert _one(spark, P.status_allowed, values) == [True, True, True, False, False, False, False, False, False]
    assert _one(spark, P.counts_for_value, ["Cancelled", "returned", None, "shipped ", "refunded"]) == [
        False, False, False, True, True]
    assert _one(spark, P.counts_for_value_lenient, ["Cancelled", "returned", None, "cancelled"]) == [
        True, False, True, False]


def test_rounding(spark):
    df = spark.createDataFrame([(1,)], "x int")
    row = df.select(
        round_half_even(F.lit(0.125), 2).alias("a"),
        ratio_half_up(F.lit(1), F.lit(4), 1).alias("b"),
        ratio_half_up(F.lit(-1), F.lit(4), 1).alias("c"),
        ratio_half_even(F.lit(1), F.lit(4), 1).alias("d"),
        ratio_half_even(F.lit(3), F.lit(4), 1).alias("e"),
        ratio_half_up(F.lit(1), F.lit(0), 1).alias("f"),
    ).collect()[0]
    assert (row.a, row.b, row.c, row.d, row.e, row.f) == (0.12, 0.3, -0.3, 0.2, 0.8, None)


@pytest.mark.parametrize("n", [1, 2, 4, 5, 7, 13, 101])
def test_bucket_formulas(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("r"))
    nt, = buckets_by_edges(df, [F.col("r")], "r", ntile_edges(n))
    qc, = buckets_by_edges(df, [F.col("r")], "r", quantile_cut_edges(n))
    got = df.select("r", nt.alias("nt"), qc.alias("qc")).orderBy("r").collect()
    nt = [r.nt for r in got]
    qc = [r.qc for r in got]
    window = [r[0] for r in df.select(F.ntile(5).over(Window.orderBy("r"))).collect()]
    assert nt == window
    sizes = [nt.count(b) for b in set(nt)]
    assert max(sizes) - min(sizes) <= 1
    assert qc == sorted(qc) and qc[0] == 1 and (n == 1 or qc[-1] == 5)
    if n == 7:
        assert nt == [1, 1, 2, 2, 3, 4, 5]
        assert qc == [1, 1, 2, 3, 4, 5, 5]


@pytest.mark.parametrize("accuracy", [10_000, 100])
def test_buckets_equal_ntile(spark, monkeypatch, accuracy):
    # ties across edges, nulls in value and key, and numbers beyond a double's digits
    monkeypatch.setattr("valuelens.operators.selection.ACCURACY", accuracy)
    monkeypatch.setattr("valuelens.operators.selection.FEW", 50)
    rows = [(None if i == 5 else i * 7 % 2000, None if i % 3 == 0 else i % 4, 2**55 + i * 13 % 1999, Decimal(i * i % 997) / 100) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, a int, b bigint, c decimal(18,2)").cache()
    values = [F.col("a"), F.col("b"), -F.col("c")]
    found = df.select(*buckets_by_edges(df, values, "k", ntile_edges(2000)), *[F.ntile(5).over(Window.orderBy(v, "k")) for v in values]).collect()
    assert all(r[:3] == r[3:] for r in found)
    df.unpersist()


def test_positions_agree(spark):
    # a skewed key (one value holds a third of the rows) and ties
    rows = [(i, 7 if i % 3 == 0 else i % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, v int")
    order = [F.col("v").asc(), F.col("id").asc()]
    expected = {i: n for n, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), 1)}
    for partitions in (None, 7):
        assert {r.id: r.p for r in with_position(df, order, "p", partitions=partitions).collect()} == expected
    assert with_position(df.limit(0), order, "p").count() == 0


def test_tier_grid_counts(spark):
    cells = spark.range(125).select(
        (F.floor(F.col("id") / 25) + 1).alias("r"), (F.floor(F.col("id") / 5) % 5 + 1).alias("f"),
        (F.col("id") % 5 + 1).alias("m"))
    tiers = cells.select(tier_of(F.col("r"), F.col("f"), F.col("m"), DEFAULT_TIER_RULES).alias("t"))
    counts = {r.t: r["count"] for r in tiers.groupBy("t").count().collect()}
    assert counts == {"Champions": 8, "Loyal Customers": 12, "Potential Loyalists": 30, "At-Risk": 10, "Lost": 65}
    one = spark.createDataFrame([(1, 5, 5), (5, 3, 5)], "r int, f int, m int")
    assert [r[0] for r in one.select(tier_of(F.col("r"), F.col("f"), F.col("m"))).collect()] == [
        "Loyal Customers", "Lost"]


def test_exact_quantiles(spark):
    from valuelens.operators.quantiles import exact_quantiles

    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (40.0,), (None,)], "x double")
    assert exact_quantiles(df, "x", [0.25, 0.75]) == (4, [17.5, 32.5])
    values = [(float(v % 97),) for v in range(5000)] + [(7.0,)] * 3000
    df = spark.createDataFrame(values, "x double")
    import numpy as np

    arr = np.array([v[0] for v in values])
    n, got = exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.75, 0.99])
    assert n == len(arr)
    assert got == pytest.approx(list(np.quantile(arr, [0.1, 0.25, 0.5, 0.75, 0.99])))
    assert exact_quantiles(df.filter("x < 0"), "x", [0.5]) == (0, [None])


def test_ratios_just_below_a_half_with_large_divisors(spark):
    rows = [(9_000_002, 20_000_005), (-9_000_002, 20_000_005), (1, 2), (9_000_003, 20_000_006), (5, 0)]
    df = spark.createDataFrame(rows, "n long, d long")
    up = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 1)).collect()]
    even = [r[0] for r in df.select(ratio_half_even(F.col("n"), F.col("d"), 1)).collect()]
    assert up == [0.4, -0.4, 0.5, 0.5, None]
    assert even == [0.4, -0.4, 0.5, 0.5, None]
