"""Exact and approximate quantiles of one numeric column.

Exact quantiles use linear interpolation between the sorted values either side
of position ``p (n - 1)``.  Values are counted per distinct value first, the
running counts over distinct values are computed distributed (range slices
with offsets, as in ``valuelens.operators.ranking``), and only the (at most
two per ``p``) distinct values at the wanted positions reach the driver.
Approximate quantiles use Spark's Greenwald-Khanna sketch
(``percentile_approx``) with an accuracy chosen from the allowed rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.operators.ranking import in_slices, with_slice_offset
from valuelens.session import cut_lineage


def _cumulative_counts(counts: DataFrame) -> DataFrame:
    """Add ``cum``, the running total of ``count`` in ascending ``v`` order:
    a running sum inside each range slice plus the total of earlier slices."""
    slices = with_slice_offset(in_slices(counts, [F.col("v").asc()]), F.sum("count"))
    inside = Window.partitionBy("_vl_pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return slices.select("v", "count", (F.col("_vl_offset") + F.sum("count").over(inside)).alias("cum"))


def exact_quantiles(df: DataFrame, column: str, ps: Sequence[float]) -> tuple[int, list[float | None]]:
    """Return ``(n, [q_p for p in ps])`` over the non-null values of
    ``column``; quantiles are None when there is no value.

    Values are first counted per distinct value (a partial aggregate, so
    repeated amounts collapse before any shuffle); the running counts over
    the distinct values locate the values at positions floor and ceil of
    ``p (n - 1)``, and only those few rows reach the driver."""
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = values.groupBy("v").count()
    counts = cut_lineage(counts)
    n = int(counts.agg(F.sum("count")).first()[0] or 0)
    if n == 0:
        return 0, [None for _ in ps]
    spots, wanted = [], set()
    for p in ps:
        h = p * (n - 1)
        lo, hi = math.floor(h), math.ceil(h)
        spots.append((h, lo, hi))
        wanted.update((lo + 1, hi + 1))
    cum = _cumulative_counts(counts)
    hit = None
    for t in sorted(wanted):
        cond = (F.col("cum") - F.col("count") < t) & (F.col("cum") >= t)
        hit = cond if hit is None else hit | cond
    found = [(r["v"], r["cum"], r["count"]) for r in cum.filter(hit).collect()]

    def value_at(position: int) -> float:
        for v, c, k in found:
            if c - k < position <= c:
                return v
        raise ValueError(f"position {position} not found")

    out = []
    for h, lo, hi in spots:
        low, high = value_at(lo + 1), value_at(hi + 1)
        out.append(low + (h - lo) * (high - low))
    return n, out


def approx_quantiles(df: DataFrame, column: str, ps: Sequence[float], rank_error: float = 0.001) -> tuple[int, list]:
    """Return ``(n, [q_p])`` where each q_p is a value of the data whose rank
    is within ``rank_error * n`` of ``ceil(p n)``.  One pass, bounded memory."""
    accuracy = int(math.ceil(1.0 / rank_error)) * 2
    row = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(ps), accuracy).alias("q"),
    ).collect()[0]
    n = int(row["n"])
    if n == 0:
        return 0, [None for _ in ps]
    return n, list(row["q"])
