"""Per-customer recency, frequency and spend, and the gaps between orders.

Two dialects compute the metrics:

* ``database``: valid orders exclude cancelled and returned statuses
  case-insensitively and drop a null status; a null customer id is its own
  group; recency counts calendar days; spend is an exact decimal.
* ``dataframe``: only the exact texts 'cancelled' and 'returned' are
  excluded and a null status is kept; null customer ids are dropped;
  recency is whole elapsed days (floored); spend is a double rounded half
  to even.

All metrics are one hash aggregate on ``customer_id`` with map-side partial
aggregation, so a customer holding a large share of the orders is combined
inside each map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.parsing import counts_for_value, counts_for_value_lenient
from valuelens.functions.rounding import ratio_half_up, round_half_even
from valuelens.operators.ranking import in_slices

_MICROS_PER_DAY = 86_400_000_000


def snapshot_literal(snapshot: dt.datetime | dt.date | str | None) -> Column:
    """The snapshot as a timestamp_ntz literal; ``None`` means today's date
    (UTC), fixed when the plan is built so every action sees the same day."""
    if snapshot is None:
        snapshot = dt.datetime.now(dt.timezone.utc).date()
    if isinstance(snapshot, str):
        return F.lit(snapshot).cast("timestamp_ntz")
    if isinstance(snapshot, dt.datetime):
        return F.lit(snapshot.replace(tzinfo=None)).cast("timestamp_ntz")
    return F.lit(dt.datetime(snapshot.year, snapshot.month, snapshot.day)).cast("timestamp_ntz")


def valid_orders(orders: DataFrame, status: str = "order_status") -> DataFrame:
    """Database dialect: keep rows whose status is present and, lower-cased,
    neither cancelled nor returned."""
    return orders.filter(counts_for_value(F.col(status)))


def valid_orders_lenient(orders: DataFrame, status: str = "order_status") -> DataFrame:
    """Dataframe dialect: drop only the exact texts 'cancelled' and
    'returned'; a null status is kept."""
    return orders.filter(counts_for_value_lenient(F.col(status)))


def rfm_metrics(valid: DataFrame, snapshot=None, with_gap: bool = False) -> DataFrame:
    """Database-dialect metrics, one row per customer_id (nulls form one group).

    recency_days: calendar days from the latest order date to the snapshot
    date; frequency: non-null order ids; monetary: exact sum of order values.
    With ``with_gap`` the average gap between consecutive orders is folded
    into the same aggregate: gaps telescope, so their mean is
    ``datediff(max, min) / (dated orders - 1)``, and the second scan, window
    and join of the textbook plan are not needed.
    """
    snap = snapshot_literal(snapshot)
    aggs = [
        F.max("order_date").alias("_last"),
        F.count("order_id").alias("frequency"),
        F.sum("order_value").alias("_spend"),
    ]
    if with_gap:
        aggs += [F.min("order_date").alias("_first"), F.count("order_date").alias("_dated")]
    grouped = valid.groupBy("customer_id").agg(*aggs)
    cols = [
        F.col("customer_id"),
        F.datediff(snap, F.col("_last")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.round(F.col("_spend"), 2).cast("decimal(18,2)").alias("monetary"),
    ]
    if with_gap:
        gap = F.when(
            F.col("customer_id").isNotNull() & (F.col("_dated") >= 2),
            ratio_half_up(F.datediff(F.col("_last"), F.col("_first")), F.col("_dated") - 1, 1),
        )
        cols.append(gap.alias("avg_order_gap_days"))
    return grouped.select(*cols)


def rfm_metrics_elapsed(valid: DataFrame, snapshot=None) -> DataFrame:
    """Dataframe-dialect metrics, one row per non-null customer_id.

    recency_days: whole days from the last order time to the snapshot,
    floored (orders after the snapshot give negative values); monetary: the
    exact sum converted to double and rounded to 2 dp, halves to even, 0 when
    there is no amount.
    """
    snap = snapshot_literal(snapshot)
    grouped = (
        valid.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("order_id").alias("frequency"),
            F.sum("order_value").alias("_spend"),
        )
    )
    elapsed = F.timestamp_diff("MICROSECOND", F.col("last_order_date"), snap)
    return grouped.select(
        "customer_id",
        F.col("last_order_date").cast("timestamp_ntz").alias("last_order_date"),
        F.col("frequency").cast("bigint").alias("frequency"),
        round_half_even(F.coalesce(F.col("_spend").cast("double"), F.lit(0.0)), 2).alias("monetary"),
        F.floor(elapsed / F.lit(_MICROS_PER_DAY)).cast("int").alias("recency_days"),
    )


def order_gaps(valid: DataFrame, partitions: int | None = None) -> DataFrame:
    """Days since the same customer's previous order, one row per order.

    Rows are ordered by order_date within customer_id, null dates first; the
    gap is the calendar-day difference and is null for a customer's first
    row or when either date is null.

    Rows lie in range slices of (customer_id, order_date), so a customer with
    a third of all orders is spread over many.  Each row looks at the one
    before it in its slice; the first row of a slice looks at the last row of
    the slice before, from a table with one row per slice.
    """
    order = [F.col("customer_id").asc_nulls_first(), F.col("order_date").asc_nulls_first()]
    slices = in_slices(valid.select("customer_id", "order_date"), order, partitions)
    own = F.struct("customer_id", "order_date")
    last = slices.groupBy("_vl_pid").agg(F.max_by(own, "_vl_local").alias("_vl_last"))
    carried = last.select("_vl_pid", F.lag("_vl_last").over(Window.orderBy("_vl_pid")).alias("_vl_carried"))
    inside = F.lag(own).over(Window.partitionBy("_vl_pid").orderBy("_vl_local"))
    rows = slices.withColumn("_vl_inside", inside).join(F.broadcast(carried), "_vl_pid")
    before = F.when(F.col("_vl_local") == 0, F.col("_vl_carried")).otherwise(F.col("_vl_inside"))
    rows = rows.select("customer_id", "order_date", before.alias("_vl_before"))
    same = F.col("_vl_before").isNotNull() & F.col("customer_id").eqNullSafe(F.col("_vl_before.customer_id"))
    gap = F.when(same, F.datediff(F.col("order_date"), F.col("_vl_before.order_date")))
    return rows.select("customer_id", "order_date", gap.cast("int").alias("days_between_orders"))


def avg_order_gap(valid: DataFrame) -> DataFrame:
    """Mean days between consecutive dated orders per customer (null ids form
    one row), rounded to 1 dp halves away from zero; customers with fewer than
    two dated orders are absent.  Gaps add up to last minus first date, so one
    aggregate gives their mean."""
    return (
        valid.groupBy("customer_id")
        .agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), F.count("order_date").alias("_dated"))
        .filter(F.col("_dated") >= 2)
        .select(
            "customer_id",
            ratio_half_up(F.datediff(F.col("_last"), F.col("_first")), F.col("_dated") - 1, 1).alias("avg_order_gap_days"),
        )
    )


def with_avg_gap(metrics: DataFrame, avg_gaps: DataFrame) -> DataFrame:
    """Left-join each customer's average order gap onto the metrics; the
    join is not null-safe, so the null-id group and one-order customers get
    a null gap.  ``rfm_metrics(..., with_gap=True)`` gives the same column
    from the metrics aggregate itself, without the second scan and join."""
    return metrics.join(avg_gaps, "customer_id", "left")
