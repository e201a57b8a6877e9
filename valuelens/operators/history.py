"""Scores of every customer at many past snapshots, in one pass.

Scoring each snapshot separately would rescan and re-aggregate all orders once
per snapshot.  Instead every order is tagged with the first snapshot it
counts for (its date is before the snapshot), orders are aggregated once per
(customer, first snapshot), and running totals per customer give each
customer's metrics at every later snapshot.  The per-customer running window
reads the already aggregated rows (at most one per snapshot), so a customer
with a large share of the orders costs no more than any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.tiers import DEFAULT_TIER_RULES, tier_of
from valuelens.operators.ranking import bucket_after, ntile_edges_in_groups, with_ntile_in_groups


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while dt.date(y, m, 1) <= last:
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _first_after(time: str, snapshots: Sequence[dt.date], skipped: int = 0) -> Column:
    """Place of the first of the sorted ``snapshots`` after ``time``; their number if none is.

    Each comparison halves the snapshots, so a row needs few of them.
    """
    if not snapshots:
        return F.lit(skipped)
    middle = len(snapshots) // 2
    later = F.col(time) >= F.lit(dt.datetime.combine(snapshots[middle], dt.time()))
    return F.when(later, _first_after(time, snapshots[middle + 1 :], skipped + middle + 1)).otherwise(_first_after(time, snapshots[:middle], skipped))


def metrics_as_known(ledger: DataFrame, snapshots: Sequence[dt.date], keep) -> DataFrame:
    """Metrics at each snapshot S, as a report at S gave them and as they are known now.

    One row per snapshot and customer: ``snapshot_date``, ``customer_id`` and, each for
    the versions ``reported`` and ``restated``, ``<version>_recency_days``, ``_frequency``
    and ``_monetary``, null if that version has no orders of the customer.  Reported
    metrics come from the order rows loaded before S, restated ones from all; of each
    order the row loaded last counts, if dated before S.

    ``keep`` filters the rows that are current at a snapshot (valid orders).  A row is
    current from the first snapshot after its loading to the one at which a later row
    replaces it.  Orders of a customer with the same such span are added up before
    spans are spread over their snapshots, and that happens where the customer lies.
    """
    snaps = sorted(set(snapshots))
    k = len(snaps)
    loading = Window.partitionBy("order_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("loaded_at", "order_status", "order_date", "order_value", "customer_id")]
    )
    rows = ledger.where("order_id is not null").withColumn("_loaded", _first_after("loaded_at", snaps))
    rows = keep(rows.withColumn("_replaced", F.lead("_loaded").over(loading))).where("order_date is not null")
    rows = rows.withColumn("_dated", _first_after("order_date", snaps))
    reported = F.struct(F.lit(True).alias("_first"), F.greatest("_loaded", "_dated").alias("_from"), F.coalesce("_replaced", F.lit(k)).alias("_to"))
    restated = F.struct(F.lit(False).alias("_first"), F.col("_dated").alias("_from"), F.when(F.col("_replaced").isNull(), k).otherwise(0).alias("_to"))
    spans = rows.select("customer_id", "order_date", "order_value", F.inline(F.array(reported, restated))).where("_from < _to")
    spans = spans.groupBy("customer_id", "_first", "_from", "_to").agg(
        F.max(F.to_date("order_date")).alias("_last"), F.count("*").alias("_cnt"), (F.sum("order_value") * 100).cast("bigint").alias("_cents")
    )
    spread = spans.repartition("customer_id").withColumn("_at", F.explode(F.sequence("_from", F.col("_to") - 1)))
    versions = {"reported": F.col("_first"), "restated": ~F.col("_first")}
    totals = spread.groupBy("customer_id", "_at").agg(
        *[
            total(F.when(own, F.col(column))).alias(f"{column}_{version}")
            for version, own in versions.items()
            for total, column in ((F.max, "_last"), (F.sum, "_cnt"), (F.sum, "_cents"))
        ]
    )
    snapshot = F.element_at(F.array(*[F.lit(s) for s in snaps]), F.col("_at") + 1)

    def metrics(version: str) -> list[Column]:
        spend = F.col(f"_cents_{version}").cast("decimal(20,0)") / 100
        found = {
            "recency_days": F.datediff(snapshot, F.col(f"_last_{version}")).cast("int"),
            "frequency": F.col(f"_cnt_{version}"),
            "monetary": spend.cast("decimal(18,2)"),
        }
        return [value.alias(f"{version}_{name}") for name, value in found.items()]

    return totals.select(snapshot.alias("snapshot_date"), "customer_id", *[m for version in versions for m in metrics(version)])


def metrics_at_snapshots(valid: DataFrame, snapshots: Sequence[dt.date]) -> DataFrame:
    """Database-dialect metrics at each snapshot S from the orders dated
    before S: (snapshot_date, customer_id, recency_days, frequency, monetary),
    and ``cents``, monetary as a whole number.
    A customer appears at S only when it has an order before S.

    A customer's totals hold from one order to the next, so they are cached as one row
    for all snapshots in between, and each reader spreads them anew."""
    snaps = sorted(set(snapshots))
    k = len(snaps)
    tagged = valid.filter(F.col("order_date") < F.lit(dt.datetime.combine(snaps[-1], dt.time()))).withColumn("_i", _first_after("order_date", snaps))
    per = tagged.groupBy("customer_id", "_i").agg(
        F.max("order_date").alias("_last"),
        F.count("order_id").alias("_cnt"),
        F.sum("order_value").alias("_spend"),
    )
    w = Window.partitionBy("customer_id").orderBy("_i")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per.select(
        "customer_id",
        "_i",
        F.to_date(F.max("_last").over(running)).alias("_last"),
        F.sum("_cnt").over(running).alias("frequency"),
        F.round(F.sum("_spend").over(running), 2).cast("decimal(18,2)").alias("monetary"),
        F.coalesce(F.lead("_i").over(w), F.lit(k)).alias("_next"),
    )
    state = state.withColumn("cents", (F.col("monetary") * 100).cast("bigint")).persist()
    spread = state.withColumn("_j", F.explode(F.sequence("_i", F.col("_next") - 1)))
    snapshot = F.element_at(F.array(*[F.lit(s) for s in snaps]), F.col("_j") + 1)
    recency = F.datediff(snapshot, F.col("_last")).cast("int").alias("recency_days")
    return spread.select(snapshot.alias("snapshot_date"), "customer_id", recency, "frequency", "monetary", "cents")


def _score_values(prefix: str = "") -> dict[str, Column]:
    return {"r_score": F.col(f"{prefix}recency_days"), "f_score": F.col(f"{prefix}frequency"), "m_score": F.col(f"{prefix}monetary")}


def with_tiers_of_versions(metrics: DataFrame, versions: Sequence[str], rules=DEFAULT_TIER_RULES, buckets: int = 5) -> DataFrame:
    """Add ``<version>_tier`` for each of ``versions`` of ``metrics`` (``metrics_as_known``):
    the customer's tier among those that have this version at the same ``snapshot_date``."""
    metrics = metrics.persist()
    for version in versions:
        own = metrics.where(F.col(f"{version}_frequency").isNotNull())
        edges = ntile_edges_in_groups(own, "snapshot_date", _score_values(f"{version}_"), "customer_id", buckets)
        own_edges = edges.select(F.col("_vl_group").alias("snapshot_date"), F.struct(*_score_values()).alias(f"_{version}"))
        metrics = metrics.join(F.broadcast(own_edges), "snapshot_date", "left")
    for version in versions:
        scores = {f"_{name}": bucket_after(F.col(f"_{version}.{name}"), value, "customer_id", buckets) for name, value in _score_values(f"{version}_").items()}
        metrics = metrics.withColumns(scores)  # computed once, though tier rules name them often
        tier = tier_of(F.lit(buckets + 1) - F.col("_r_score"), F.col("_f_score"), F.col("_m_score"), rules)
        metrics = metrics.withColumn(f"{version}_tier", F.when(F.col(f"{version}_frequency").isNotNull(), tier)).drop(f"_{version}", *scores)
    return metrics


def tiers_at_snapshots(valid: DataFrame, snapshots: Sequence[dt.date], rules=DEFAULT_TIER_RULES,
                       buckets: int = 5) -> DataFrame:
    """Quintile scores and tier of every customer at every snapshot."""
    m = metrics_at_snapshots(valid, snapshots)
    values = _score_values() | {"m_score": F.col("cents")}
    m = with_ntile_in_groups(m, "snapshot_date", values, "customer_id", buckets).drop("cents")
    m = m.withColumn("r_score", F.lit(buckets + 1) - F.col("r_score"))
    return m.withColumn("rfm_tier", tier_of(F.col("r_score"), F.col("f_score"), F.col("m_score"), rules))
