"""Who will order again within the next half year.

The model learns from the half year before the forecast: what was known of each
customer at its start, and whether they ordered in it.  Nothing from the forecast date
on is read, neither for learning nor for scoring.  Logistic regression keeps the mean
forecast equal to the share seen in learning, so the probabilities can be used as they
are, not only as a ranking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators.metrics import valid_orders
from valuelens.session import cut_lineage
from valuelens.sources.tables import read_ledger

FORECAST_FROM = dt.date(2024, 7, 1)
FORECAST_TO = dt.date(2025, 1, 1)

#: Days back over which orders are counted, and days of silence at which the odds may bend.
RECENT = (90, 184, 365)
BENDS = (30, 60, 90, 120, 184, 270, 365, 540)


def order_days(orders: DataFrame) -> DataFrame:
    """One row for each customer and day with orders: ``spend`` of that day.

    Repeated rows of an order change no count of days.  Orders without a customer or
    date are left out.
    """
    dated = orders.where("customer_id is not null and order_date is not null")
    return dated.groupBy("customer_id", F.to_date("order_date").alias("day")).agg(F.sum("order_value").cast("double").alias("spend"))


def customer_signals(days: DataFrame, at: dt.date) -> DataFrame:
    """What is known of each customer at the start of day ``at``, as ``signals``."""
    since = F.datediff(F.lit(at), "day")
    known = (
        days.where(F.col("day") < F.lit(at))
        .groupBy("customer_id")
        .agg(
            F.min(since).alias("silence"),
            F.max(since).alias("age"),
            F.count("*").alias("orders"),
            F.sum("spend").alias("spend"),
            *[F.count_if(since <= n).alias(f"orders_{n}") for n in RECENT],
        )
    )

    def size(amount: Column) -> Column:
        return F.log1p(F.greatest(F.coalesce(amount, F.lit(0)).cast("double"), F.lit(0.0)))

    gap = (F.col("age") - F.col("silence")) / F.greatest(F.col("orders") - 1, F.lit(1))
    returned = (F.col("orders") > 1).cast("double")
    signals = [
        *[size(F.col(c)) for c in ("silence", "age", "orders", "spend", *[f"orders_{n}" for n in RECENT])],
        *[size(F.col("silence") - n) for n in BENDS],
        returned,
        returned * size(gap),
        returned * size(F.col("silence") / (gap + 1)),
    ]
    known = known.select("customer_id", *[s.alias(f"s{i}") for i, s in enumerate(signals)])
    return VectorAssembler(inputCols=known.columns[1:], outputCol="signals").transform(known).select("customer_id", "signals")


def repurchase_forecast(orders: DataFrame, start: dt.date = FORECAST_FROM, end: dt.date = FORECAST_TO) -> DataFrame:
    """For each customer with an order before ``start``, the ``probability`` of another
    one before ``end``.

    Learns from a span of the same length that ends at ``start``.  If no customer is
    older than that, every probability is one half.
    """
    days = cut_lineage(order_days(orders.where(F.col("order_date") < F.lit(start))))
    learn_from = start - (end - start)
    bought = days.where(F.col("day") >= F.lit(learn_from)).select("customer_id", F.lit(1.0).alias("label")).distinct()
    seen = customer_signals(days, learn_from).join(bought, "customer_id", "left").fillna({"label": 0.0})
    now = customer_signals(days, start)
    if seen.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"))
    model = LogisticRegression(featuresCol="signals", regParam=1e-4, maxIter=100).fit(seen)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("probability"))


def repurchase_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast for the second half of 2024 from the stored orders before it."""
    return repurchase_forecast(valid_orders(read_ledger(spark, tables_dir)))
