"""Watch delivered order values against fences from the weeks before.

Each delivery leaves a small summary of its values (a mergeable quantile sketch).
The quartiles of any span of days come from the stored summaries of these days,
so orders are read on the day they arrive and never again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.parsing import parse_amount
from valuelens.session import cut_lineage, fresh_work_path
from valuelens.sources.tables import read_feed

#: Size parameter of the sketches.  Up to this many values a quartile is exact; beyond,
#: its rank is off by about 0.0002 of their number.
SKETCH_SIZE = 32768


def _arrived(raw: DataFrame) -> DataFrame:
    """Day of arrival and value in cents (null if missing or unreadable) of each row."""
    cents = (parse_amount("order_value") * 100).cast("bigint")
    return raw.select(F.to_date("received_at").alias("arrival_date"), cents.alias("cents"))


def summarise_values(raw: DataFrame) -> DataFrame:
    """A summary of the order values of each arrival day in ``raw``.

    ``arrival_date``, ``n_values`` and ``summary``.  A day that arrives in several
    deliveries may have several summaries; they count together.
    """
    return _arrived(raw).groupBy("arrival_date").agg(
        F.count("cents").alias("n_values"), F.kll_sketch_agg_bigint("cents", F.lit(SKETCH_SIZE)).alias("summary")
    )


def _amount(cents: Column, digits: int) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast(f"decimal({digits},2)")


def fences_before(summaries: DataFrame, days: int = 28, mult: int = 3) -> DataFrame:
    """Outlier fences for each day that follows a summarised one by up to ``days``.

    They come from the values of the ``days`` calendar days before it alone.
    """
    following = F.explode(F.sequence(F.lit(1), F.lit(days)))
    history = summaries.where("n_values > 0").select("n_values", "summary", "arrival_date", following.alias("later"))
    merged = history.groupBy(F.date_add("arrival_date", F.col("later")).alias("arrival_date")).agg(
        F.sum("n_values").alias("history_values"), F.kll_merge_agg_bigint("summary", F.lit(SKETCH_SIZE)).alias("summary")
    )
    quartiles = {f"q{i}": F.kll_sketch_get_quantile_bigint("summary", F.lit(i / 4)) for i in (1, 3)}
    spread = (F.col("q3") - F.col("q1")) * mult
    return merged.withColumns(quartiles).select(
        "arrival_date", "history_values", "q1", "q3", (F.col("q1") - spread).alias("lower"), (F.col("q3") + spread).alias("upper")
    )


def watch_outliers(raw: DataFrame, summaries: DataFrame, days: int = 28) -> DataFrame:
    """For each arrival day in ``raw``: its values, the fences from the ``days`` days
    before it, and how many of its values lie outside them.

    Without values in these days, quartiles, fences and outliers are null.
    """
    # written once: merging sketches anew could move a fence.  One row for each day.
    fences = F.broadcast(cut_lineage(fences_before(summaries, days)))
    outside = (F.col("cents") < F.col("lower")) | (F.col("cents") > F.col("upper"))
    per_day = _arrived(raw).join(fences, "arrival_date", "left").groupBy("arrival_date", *fences.columns[1:])
    per_day = per_day.agg(F.count("cents").alias("n_values"), F.count_if(outside).alias("outliers"))
    return per_day.select(
        "arrival_date",
        "n_values",
        F.coalesce("history_values", F.lit(0)).alias("history_values"),
        _amount(F.col("q1"), 18).alias("q1"),
        _amount(F.col("q3"), 18).alias("q3"),
        _amount(F.col("lower"), 20).alias("lower_fence"),
        _amount(F.col("upper"), 20).alias("upper_fence"),
        F.when(F.col("history_values") > 0, F.col("outliers")).alias("outliers"),
    )


def delivery_outlier_watch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers of each day of the stored deliveries, from summaries stored first."""
    raw = read_feed(spark, tables_dir)
    path = fresh_work_path(spark, "value-summaries")
    summarise_values(raw).write.parquet(path)
    return watch_outliers(raw, spark.read.parquet(path))
