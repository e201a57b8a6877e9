"""Alarms for customers who fall silent, raised while orders stream in.

A customer's silence is alarming once it is longer than any gap between two of
their order days.  No order announces that, so it is looked for whenever time moves
on.  Orders may be loaded some days late: a day counts as complete when the stream has
moved on by that many days, and order days are only taken in once complete.  So alarms
do not depend on how the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.functions.parsing import counts_for_value
from valuelens.streaming.feed import run_batches
from valuelens.sources.tables import LEDGER_SCHEMA

ALARM_SCHEMA = "customer_id bigint, last_order_day date, longest_gap_days int, alarm_date date"
#: What is known after a batch.  Each customer's last complete order day has the longest
#: gap up to it (0: none yet) and whether its alarm was raised; days that are not complete
#: yet have neither.  A row without customer holds the time up to which orders were seen.
#: Days count from 1970.  ``alarm`` marks alarms raised by the batch, ``kept`` what the
#: next one needs.
STATE_SCHEMA = "customer_id bigint, day int, longest int, raised boolean, seen timestamp_ntz, alarm boolean, kept boolean"


def take_in_orders(known: DataFrame, orders: DataFrame, late_days: int = 3, disorder_days: int = 1) -> DataFrame:
    """What is known after ``orders`` (``STATE_SCHEMA``), given what was before.

    Orders count when they are valid, have a customer and a date, and were loaded
    within ``late_days`` of their date, not before it.  All others still move time on.
    Rows may come out of ``loaded_at`` order by up to ``disorder_days``.
    """
    known = known.where("kept")
    clock = known.select("seen").union(orders.select("loaded_at")).agg(F.max("seen").alias("seen"))
    complete = F.unix_date(F.to_date(F.col("seen"))) - disorder_days - late_days
    seen, complete = clock.select(F.col("seen").cast("string"), complete).first()
    if seen is None:
        return known

    in_time = F.expr(f"loaded_at between order_date and order_date + interval {int(late_days)} days")
    counted = orders.where(counts_for_value(F.col("order_status")) & F.col("customer_id").isNotNull() & in_time)
    fresh = counted.select("customer_id", F.unix_date(F.to_date("order_date")).alias("day"))
    before = known.where("customer_id is not null").select("customer_id", "day", "longest", "raised")
    days = before.unionByName(fresh, allowMissingColumns=True).groupBy("customer_id", "day")
    days = days.agg(F.max("longest").alias("longest"), F.max("raised").alias("raised"))

    order = Window.partitionBy("customer_id").orderBy("day")
    last = F.max(F.when(F.col("longest").isNotNull(), F.col("day"))).over(Window.partitionBy("customer_id"))
    days = days.withColumn("last", last).where("last is null or day >= last")  # earlier days came too late
    days = days.withColumns({"gap": F.col("day") - F.lag("day").over(order), "next": F.lead("day").over(order)})
    days = days.withColumn("longest", F.coalesce(F.max(F.greatest("gap", "longest")).over(order), F.lit(0)))
    is_complete = F.col("day") < complete
    silent_until = F.least("next", F.lit(complete))  # ignores null
    due = (F.col("longest") > 0) & ~F.coalesce("raised", F.lit(False)) & (F.col("day") + F.col("longest") + 1 <= silent_until)
    days = days.withColumn("alarm", is_complete & due)
    result = days.select(
        "customer_id",
        "day",
        F.when(is_complete, F.col("longest")).alias("longest"),
        F.when(is_complete, F.coalesce("raised", F.lit(False)) | F.col("alarm")).alias("raised"),
        F.lit(None).cast("timestamp_ntz").alias("seen"),
        "alarm",
        (~is_complete | F.col("next").isNull() | (F.col("next") >= complete)).alias("kept"),
    )
    time = known.sparkSession.range(1).select(F.lit(seen).cast("timestamp_ntz").alias("seen"), F.lit(False).alias("alarm"), F.lit(True).alias("kept"))
    return result.where("alarm or kept").unionByName(time, allowMissingColumns=True)


def stream_silence_alarms(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int = 1) -> None:
    """Append the alarms of stored orders that land in a folder to the folder ``out``.

    An alarm names the customer's last order day, the longest gap between their order
    days up to then, and the day after a silence of that length.  It is raised as soon
    as that day is complete, whether or not orders follow.

    Takes in all files that have landed, oldest first, and stops.  Started again with
    the same checkpoint it goes on where it was, and no alarm is lost or repeated: each
    batch has a folder of its own in ``out`` (the column ``batch``), which it replaces
    when it is run again, and starts from what the batch before it left.
    """
    def states(number: int) -> str:
        return f"{checkpoint.rstrip('/')}/customers/{number}"

    def update(orders: DataFrame, number: int, name: str) -> None:
        known = spark.read.schema(STATE_SCHEMA).parquet(states(number - 1)) if number else spark.createDataFrame([], STATE_SCHEMA)
        take_in_orders(known, orders).write.mode("overwrite").parquet(states(number))
        day = F.date_from_unix_date("day")
        alarms = spark.read.schema(STATE_SCHEMA).parquet(states(number)).where("alarm").select(
            "customer_id", day.alias("last_order_day"), F.col("longest").alias("longest_gap_days"), F.date_add(day, F.col("longest") + 1).alias("alarm_date")
        )
        alarms.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={name}")

    orders = spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(landing)
    run_batches(orders, update, checkpoint)
