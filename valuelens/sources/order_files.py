"""Delivered CSV order files, read by header and split over tasks.

Spark splits text files at line ends, but a record may span lines when a quoted
field holds line breaks.  For each line we therefore note whether it ends inside
quotes, both if it began outside and if it began inside them.  Running over the
lines of a split, and then over the splits of a file, this tells where each record
starts and on which line, without reading any file in a single task.  Spark's CSV
parser then takes the records apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.functions.parsing import typed_orders
from valuelens.session import cut_lineage
from valuelens.sources.tables import ORDER_FIELDS

# a whole field, and the rest of a line on which a quoted field stays open
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
_OPEN = rf'(?:{_FIELD},)*+"(?:[^"]++|"")*+\z'
_OPENS = rf"\A{_OPEN}"
_STAYS_OPEN = rf'\A(?:[^"]++|"")*+(?:\z|"[^,]*+,{_OPEN})'

# text stays as written; an empty field is null and a quoted empty one empty text,
# which takes a null token that no file holds (private-use characters)
_RECORD = {"nullValue": "\ue000\ue001", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _with_open_quotes(rows: DataFrame, order: Window, opens: str, stays: str) -> DataFrame:
    """Whether quotes are open after each row, if none were before the first row
    (``after_closed``) and if some were (``after_open``).

    ``opens`` and ``stays`` tell the same of each row alone.  A row either sets the
    state, keeps it, or turns it round: the last row that set it and the number of
    turns since then decide.
    """
    turns = F.sum((F.col(opens) & ~F.col(stays)).cast("int")).over(order)
    rows = rows.withColumn("_turned", turns % 2 == 1)
    known = F.last(F.when(F.col(opens) == F.col(stays), F.col(opens) != F.col("_turned")), True).over(order)
    rows = rows.withColumn("_known", known)
    after = {f"after_{name}": F.coalesce("_known", F.lit(start)) != F.col("_turned") for name, start in (("closed", False), ("open", True))}
    return rows.withColumns(after).drop("_turned", "_known")


def read_delivered_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The ``columns`` of headed CSV files, all text, one row for each record.

    The first line of a file names its columns, in any order; others than
    ``columns`` are ignored, and fields that a record or the header lacks are null.
    Adds ``file_name``, ``line_no`` (the line on which the record starts, the header
    being 1) and ``received_at`` (the file's time, UTC).  Empty lines are no records
    but count as lines.  A quote left open ends at the next line that only makes
    sense outside quotes, or with the file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.monotonically_increasing_id().alias("n"),
        F.col("value").rlike(_OPENS).alias("opens"),
        F.col("value").rlike(_STAYS_OPEN).alias("stays"),
    )
    inside = Window.partitionBy("file", "block").orderBy("n")
    lines = _with_open_quotes(lines, inside.rowsBetween(Window.unboundedPreceding, 0), "opens", "stays").withColumns(
        {
            "n": F.row_number().over(inside),
            "before_closed": F.lag("after_closed", 1, False).over(inside),
            "before_open": F.lag("after_open", 1, True).over(inside),
        }
    )
    lines = cut_lineage(lines.drop("opens", "stays"))

    # one row for each split: where it begins, in lines, quotes and records
    splits = lines.groupBy("file", "block").agg(
        F.max("n").alias("lines"),
        F.max_by("after_closed", "n").alias("opens"),
        F.max_by("after_open", "n").alias("stays"),
        F.max(F.when(~F.col("before_closed"), F.col("n"))).alias("last_closed"),
        F.max(F.when(~F.col("before_open"), F.col("n"))).alias("last_open"),
        F.min_by("value", "n").alias("header"),
    )
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    splits = _with_open_quotes(splits, order.rowsBetween(Window.unboundedPreceding, 0), "opens", "stays")
    splits = splits.withColumn("skipped", F.coalesce(F.sum("lines").over(before), F.lit(0))).withColumn("open", F.lag("after_closed", 1, False).over(order))
    last = F.col("skipped") + F.when(F.col("open"), F.col("last_open")).otherwise(F.col("last_closed"))
    splits = splits.withColumn("last", last).select(
        "file", "block", "skipped", "open", F.last("last", True).over(before).alias("carried"), F.first("header").over(order).alias("header")
    )
    splits = cut_lineage(splits)
    width = splits.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1

    state = {name: F.when(F.col("open"), F.col(f"{name}_open")).otherwise(F.col(f"{name}_closed")) for name in ("before", "after")}
    lines = lines.join(splits, ["file", "block"]).withColumns({**state, "line_no": F.col("skipped") + F.col("n")})
    about = ["file", "file_name", "modified", "header"]
    whole = lines.where("not before and not after").select(*about, "line_no", "value")
    start = F.last(F.when(~F.col("before"), F.col("line_no")), True).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    pieces = lines.where("before or after").withColumn("start", F.coalesce(start, "carried"))
    texts = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    spanning = pieces.groupBy(*about, F.col("start").alias("line_no")).agg(F.array_join(F.transform(texts, lambda x: x["value"]), "\n").alias("value"))

    schema = ", ".join(f"c{i} string" for i in range(width))

    def fields(text: Column) -> Column:
        record = F.from_csv(F.regexp_replace(text, r"\r\z", ""), schema, _RECORD)
        return F.array(*[record[f"c{i}"] for i in range(width)])

    records = whole.union(spanning).where(F.col("line_no") > 1).where(~F.col("value").isin("", "\r"))
    records = records.withColumns({"names": fields(F.col("header")), "fields": fields(F.col("value"))})
    return records.select(
        *[F.get("fields", F.array_position("names", F.lit(c)).cast("int") - 1).alias(c) for c in columns],
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.expr("timestampadd(MICROSECOND, unix_micros(modified), TIMESTAMP_NTZ '1970-01-01')").alias("received_at"),
    )


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered orders as typed rows, each with its ``note``, file, line and time."""
    return typed_orders(read_delivered_csv(spark, path, [*ORDER_FIELDS, "note"]))
