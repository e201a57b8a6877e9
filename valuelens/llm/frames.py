"""Column bookkeeping shared by the text operators.

Operators pack the caller's row into one struct while they work, so their own
working columns can never clash with the caller's names.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored Parquet table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct named ``__row``."""
    return F.struct(*[df[f"`{c}`"].alias(c) for c in df.columns]).alias("__row")


def unpacked(df: DataFrame, columns: list[str], results: dict[str, Column]) -> DataFrame:
    """The packed columns again, followed by ``results``.

    A result replaces a packed column of the same name (ignoring case).
    """
    taken = {name.lower() for name in results}
    kept = [F.col("__row").getField(c).alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Values computed on the driver as a table, passed as one JSON literal."""
    values = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(values))


def broadcast_if_small(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` short rows.

    A larger table is left to Spark's shuffled joins.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def releasing_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have Spark delete each query's shuffle files when the query ends.

    For a ``job`` of many steps that are each written before the next one starts;
    otherwise the files of all steps stay until the session collects its garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    @wraps(job)
    def run(table: DataFrame, *args, **options) -> DataFrame:
        conf = table.sparkSession.conf
        before = conf.get(setting, "false")
        conf.set(setting, "true")
        try:
            return job(table, *args, **options)
        finally:
            conf.set(setting, before)

    return run
