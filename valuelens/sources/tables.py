"""Readers, writers and reporting views for the order data.

Stored tables are Parquet (column pruning and filter pushdown reach the
scan).  Delivered CSV files are read by ``valuelens.sources.order_files``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Typed order table: one row per stored order version.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("order_value", T.DecimalType(18, 2)),
        T.StructField("order_status", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Delivered order rows: the five header fields as text plus delivery facts.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_value", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Typed delivery: the result of parsing FEED_SCHEMA rows.
TYPED_FEED_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("order_value", T.DecimalType(18, 2)),
        T.StructField("order_status", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Per-customer metrics extract used as clustering input.
CUSTOMER_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("last_order_date", T.TimestampNTZType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)

# Token for null in CSV files this library writes.
NULL_TOKEN = "\\N"

ORDER_FIELDS = ["customer_id", "order_id", "order_date", "order_value", "order_status"]

# CSV options that keep text exactly as written: no trimming, and an empty
# quoted field stays an empty string while an empty unquoted field is null.
_CSV_TEXT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order table with its fixed typed schema."""
    return read_table(spark, folder, "order_ledger").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA]
    )


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order rows as a table, every order field text."""
    return read_table(spark, folder, "order_feed").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA]
    )


def read_catalog_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The stored order table from the session catalog (e.g. a metastore
    table), cast to the fixed typed schema."""
    return spark.table(table).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA])


def read_jdbc_ledger(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
                     partitions: int, properties: dict | None = None) -> DataFrame:
    """The stored order table from a relational database over JDBC, read in
    ``partitions`` parallel range queries on ``partition_column`` (usually
    order_id) so no single connection carries the whole table."""
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA])


def read_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer metrics extract used for clustering."""
    return read_table(spark, folder, "customer_rfm").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CUSTOMER_METRICS_SCHEMA]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV under ``path``, replacing what was there.

    Text is written exactly (no trimming); timestamps keep microseconds.  A
    null is written as the token ``\\N`` so it stays apart from an empty text
    (written as ``""``); a text that is literally ``\\N`` reads back as null.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("nullValue", NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` back with a fixed schema,
    binding columns by header name."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    raw = (
        spark.read.options(**_CSV_TEXT)
        .option("nullValue", NULL_TOKEN)
        .option("enforceSchema", "false")
        .schema(text)
        .csv(path)
    )
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def publish_view(df: DataFrame, name: str, table: str | None = None) -> DataFrame:
    """Expose ``df`` for reporting as a temporary view, and optionally save it
    as a catalog table.  Returns ``df``."""
    df.createOrReplaceTempView(name)
    if table:
        df.write.mode("overwrite").saveAsTable(table)
    return df


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` and return it as read back.

    The rows go to a new folder of the warehouse and the table is then pointed
    at it, so readers never see half a result and no older files are removed.
    With a shared metastore, later sessions read the table by its name.
    """
    spark = df.sparkSession
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = f"{warehouse}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet")
    return spark.read.parquet(path)
