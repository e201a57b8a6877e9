"""Validation jobs over delivered order rows and the stored order table.

``validate_delivery`` is the end-to-end validation step: checks, IQR fences,
outlier flags, a one-row report, and the clean rows (every row not flagged)
written as headed CSV.  The ``*_from_tables`` functions read the stored
tables under ``tables_dir`` and return one report each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.parsing import typed_orders
from valuelens.functions.sqltext import half_even_ratio
from valuelens.operators import ledger as L
from valuelens.operators import quality as Q
from valuelens.plans.scoring import TABLE_SNAPSHOT
from valuelens.session import fresh_work_path
from valuelens.sources.tables import FEED_SCHEMA, publish_view, read_feed, read_ledger, write_csv

FEED_COLUMNS = [f.name for f in FEED_SCHEMA]


def validate_delivery(raw: DataFrame, mult: float = 3.0, clean_path: str | None = None):
    """Validate delivered rows and remove order-value outliers.

    Returns ``(clean, report, fences)``: the rows not flagged (all input
    columns unchanged; missing fields, negatives inside the fences, bad
    statuses and repeats all stay), the one-row validation report, and the
    fences.  With ``clean_path`` the clean rows are also written there as
    headed CSV, replacing earlier output.
    """
    fences = Q.iqr_fences(raw, mult)
    report = Q.validation_report(raw, fences)
    clean = Q.flag_outliers(raw, fences).filter(~F.col("is_outlier")).drop("is_outlier")
    if clean_path:
        write_csv(clean, clean_path)
    return clean, report, fences


# ------------------------------------------------------------- table jobs


def parse_raw_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows typed by the fixed schema; unparseable fields null."""
    return typed_orders(read_feed(spark, tables_dir))


def null_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per required column of the delivery."""
    return Q.null_profile(read_feed(spark, tables_dir))


def date_format_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present and unreadable order dates of the delivery."""
    return Q.date_format_check(read_feed(spark, tables_dir))


def negative_value_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative order values of the delivery."""
    return Q.negative_value_check(read_feed(spark, tables_dir))


def invalid_statuses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offending status spellings of the delivery."""
    return Q.invalid_statuses(read_feed(spark, tables_dir))


def format_verdict_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined date, negative-value and status verdict of the delivery."""
    return Q.format_verdict(read_feed(spark, tables_dir))


def iqr_fences_from_tables(spark: SparkSession, tables_dir: str, mult: float = 3.0) -> DataFrame:
    """Exact order-value quartiles and outlier fences of the delivery."""
    return Q.fences_frame(spark, Q.iqr_fences(read_feed(spark, tables_dir), mult))


def outlier_flags_from_tables(spark: SparkSession, tables_dir: str, mult: float = 3.0) -> DataFrame:
    """Every delivered row with its outlier flag."""
    raw = read_feed(spark, tables_dir)
    return Q.flag_outliers(raw, Q.iqr_fences(raw, mult))


def outlier_summary_from_tables(spark: SparkSession, tables_dir: str, mult: float = 3.0) -> DataFrame:
    """Fences with the number and share of flagged rows."""
    raw = read_feed(spark, tables_dir)
    return Q.outlier_summary(raw, Q.iqr_fences(raw, mult))


def validation_report_from_tables(spark: SparkSession, tables_dir: str, mult: float = 3.0) -> DataFrame:
    """One-row data-quality report of the delivery."""
    raw = read_feed(spark, tables_dir)
    return Q.validation_report(raw, Q.iqr_fences(raw, mult))


def validate_clean_orders_from_tables(spark: SparkSession, tables_dir: str, mult: float = 3.0,
                                      clean_path: str | None = None) -> DataFrame:
    """Validate the delivery, write the rows without outliers, return them;
    the one-row validation report is published as a view alongside."""
    clean_path = clean_path or fresh_work_path(spark, "clean-orders")
    clean, report, _ = validate_delivery(read_feed(spark, tables_dir), mult, clean_path)
    publish_view(report, "delivery_validation_report")
    return clean


def quarantine_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows that cannot be ingested, with failing fields."""
    return Q.quarantine(read_feed(spark, tables_dir))


def file_quality_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts per delivered file."""
    return L.file_quality(read_feed(spark, tables_dir))


def feed_dedup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery without exact repeated rows."""
    return L.drop_repeated_rows(read_feed(spark, tables_dir))


def late_arrivals_report_from_tables(spark: SparkSession, tables_dir: str, lag_days: int = 3) -> DataFrame:
    """Late deliveries per arrival day."""
    return L.late_arrivals(read_feed(spark, tables_dir), lag_days)


def distinct_statuses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact status texts of the stored order table with row counts."""
    return L.distinct_statuses(read_ledger(spark, tables_dir))


def current_order_state_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order of the stored order table."""
    return L.current_order_state(read_ledger(spark, tables_dir))


def ledger_duplicate_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids stored on more than one row, and how the rows differ."""
    return L.duplicate_report(read_ledger(spark, tables_dir))


def ledger_quality_report_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """One-row quality report of the stored order table."""
    return L.ledger_quality(read_ledger(spark, tables_dir), snapshot)


# ------------------------------------------------------------ reference SQL

_MISSING = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')"


def _present(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} IN {_MISSING} THEN NULL ELSE {c} END)"


def _id(c: str) -> str:
    p = _present(c)
    return f"(CASE WHEN regexp_matches({p}, '^\\s*[0-9]+(\\.0)?\\s*$') THEN TRY_CAST(regexp_extract({p}, '([0-9]+)', 1) AS BIGINT) END)"


def _amount(c: str) -> str:
    p = _present(c)
    return (
        f"(CASE WHEN regexp_matches({p}, '^\\s*-?[0-9]+(\\.[0-9]{{1,2}})?\\s*$') "
        f"THEN TRY_CAST(trim({p}) AS DECIMAL(18,2)) END)"
    )


def _time(c: str) -> str:
    p = _present(c)
    t = f"trim({p}, ' \t\n\r')"
    return (
        f"(CASE WHEN regexp_matches({p}, '^\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\s*$') "
        f"THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d') AS TIMESTAMP) "
        f"WHEN regexp_matches({p}, '^\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\s*$') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches({p}, '^\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\s*$') "
        f"THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S') "
        f"WHEN regexp_matches({p}, '^\\s*[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}\\s*$') "
        f"THEN TRY_CAST(try_strptime({t}, '%m/%d/%Y') AS TIMESTAMP) END)"
    )


_ALLOWED = "('completed', 'shipped', 'processing', 'cancelled', 'returned')"
_STATUS_OK = f"coalesce(lower({_present('order_status')}) IN {_ALLOWED}, false)"

_TYPED_FEED = f"""
SELECT {_id('customer_id')} AS customer_id, {_id('order_id')} AS order_id, {_time('order_date')} AS order_date,
       {_amount('order_value')} AS order_value, {_present('order_status')} AS order_status,
       file_name, line_no, received_at
FROM order_feed
"""

PARSE_RAW_ORDERS_SQL = _TYPED_FEED

NULL_PROFILE_SQL = f"""
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE {_present('customer_id')} IS NULL) AS customer_id,
    count(*) FILTER (WHERE {_present('order_id')} IS NULL) AS order_id,
    count(*) FILTER (WHERE {_present('order_date')} IS NULL) AS order_date,
    count(*) FILTER (WHERE {_present('order_value')} IS NULL) AS order_value,
    count(*) FILTER (WHERE {_present('order_status')} IS NULL) AS order_status
  FROM order_feed
), u AS (
  SELECT 'customer_id' AS column_name, customer_id AS null_count, total FROM c UNION ALL
  SELECT 'order_id', order_id, total FROM c UNION ALL
  SELECT 'order_date', order_date, total FROM c UNION ALL
  SELECT 'order_value', order_value, total FROM c UNION ALL
  SELECT 'order_status', order_status, total FROM c
)
SELECT column_name, null_count, {half_even_ratio('100 * null_count', 'total', 1)} AS null_pct FROM u WHERE null_count > 0
"""

DATE_FORMAT_CHECK_SQL = f"""
SELECT count(*) FILTER (WHERE {_present('order_date')} IS NOT NULL) AS present,
       count(*) FILTER (WHERE {_present('order_date')} IS NOT NULL AND {_time('order_date')} IS NULL) AS unparseable,
       count(*) FILTER (WHERE {_present('order_date')} IS NOT NULL AND {_time('order_date')} IS NULL) = 0 AS passed
FROM order_feed
"""

NEGATIVE_VALUE_CHECK_SQL = f"""
SELECT count(*) FILTER (WHERE {_amount('order_value')} < 0) AS negative_count,
       count(*) FILTER (WHERE {_amount('order_value')} < 0) = 0 AS passed
FROM order_feed
"""

INVALID_STATUSES_SQL = f"""
SELECT {_present('order_status')} AS order_status, count(*) AS row_count
FROM order_feed WHERE NOT {_STATUS_OK}
GROUP BY 1
"""

FORMAT_VERDICT_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE {_present('order_date')} IS NOT NULL AND {_time('order_date')} IS NULL) = 0 AS dates_ok,
         count(*) FILTER (WHERE {_amount('order_value')} < 0) = 0 AS negatives_ok,
         count(*) FILTER (WHERE NOT {_STATUS_OK}) = 0 AS statuses_ok
  FROM order_feed
)
SELECT dates_ok, negatives_ok, statuses_ok, dates_ok AND negatives_ok AND statuses_ok AS passed FROM c
"""

IQR_FENCES_SQL = f"""
WITH q AS (
  SELECT count(v) AS n_values,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM (SELECT CAST({_amount('order_value')} AS DOUBLE) AS v FROM order_feed) x
)
SELECT n_values, q1, q3, q3 - q1 AS iqr, q1 - 3.0 * (q3 - q1) AS lower_fence, q3 + 3.0 * (q3 - q1) AS upper_fence
FROM q
"""

_FLAG = f"coalesce(CAST({_amount('order_value')} AS DOUBLE) < f.lower_fence OR CAST({_amount('order_value')} AS DOUBLE) > f.upper_fence, false)"

OUTLIER_FLAGS_SQL = f"""
SELECT o.*, {_FLAG} AS is_outlier
FROM order_feed o, ({IQR_FENCES_SQL}) f
"""

OUTLIER_SUMMARY_SQL = f"""
SELECT any_value(f.lower_fence) AS lower_fence, any_value(f.upper_fence) AS upper_fence,
       count(*) FILTER (WHERE {_FLAG}) AS flagged, count(*) AS row_count,
       {half_even_ratio(f'100 * count(*) FILTER (WHERE {_FLAG})', 'count(*)', 2)}
         AS flagged_pct
FROM order_feed o, ({IQR_FENCES_SQL}) f
"""

VALIDATE_CLEAN_ORDERS_SQL = f"""
SELECT o.* FROM order_feed o, ({IQR_FENCES_SQL}) f WHERE NOT {_FLAG}
"""

_INVALID_ROW = (
    f"({_id('customer_id')} IS NULL OR {_id('order_id')} IS NULL OR {_time('order_date')} IS NULL "
    f"OR coalesce({_amount('order_value')} < 0, true) OR NOT {_STATUS_OK})"
)

QUARANTINE_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT o.*, list_filter([
      CASE WHEN {_id('customer_id')} IS NULL THEN 'customer_id' END,
      CASE WHEN {_id('order_id')} IS NULL THEN 'order_id' END,
      CASE WHEN {_time('order_date')} IS NULL THEN 'order_date' END,
      CASE WHEN coalesce({_amount('order_value')} < 0, true) THEN 'order_value' END,
      CASE WHEN NOT {_STATUS_OK} THEN 'order_status' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_feed o) q
WHERE len(reasons) > 0
"""

FILE_QUALITY_REPORT_SQL = f"""
SELECT file_name, max(received_at) AS received_at, count(*) AS row_count,
  count(*) FILTER (WHERE {_id('customer_id')} IS NULL) AS bad_customer_id,
  count(*) FILTER (WHERE {_id('order_id')} IS NULL) AS bad_order_id,
  count(*) FILTER (WHERE {_time('order_date')} IS NULL) AS bad_order_date,
  count(*) FILTER (WHERE coalesce({_amount('order_value')} < 0, true)) AS bad_order_value,
  count(*) FILTER (WHERE NOT {_STATUS_OK}) AS bad_order_status,
  count(*) FILTER (WHERE {_INVALID_ROW}) AS bad_rows
FROM order_feed GROUP BY file_name
"""

FEED_DEDUP_SQL = "SELECT DISTINCT * FROM order_feed"

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS row_count,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us({_time('order_date')}) > 3 * 86400000000) AS late_rows,
  CAST(max(floor((epoch_us(received_at) - epoch_us({_time('order_date')})) / 86400000000.0)) AS INTEGER)
    AS max_delay_days
FROM order_feed GROUP BY 1
"""

VALIDATION_REPORT_SQL = f"""
SELECT count(*) AS row_count,
  count(*) FILTER (WHERE {_present('customer_id')} IS NULL OR {_present('order_id')} IS NULL
                   OR {_present('order_date')} IS NULL OR {_present('order_value')} IS NULL
                   OR {_present('order_status')} IS NULL) = 0 AS nulls_passed,
  (count(*) FILTER (WHERE {_present('order_date')} IS NOT NULL AND {_time('order_date')} IS NULL) = 0
   AND count(*) FILTER (WHERE {_amount('order_value')} < 0) = 0
   AND count(*) FILTER (WHERE NOT {_STATUS_OK}) = 0) AS formats_passed,
  count(*) FILTER (WHERE {_FLAG}) AS outlier_count,
  count(*) FILTER (WHERE {_present('order_value')} IS NOT NULL AND {_amount('order_value')} IS NULL)
    AS non_numeric_values
FROM order_feed o, ({IQR_FENCES_SQL}) f
"""

DISTINCT_STATUSES_SQL = "SELECT order_status, count(*) AS row_count FROM order_ledger GROUP BY order_status"

CURRENT_ORDER_STATE_SQL = """
SELECT order_id, customer_id, order_date, order_value, order_status, loaded_at
FROM order_ledger WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, order_status DESC NULLS LAST,
  customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_value DESC NULLS LAST) = 1
"""

LEDGER_DUPLICATE_REPORT_SQL = """
SELECT order_id, count(*) AS row_count,
  count(DISTINCT (customer_id, order_id, order_date, order_value, order_status, loaded_at)) AS distinct_rows,
  coalesce(list_sort(list_distinct(list(order_status) FILTER (WHERE order_status IS NOT NULL))),
           CAST([] AS VARCHAR[])) AS statuses,
  count(DISTINCT customer_id) AS customers
FROM order_ledger WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""

LEDGER_QUALITY_REPORT_SQL = """
SELECT count(*) AS row_count,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
  count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
  count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
  count(*) FILTER (WHERE order_value IS NULL) AS null_order_value,
  count(*) FILTER (WHERE order_status IS NULL) AS null_order_status,
  count(*) FILTER (WHERE order_status IS NOT NULL
    AND lower(order_status) NOT IN ('completed', 'shipped', 'processing', 'cancelled', 'returned'))
    AS invalid_status_rows,
  count(*) FILTER (WHERE order_value < 0) AS negative_values,
  count(*) FILTER (WHERE order_value = 0) AS zero_values,
  count(*) FILTER (WHERE order_date > TIMESTAMP '2025-01-01') AS future_dates,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_ledger) d) AS repeated_rows,
  (SELECT count(*) FROM (SELECT order_id FROM order_ledger WHERE order_id IS NOT NULL
                         GROUP BY order_id HAVING count(*) >= 2) r) AS repeated_order_ids
FROM order_ledger
"""
