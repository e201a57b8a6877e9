"""Data-quality checks over delivered order rows and the stored order table.

Checks share single aggregates: every count is a ``count_if`` inside one
``agg``, so a whole report is one scan with map-side partial aggregation.
Failing checks stop nothing; callers receive report DataFrames and decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.functions.parsing import (
    ALLOWED_STATUSES,
    REQUIRED_COLUMNS,
    is_missing,
    parse_amount,
    parse_id,
    parse_order_time,
    present,
    status_allowed,
)
from valuelens.functions.rounding import ratio_half_even
from valuelens.operators.quantiles import exact_quantiles

FIELD_REASONS = ["customer_id", "order_id", "order_date", "order_value", "order_status"]


def _share(count: Column, total: Column, dp: int) -> Column:
    """100 * count / total, rounded exactly to ``dp`` places, halves to even."""
    return ratio_half_even(count * F.lit(100), total, dp)


# ----------------------------------------------------------------- reasons


def reason_flags(raw: DataFrame) -> dict[str, Column]:
    """Per-field failure tests of a delivered row: missing or unparseable id,
    time or amount, a negative amount, a missing or disallowed status."""
    return {
        "customer_id": parse_id("customer_id").isNull(),
        "order_id": parse_id("order_id").isNull(),
        "order_date": parse_order_time("order_date").isNull(),
        "order_value": F.coalesce(parse_amount("order_value") < 0, F.lit(True)),
        "order_status": ~status_allowed("order_status"),
    }


def reasons_column(raw: DataFrame) -> Column:
    """The list of failing field names, in field order (empty when valid)."""
    flags = reason_flags(raw)
    return F.array_compact(F.array(*[F.when(flags[name], F.lit(name)) for name in FIELD_REASONS]))


def is_invalid(raw: DataFrame) -> Column:
    """True when a delivered row has at least one failing field."""
    flags = reason_flags(raw)
    out = F.lit(False)
    for name in FIELD_REASONS:
        out = out | flags[name]
    return out


TYPED_PREFIX = "_typed_"


def check_delivery(raw: DataFrame) -> DataFrame:
    """Every delivered row with its fields parsed once (``_typed_<field>``)
    and ``reasons``, the failing field names in field order.  Quarantine and
    ingest both read this, so each row is parsed a single time."""
    typed = raw.select(
        *raw.columns,
        parse_id("customer_id").alias(f"{TYPED_PREFIX}customer_id"),
        parse_id("order_id").alias(f"{TYPED_PREFIX}order_id"),
        parse_order_time("order_date").alias(f"{TYPED_PREFIX}order_date"),
        parse_amount("order_value").alias(f"{TYPED_PREFIX}order_value"),
        present("order_status").alias(f"{TYPED_PREFIX}order_status"),
    )
    t = {name: F.col(f"{TYPED_PREFIX}{name}") for name in FIELD_REASONS}
    flags = {
        "customer_id": t["customer_id"].isNull(),
        "order_id": t["order_id"].isNull(),
        "order_date": t["order_date"].isNull(),
        "order_value": F.coalesce(t["order_value"] < 0, F.lit(True)),
        "order_status": ~F.coalesce(F.lower(t["order_status"]).isin(ALLOWED_STATUSES), F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(flags[name], F.lit(name)) for name in FIELD_REASONS]))
    return typed.withColumn("reasons", reasons)


def quarantine(raw: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Delivered rows that cannot be ingested, with their failing fields."""
    checked = check_delivery(raw) if checked is None else checked
    return checked.filter(F.size("reasons") > 0).select(*raw.columns, "reasons")


# ------------------------------------------------------------ delivery checks


def null_profile(raw: DataFrame, columns=REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column with missing values: count and share of
    all rows (1 dp, halves to even).  Empty means the check passes."""
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"required columns absent from the input: {missing}")
    agg = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(is_missing(c)).alias(c) for c in columns],
    )
    stacked = agg.select(
        "_total",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns]))
        .alias("s"),
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.null_count").cast("bigint").alias("null_count"),
        _share(F.col("s.null_count"), F.col("_total"), 1).alias("null_pct"),
    ).filter(F.col("null_count") > 0)


def _format_aggs(raw: DataFrame) -> dict[str, Column]:
    cols = raw.columns
    aggs: dict[str, Column] = {}
    if "order_date" in cols:
        dated = ~is_missing("order_date")
        aggs["dates_present"] = F.count_if(dated)
        aggs["dates_unparseable"] = F.count_if(dated & parse_order_time("order_date").isNull())
    if "order_value" in cols:
        aggs["negative_count"] = F.count_if(parse_amount("order_value") < 0)
        aggs["non_numeric_values"] = F.count_if(~is_missing("order_value") & parse_amount("order_value").isNull())
    if "order_status" in cols:
        aggs["bad_statuses"] = F.count_if(~status_allowed("order_status"))
    nulls = [F.count_if(is_missing(c)) for c in REQUIRED_COLUMNS if c in cols]
    total = F.lit(0)
    for extra in nulls:
        total = total + extra
    aggs["missing_fields"] = total
    return aggs


def format_counts(raw: DataFrame) -> DataFrame:
    """One-row counts behind the date, negative-value and status checks, and
    the null verdict, from a single scan."""
    return raw.agg(F.count(F.lit(1)).alias("row_count"), *[c.alias(n) for n, c in _format_aggs(raw).items()])


def date_format_check(raw: DataFrame) -> DataFrame:
    """Present order dates and how many of them cannot be read."""
    c = format_counts(raw)
    return c.select(
        F.col("dates_present").cast("bigint").alias("present"),
        F.col("dates_unparseable").cast("bigint").alias("unparseable"),
        (F.col("dates_unparseable") == 0).alias("passed"),
    )


def negative_value_check(raw: DataFrame) -> DataFrame:
    """Order values that parse and are below zero."""
    c = format_counts(raw)
    return c.select(
        F.col("negative_count").cast("bigint").alias("negative_count"),
        (F.col("negative_count") == 0).alias("passed"),
    )


def invalid_statuses(raw: DataFrame) -> DataFrame:
    """Each offending status spelling with its row count (missing as null)."""
    return (
        raw.filter(~status_allowed("order_status"))
        .groupBy(present("order_status").alias("order_status"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )


def _verdicts(counts: DataFrame, cols: list[str]) -> list[Column]:
    dates_ok = (F.col("dates_unparseable") == 0) if "order_date" in cols else F.lit(True)
    negatives_ok = (F.col("negative_count") == 0) if "order_value" in cols else F.lit(True)
    statuses_ok = (F.col("bad_statuses") == 0) if "order_status" in cols else F.lit(True)
    return [dates_ok, negatives_ok, statuses_ok]


def format_verdict(raw: DataFrame) -> DataFrame:
    """Date, negative-value and status verdicts and their conjunction; a check
    whose column is absent counts as passed."""
    counts = format_counts(raw)
    dates_ok, negatives_ok, statuses_ok = _verdicts(counts, raw.columns)
    return counts.select(
        dates_ok.alias("dates_ok"),
        negatives_ok.alias("negatives_ok"),
        statuses_ok.alias("statuses_ok"),
        (dates_ok & negatives_ok & statuses_ok).alias("passed"),
    )


# ------------------------------------------------------------------ outliers


def iqr_fences(raw: DataFrame, mult: float = 3.0, column: str = "order_value") -> dict:
    """Exact quartiles of the parsed amounts and the fences ``mult`` IQRs
    beyond them, as plain values (one small result)."""
    values = raw.select(parse_amount(column).alias("_v"))
    n, (q1, q3) = exact_quantiles(values, "_v", [0.25, 0.75])
    if n == 0:
        return {"n_values": 0, "q1": None, "q3": None, "iqr": None, "lower_fence": None, "upper_fence": None}
    iqr = q3 - q1
    return {
        "n_values": n,
        "q1": q1,
        "q3": q3,
        "iqr": iqr,
        "lower_fence": q1 - mult * iqr,
        "upper_fence": q3 + mult * iqr,
    }


def fences_frame(spark, fences: dict) -> DataFrame:
    """The fences as a one-row DataFrame."""
    schema = "n_values bigint, q1 double, q3 double, iqr double, lower_fence double, upper_fence double"
    keys = ["n_values", "q1", "q3", "iqr", "lower_fence", "upper_fence"]
    return spark.createDataFrame([tuple(fences[k] for k in keys)], schema)


def outlier_flag(fences: dict, column: str = "order_value") -> Column:
    """True when the parsed amount lies strictly outside the fences."""
    lo, hi = fences["lower_fence"], fences["upper_fence"]
    if lo is None:
        return F.lit(False)
    v = parse_amount(column).cast("double")
    return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))


def flag_outliers(raw: DataFrame, fences: dict) -> DataFrame:
    """Every row, plus is_outlier."""
    return raw.withColumn("is_outlier", outlier_flag(fences))


def outlier_summary(raw: DataFrame, fences: dict) -> DataFrame:
    """Fences, flagged rows, all rows and the flagged share (2 dp)."""
    agg = raw.agg(F.count_if(outlier_flag(fences)).alias("flagged"), F.count(F.lit(1)).alias("row_count"))
    return agg.select(
        F.lit(fences["lower_fence"]).cast("double").alias("lower_fence"),
        F.lit(fences["upper_fence"]).cast("double").alias("upper_fence"),
        F.col("flagged").cast("bigint").alias("flagged"),
        F.col("row_count").cast("bigint").alias("row_count"),
        _share(F.col("flagged"), F.col("row_count"), 2).alias("flagged_pct"),
    )


def validation_report(raw: DataFrame, fences: dict) -> DataFrame:
    """One-row report: rows, null verdict, format verdict, outliers flagged,
    and non-numeric amounts (reported only)."""
    full = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[c.alias(n) for n, c in _format_aggs(raw).items()],
        F.count_if(outlier_flag(fences)).alias("outlier_count"),
    )
    dates_ok, negatives_ok, statuses_ok = _verdicts(full, raw.columns)
    return full.select(
        F.col("row_count").cast("bigint").alias("row_count"),
        (F.col("missing_fields") == 0).alias("nulls_passed"),
        (dates_ok & negatives_ok & statuses_ok).alias("formats_passed"),
        F.col("outlier_count").cast("bigint").alias("outlier_count"),
        F.col("non_numeric_values").cast("bigint").alias("non_numeric_values"),
    )
