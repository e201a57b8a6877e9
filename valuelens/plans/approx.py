"""Approximate statistics for very large inputs: one pass, bounded memory.

* Quartiles and percentiles use Spark's quantile sketch
  (``percentile_approx``), whose answer is a value of the data with a rank
  error of at most ``n / accuracy``; accuracy is set from the allowed error.
* Approximate 1-5 scores compare each customer with four approximate
  quintile edges: no global sort, no ranking, one aggregate for the edges and
  one narrow projection.  Equal metric values always get equal scores.
* Distinct customers per month use HyperLogLog++ (``approx_count_distinct``)
  with a relative standard deviation well inside the allowed error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators import clustering as C
from valuelens.operators import metrics as M
from valuelens.operators import quality as Q
from valuelens.operators.quantiles import approx_quantiles
from valuelens.plans.scoring import TABLE_SNAPSHOT
from valuelens.sources.tables import read_customer_metrics, read_feed, read_ledger

# Allowed rank error of approximate quantiles, as a share of the row count.
RANK_ERROR = 0.001
# HyperLogLog++ relative standard deviation; 2% is four deviations away.
DISTINCT_RSD = 0.005


def approx_fences(raw: DataFrame, mult: float = 3.0, rank_error: float = RANK_ERROR) -> dict:
    """Approximate quartiles of the parsed amounts and the IQR fences."""
    from valuelens.functions.parsing import parse_amount

    values = raw.select(parse_amount("order_value").alias("_v"))
    n, (q1, q3) = approx_quantiles(values, "_v", [0.25, 0.75], rank_error / 2)
    if n == 0:
        return {"n_values": 0, "q1": None, "q3": None, "iqr": None, "lower_fence": None, "upper_fence": None}
    iqr = q3 - q1
    return {"n_values": n, "q1": q1, "q3": q3, "iqr": iqr, "lower_fence": q1 - mult * iqr,
            "upper_fence": q3 + mult * iqr}


def approx_quintile_edges(metrics: DataFrame, column: str, buckets: int = 5,
                          rank_error: float = RANK_ERROR) -> list:
    """Approximate values at the equal-count bucket edges of ``column``, with
    nulls counted first as the exact buckets count them.  ``None`` edges lie
    inside the nulls."""
    row = metrics.agg(F.count(F.lit(1)).alias("n"), F.count(column).alias("m")).collect()[0]
    n, present = int(row["n"]), int(row["m"])
    nulls = n - present
    ps, slots = [], []
    for j in range(1, buckets):
        pos = j * n / buckets - nulls
        if pos <= 0 or present == 0:
            slots.append(None)
        else:
            slots.append(len(ps))
            ps.append(min(1.0, pos / present))
    if not ps:
        return [None] * (buckets - 1)
    _, values = approx_quantiles(metrics, column, ps, rank_error / 2)
    return [None if s is None else values[s] for s in slots]


def _bucket(value: Column, edges: list) -> Column:
    """1 plus the edges strictly below the value, plus half (rounded down) of
    the edges equal to it, so a run of equal values that covers several edges
    lands in the middle bucket of its run; nulls are such a run, the lowest.
    Equal values get equal buckets and buckets never fall as the value rises."""
    below = F.lit(0)
    equal = F.lit(0)
    for e in edges:
        if e is None:
            below = below + F.when(value.isNotNull(), 1).otherwise(0)
            equal = equal + F.when(value.isNull(), 1).otherwise(0)
        else:
            below = below + F.when(value > F.lit(e), 1).otherwise(0)
            equal = equal + F.when(value == F.lit(e), 1).otherwise(0)
    return F.lit(1) + below + F.floor(equal / 2)


def approx_scores(metrics: DataFrame, buckets: int = 5, rank_error: float = RANK_ERROR) -> DataFrame:
    """Approximate NTILE-style scores: frequency and spend ascending, recency
    as 6 minus its ascending bucket."""
    edges = {c: approx_quintile_edges(metrics, c, buckets, rank_error) for c in ("recency_days", "frequency",
                                                                                "monetary")}
    return metrics.select(
        "customer_id",
        (F.lit(buckets + 1) - _bucket(F.col("recency_days"), edges["recency_days"])).cast("int").alias("r_score"),
        _bucket(F.col("frequency"), edges["frequency"]).cast("int").alias("f_score"),
        _bucket(F.col("monetary"), edges["monetary"]).cast("int").alias("m_score"),
    )


# ------------------------------------------------------------- table jobs


def approx_iqr_fences_from_tables(spark: SparkSession, tables_dir: str, mult: float = 3.0) -> DataFrame:
    """Approximate order-value quartiles and fences of the delivery."""
    return Q.fences_frame(spark, approx_fences(read_feed(spark, tables_dir), mult))


def approx_rfm_scores_from_tables(spark: SparkSession, tables_dir: str, snapshot=TABLE_SNAPSHOT) -> DataFrame:
    """Approximate recency, frequency and spend scores of every customer."""
    metrics = M.rfm_metrics(M.valid_orders(read_ledger(spark, tables_dir)), snapshot).persist()
    return approx_scores(metrics)


def approx_distinct_customers_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buying customers per calendar month."""
    valid = M.valid_orders(read_ledger(spark, tables_dir)).filter(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    )
    return valid.groupBy(F.trunc(F.col("order_date").cast("date"), "month").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("customers")
    )


def approx_spend_percentiles_from_tables(spark: SparkSession, tables_dir: str,
                                         ps: tuple = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate percentiles of customer total spend."""
    kept = C.kept_customers(read_customer_metrics(spark, tables_dir))
    _, values = approx_quantiles(kept, "monetary", list(ps), RANK_ERROR / 2)
    rows = [(float(p), None if v is None else float(v)) for p, v in zip(ps, values)]
    return spark.createDataFrame(rows, "p double, percentile double")

