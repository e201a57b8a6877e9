"""A segment model that is fitted once, stored, and applied to later customers.

Fitting anew on each run moves the borders between segments, so a customer may change
segment without having changed.  The stored model is a small table with one row for
each cluster: its number, segment name and centroid, and the means and deviations that
standardise the features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators import clustering as C
from valuelens.operators import metrics as M
from valuelens.plans.scoring import TABLE_SNAPSHOT
from valuelens.plans.segmentation import fixed_clustering, prepare_points, segment_names
from valuelens.session import cut_lineage, fresh_work_path
from valuelens.sources.tables import read_customer_metrics, read_ledger

MODEL_SCHEMA = "cluster int, segment string, centroid array<double>, mean array<double>, deviation array<double>"


@dataclass(frozen=True)
class SegmentModel:
    """Segments by cluster number, and how to standardise the features."""

    segments: list[str]
    centroids: list[list[float]]
    means: list[float]
    deviations: list[float]


def fit_model(metrics: DataFrame, names: dict[int, str], k: int = 5) -> SegmentModel | None:
    """Fixed-start clusters of ``metrics``, named by descending mean spend; none if
    no customer can be clustered."""
    points = prepare_points(metrics)
    fit = fixed_clustering(points, [k]).get(k)
    points.frame.unpersist()
    if fit is None:
        return None
    places = C.centroid_places(fit.centroids)
    means, deviations = ([float(m[i]) for m in points.moments] for i in (2, 3))
    return SegmentModel([names[places[j]] for j in range(k)], fit.centroids, means, deviations)


def store_model(spark: SparkSession, model: SegmentModel | None, path: str) -> None:
    """Write the model to a new folder; a missing model is an empty table."""
    rows = [(j, s, c, model.means, model.deviations) for j, (s, c) in enumerate(zip(model.segments, model.centroids))] if model else []
    spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> SegmentModel | None:
    """The model stored at ``path``."""
    rows = spark.read.schema(MODEL_SCHEMA).parquet(path).orderBy("cluster").collect()
    if not rows:
        return None
    return SegmentModel([r["segment"] for r in rows], [r["centroid"] for r in rows], rows[0]["mean"], rows[0]["deviation"])


def place_customers(metrics: DataFrame, model: SegmentModel | None) -> DataFrame:
    """``metrics`` with ``cluster`` and ``segment`` from the nearest stored centroid.

    Customers with a missing or non-finite feature are left out, and all of them
    without a model.  No customer's segment depends on the others.
    """
    kept = C.kept_customers(metrics)
    if model is None:
        return kept.where("false").withColumns({"cluster": F.lit(None).cast("int"), "segment": F.lit(None).cast("string")})
    moments = [(name, None, mean, deviation) for name, mean, deviation in zip(C.FEATURES, model.means, model.deviations)]
    placed = C.assign(C.standardize(kept, moments, keep=metrics.columns), model.centroids).drop(*C.Z_COLUMNS)
    return placed.withColumn("segment", F.get(F.array(*[F.lit(s) for s in model.segments]), "cluster"))


def refit_comparison(placed: DataFrame, names: dict[int, str], k: int = 5) -> DataFrame:
    """Customers and revenue for each pair of stored segment and the segment that a
    model fitted to ``placed`` itself would give."""
    placed = cut_lineage(placed.withColumnRenamed("segment", "stored_segment").drop("cluster"))
    both = place_customers(placed, fit_model(placed, names, k)).withColumnRenamed("segment", "refit_segment")
    revenue = F.coalesce(F.sum(F.col("monetary").cast("decimal(28,2)")).cast("double"), F.lit(0.0))
    return both.groupBy("stored_segment", "refit_segment").agg(F.count("*").alias("customers"), revenue.alias("revenue"))


# ------------------------------------------------------------- table jobs


def _current_segments(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, SegmentModel | None]:
    path = fresh_work_path(spark, "segment-model")
    store_model(spark, fit_model(read_customer_metrics(spark, tables_dir), segment_names(spark, tables_dir)), path)
    model = load_model(spark, path)
    orders = M.valid_orders_lenient(read_ledger(spark, tables_dir))
    current = M.rfm_metrics_elapsed(orders, TABLE_SNAPSHOT).select("customer_id", *C.FEATURES)
    return place_customers(current, model), model


def current_customer_segments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with their current orders in the segments of the earlier extract, next
    to the segment they had in it."""
    placed, model = _current_segments(spark, tables_dir)
    earlier = place_customers(read_customer_metrics(spark, tables_dir), model)
    earlier = earlier.select("customer_id", F.col("segment").alias("previous_segment"))
    return placed.join(earlier, "customer_id", "left")


def segment_refit_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How today's customers move between segments if the model is fitted again."""
    placed, _ = _current_segments(spark, tables_dir)
    return refit_comparison(placed, segment_names(spark, tables_dir))
