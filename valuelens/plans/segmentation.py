"""Customer segmentation jobs: standardise, cluster, name, profile, project.

``segment_customers`` is the end-to-end clustering step on any per-customer
metrics table (recency_days, frequency, monetary): drop customers with a
missing or non-finite feature, standardise, fit k-means as the best of several
seeded random starts, name clusters by descending mean spend, and build the
elbow curve, segment profile and 2-D projection.  The fixed-start variants
(``fixed_clustering``) start from points at evenly spaced spend ranks, so
their results are reproducible and checkable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.operators import clustering as C
from valuelens.operators import reports as R
from valuelens.operators import scoring as S
from valuelens.session import fresh_work_path
from valuelens.sources.tables import publish_view, read_csv, read_customer_metrics, read_table, write_csv

ELBOW_KS = list(range(2, 11))

# Segment names must be configuration, never data-sized.
MAX_SEGMENT_NAMES = 1000


@dataclass
class Points:
    """Kept customers with raw features and z-values, cached, and their count."""

    frame: DataFrame
    moments: list[tuple]
    n: int


def prepare_points(metrics: DataFrame, extra: Sequence[str] = ()) -> Points:
    """Keep customers with finite features and add their z-values."""
    kept = C.kept_customers(metrics)
    moments = C.feature_moments(kept)
    n = moments[0][1]
    keep = ["customer_id", *C.FEATURES, *[c for c in extra if c not in C.FEATURES]]
    frame = C.standardize(kept, moments, keep=keep)
    # every k-means round is one task per partition: size partitions to the
    # data (about 200k points each) rather than to the upstream plan
    wanted = max(1, n // 200_000 + 1)
    if wanted < frame.rdd.getNumPartitions():
        frame = frame.coalesce(wanted)
    return Points(C.cache(frame), moments, n)


def segment_names(spark: SparkSession, tables_dir: str) -> dict[int, str]:
    """The stored segment names by spend rank."""
    rows = read_table(spark, tables_dir, "segment_names").select("segment_rank", "segment").limit(
        MAX_SEGMENT_NAMES + 1).collect()
    if len(rows) > MAX_SEGMENT_NAMES:
        raise ValueError("segment name table is too large")
    return {int(r["segment_rank"]): r["segment"] for r in rows}


def fixed_clustering(points: Points, ks: Sequence[int]) -> dict[int, C.Fit]:
    """Fixed-start k-means for each k, all advanced in the same passes."""
    if points.n == 0:
        return {}
    starts = C.fixed_starts(points.frame, ks, points.n)
    return C.lloyd(points.frame, starts)


def best_of_starts(points: Points, ks: Sequence[int], n_starts: int = 10, seed: int = 42) -> dict[int, C.Fit]:
    """Best of ``n_starts`` seeded random starts by inertia for each k, all advanced
    in the same passes.  A start's points are the first k of one seeded order."""
    drawn = C.random_starts(points.frame, max(ks), n_starts, seed)
    fits = C.lloyd(points.frame, {k * n_starts + s: start[:k] for k in ks for s, start in drawn.items()})
    return {k: C.best_fit({m: fit for m, fit in fits.items() if m // n_starts == k})[1] for k in ks}


def elbow_table(points: Points, fits: dict[int, C.Fit], seed: int = 42) -> DataFrame:
    """Inertia and sample silhouette for each fitted k.

    Without customers there are no fits; each k then has inertia 0 and no silhouette."""
    spark = points.frame.sparkSession
    if not fits:
        return spark.createDataFrame([(k, 0.0, None) for k in ELBOW_KS], "k int, inertia double, silhouette double")
    ks = sorted(fits)
    sil = C.sample_silhouettes(points.frame, {k: fits[k].centroids for k in ks}, seed=seed)
    rows = [(k, float(fits[k].inertia), sil[k]) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


def named_segments(points: Points, fit: C.Fit | None, names: dict[int, str]) -> DataFrame:
    """Points with their cluster and segment name; no rows if no customer was kept."""
    if fit is None:
        return points.frame.withColumns({"cluster": F.lit(None).cast("int"), "segment": F.lit(None).cast("string")})
    clustered = C.assign(points.frame, fit.centroids)
    return clustered.withColumn("segment", C.segment_column(fit.centroids, names))


def segment_profile(segments: DataFrame) -> DataFrame:
    """Per segment: customers, mean recency, mean and total spend, share of
    the rounded totals (1 dp, halves to even)."""
    return R.rounded_share_summary(segments, "segment", "customers", {"avg_recency": "recency_days"},
                                   share_name="revenue_pct")


def pca_table(segments: DataFrame) -> DataFrame:
    """Customers projected on the first two principal components."""
    comps = C.principal_components(segments)
    return C.project(segments, comps).select("customer_id", "segment", "pc1", "pc2")


@dataclass
class Segmentation:
    segments: DataFrame
    elbow: DataFrame | None
    profile: DataFrame
    projection: DataFrame


def segment_customers(metrics: DataFrame, names: dict[int, str], k: int = 5, n_starts: int = 10,
                      seed: int = 42, extra: Sequence[str] = (), diagnostics: bool = True) -> Segmentation:
    """Cluster customers on standardised recency, frequency and spend into
    ``k`` named segments, with elbow curve, profile and projection."""
    points = prepare_points(metrics, extra)
    # the random starts and the elbow's fixed starts advance in the same rounds
    starts = C.random_starts(points.frame, k, n_starts, seed)
    elbow_ids = {}
    if diagnostics and points.n:
        for kk, cs in C.fixed_starts(points.frame, ELBOW_KS, points.n).items():
            elbow_ids[kk] = len(starts) + kk
            starts[elbow_ids[kk]] = cs
    fits = C.lloyd(points.frame, starts)
    _, fit = C.best_fit({m: f for m, f in fits.items() if m < n_starts})
    segments = named_segments(points, fit, names)
    elbow = None
    if diagnostics:
        elbow = elbow_table(points, {kk: fits[m] for kk, m in elbow_ids.items()}, seed)
    return Segmentation(segments, elbow, segment_profile(segments), pca_table(segments))


# ------------------------------------------------------------- table jobs


def _points(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> Points:
    return prepare_points(read_customer_metrics(spark, tables_dir), extra)


def clustering_input_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, non-finite and implausible clustering inputs."""
    return C.input_check(read_customer_metrics(spark, tables_dir))


def feature_moments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each clustering feature."""
    kept = C.kept_customers(read_customer_metrics(spark, tables_dir))
    return C.moments_frame(spark, C.feature_moments(kept))


def standardized_features_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-values of every kept customer."""
    return _points(spark, tables_dir).frame.select("customer_id", *C.Z_COLUMNS)


def _fixed(spark: SparkSession, tables_dir: str, k: int):
    points = _points(spark, tables_dir)
    fit = fixed_clustering(points, [k]).get(k)
    return points, fit


def kmeans_fixed_start_from_tables(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Fixed-start k-means cluster of every kept customer."""
    points, fit = _fixed(spark, tables_dir, k)
    if fit is None:
        return points.frame.select("customer_id", F.lit(None).cast("int").alias("cluster"))
    return C.assign(points.frame, fit.centroids).select("customer_id", "cluster")


def kmeans_centroids_from_tables(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Sizes and centroids of the fixed-start clusters."""
    _, fit = _fixed(spark, tables_dir, k)
    fit = fit or C.Fit([[0.0] * 3] * k, [0] * k, 0.0, 0)
    return C.fit_frame(spark, fit)


def kmeans_inertia_from_tables(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Total squared distance to the fixed-start centroids."""
    _, fit = _fixed(spark, tables_dir, k)
    return spark.createDataFrame([(k, float(fit.inertia) if fit else 0.0)], "k int, inertia double")


def kmeans_best_of_n_from_tables(spark: SparkSession, tables_dir: str, k: int = 5, n_starts: int = 10,
                                 seed: int = 42) -> DataFrame:
    """Clusters of the best of several random starts."""
    fit = best_of_starts(_points(spark, tables_dir), [k], n_starts, seed)[k]
    return C.fit_frame(spark, fit, with_inertia=True)


def customer_segments_from_tables(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Fixed-start cluster and spend-ranked segment name of every customer."""
    points, fit = _fixed(spark, tables_dir, k)
    return named_segments(points, fit, segment_names(spark, tables_dir)).select("customer_id", "cluster", "segment")


def segment_profile_from_tables(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Profile of the fixed-start segments."""
    points, fit = _fixed(spark, tables_dir, k)
    return segment_profile(named_segments(points, fit, segment_names(spark, tables_dir)))


def silhouette_score_from_tables(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Sample silhouette of the fixed-start clustering."""
    points, fit = _fixed(spark, tables_dir, k)
    sil = C.sample_silhouettes(points.frame, {k: fit.centroids}, seed=seed)[k] if fit else None
    return spark.createDataFrame([(k, sil)], "k int, silhouette double")


def elbow_curve_from_tables(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Inertia and silhouette of fixed-start fits for k = 2..10."""
    points = _points(spark, tables_dir)
    return elbow_table(points, fixed_clustering(points, ELBOW_KS), seed)


def elbow_curve_random_starts_from_tables(spark: SparkSession, tables_dir: str, n_starts: int = 10,
                                          seed: int = 42) -> DataFrame:
    """Elbow curve from the best of ten random starts for each k = 2..10."""
    points = _points(spark, tables_dir)
    return elbow_table(points, best_of_starts(points, ELBOW_KS, n_starts, seed), seed)


def pca_projection_from_tables(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Fixed-start segments projected on two principal components."""
    points, fit = _fixed(spark, tables_dir, k)
    return pca_table(named_segments(points, fit, segment_names(spark, tables_dir)))


def tier_segment_crosstab_from_tables(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Customers per (rule tier, spend-named segment) pair."""
    points, fit = _fixed(spark, tables_dir, k)
    segments = named_segments(points, fit, segment_names(spark, tables_dir))
    tiers = S.with_tier(S.quintile_scores(points.frame.select("customer_id", *C.FEATURES)))
    joined = tiers.select("customer_id", "rfm_tier").join(segments.select("customer_id", "segment"), "customer_id")
    return joined.groupBy("rfm_tier", "segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


SEGMENT_COLUMNS = ["customer_id", "last_order_date", "recency_days", "frequency", "monetary", "cluster", "segment"]


def kmeans_segmentation_from_tables(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                                    k: int = 5, n_starts: int = 10, seed: int = 42) -> DataFrame:
    """Cluster the customer metrics extract into named segments; publish the
    elbow curve, profile and projection, and write the segments as CSV."""
    metrics = read_customer_metrics(spark, tables_dir)
    result = segment_customers(metrics, segment_names(spark, tables_dir), k, n_starts, seed,
                               extra=["last_order_date"])
    segments = result.segments.select(*SEGMENT_COLUMNS)
    publish_view(result.elbow, "segment_elbow_curve")
    publish_view(result.profile, "segment_profile")
    publish_view(result.projection, "segment_projection")
    write_csv(segments, output_path or fresh_work_path(spark, "segments"))
    return segments


SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("last_order_date", T.TimestampNTZType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("segment", T.StringType()),
    ]
)


def segments_csv_roundtrip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named segments as read back from the headed CSV the segmentation
    job writes: the written file keeps every value."""
    # a folder of its own, so a later run cannot replace what this one reads
    path = fresh_work_path(spark, "rfm-segments")
    kmeans_segmentation_from_tables(spark, tables_dir, output_path=path)
    return read_csv(spark, path, SEGMENTS_SCHEMA)


# ------------------------------------------------------------ reference SQL

FEATURE_MOMENTS_SQL = """
WITH k AS (SELECT * FROM customer_rfm
           WHERE recency_days IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL
             AND isfinite(monetary))
SELECT 'recency_days' AS feature, count(*) AS n, avg(recency_days) AS mean, stddev_pop(recency_days) AS std FROM k
UNION ALL SELECT 'frequency', count(*), avg(frequency), stddev_pop(frequency) FROM k
UNION ALL SELECT 'monetary', count(*), avg(monetary), stddev_pop(monetary) FROM k
"""

CLUSTERING_INPUT_CHECK_SQL = """
SELECT count(*) AS row_count,
  count(*) FILTER (WHERE recency_days IS NULL OR frequency IS NULL OR monetary IS NULL) AS null_feature_rows,
  count(*) FILTER (WHERE NOT isfinite(monetary)) AS non_finite_rows,
  count(*) FILTER (WHERE monetary < 0) AS negative_monetary,
  count(*) FILTER (WHERE recency_days < 0) AS negative_recency,
  count(*) FILTER (WHERE frequency = 0) AS zero_frequency,
  count(*) FILTER (WHERE recency_days IS NULL OR frequency IS NULL OR monetary IS NULL) = 0
    AND count(*) FILTER (WHERE NOT isfinite(monetary)) = 0 AS passed
FROM customer_rfm
"""

STANDARDIZED_FEATURES_SQL = """
WITH k AS (SELECT * FROM customer_rfm
           WHERE recency_days IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL
             AND isfinite(monetary)),
m AS (SELECT avg(recency_days) AS mr, stddev_pop(recency_days) AS sr, avg(frequency) AS mf,
             stddev_pop(frequency) AS sf, avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM k)
SELECT customer_id,
  CASE WHEN sr = 0 THEN 0.0 ELSE (recency_days - mr) / sr END AS z_recency,
  CASE WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS z_frequency,
  CASE WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS z_monetary
FROM k, m
"""
