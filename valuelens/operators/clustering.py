"""K-means segmentation of customers on standardised recency, frequency and spend.

* Standardisation uses the population standard deviation (mean 0, variance 1)
  from one aggregate; a constant feature becomes 0.
* ``lloyd`` runs Lloyd iterations for several models at once (different k
  or different starts).  Each round is one scan of the cached points: every
  point is assigned to its nearest centroid of every model, and tasks return
  only per-cluster counts and sums to the driver.  Centroids are rounded to
  9 dp each round so results do not depend on summation order.
* The silhouette is computed on a seeded uniform sample of at most 5,000
  points: the sample (bounded) is broadcast, and tasks each take a slice of it
  and compute distances to the whole sample with NumPy.
* PCA diagonalises the 3x3 population covariance from one aggregate and
  projects with column arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.operators.ranking import with_position
from valuelens.session import cut_lineage

FEATURES = ["recency_days", "frequency", "monetary"]
Z_COLUMNS = ["z_recency", "z_frequency", "z_monetary"]
CENTROID_COLUMNS = ["c_recency", "c_frequency", "c_monetary"]

# Names of clusters by descending mean spend, for k = 5.
DEFAULT_SEGMENT_NAMES = ["Champions", "Loyal Customers", "Potential Loyalists", "At-Risk", "Lost"]

MAX_ROUNDS = 300
CENTROID_DP = 9
SILHOUETTE_SAMPLE = 5000


def _finite(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return c.isNotNull()


def kept_customers(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Customers whose features are all present and finite."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for name in features:
        cond = cond & _finite(F.col(name), types[name])
    return df.filter(cond)


def input_check(df: DataFrame) -> DataFrame:
    """One-row check of clustering input: missing, non-finite and
    implausible values; passes when nothing is missing or non-finite."""
    null_row = F.col("recency_days").isNull() | F.col("frequency").isNull() | F.col("monetary").isNull()
    non_finite = F.isnan("monetary") | (F.abs("monetary") == F.lit(float("inf")))
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(null_row).alias("null_feature_rows"),
        F.count_if(F.coalesce(non_finite, F.lit(False))).alias("non_finite_rows"),
        F.count_if(F.col("monetary") < 0).alias("negative_monetary"),
        F.count_if(F.col("recency_days") < 0).alias("negative_recency"),
        F.count_if(F.col("frequency") == 0).alias("zero_frequency"),
    )
    cols = [F.col(c).cast("bigint").alias(c) for c in agg.columns]
    passed = (F.col("null_feature_rows") == 0) & (F.col("non_finite_rows") == 0)
    return agg.select(*cols, passed.alias("passed"))


def feature_moments(kept: DataFrame, features: Sequence[str] = FEATURES) -> list[tuple]:
    """``[(feature, n, mean, std)]`` with the population deviation."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in features:
        aggs += [F.avg(F.col(name).cast("double")).alias(f"m_{name}"),
                 F.stddev_pop(F.col(name).cast("double")).alias(f"s_{name}")]
    row = kept.agg(*aggs).collect()[0]
    n = int(row["n"])
    return [(name, n, row[f"m_{name}"] if n else None, row[f"s_{name}"] if n else None) for name in features]


def moments_frame(spark, moments: list[tuple]) -> DataFrame:
    return spark.createDataFrame(moments, "feature string, n bigint, mean double, std double")


def standardize(kept: DataFrame, moments: list[tuple], keep: Sequence[str] = ("customer_id",),
                z_names: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """Add z-values (value - mean) / std for each feature; std 0 gives 0."""
    cols = [F.col(c) for c in keep]
    for (name, _n, mean, std), z in zip(moments, z_names):
        if mean is None or not std:
            cols.append(F.lit(0.0).alias(z))
        else:
            cols.append(((F.col(name).cast("double") - F.lit(mean)) / F.lit(std)).alias(z))
    return kept.select(*cols)


# ------------------------------------------------------------------ k-means


@dataclass
class Fit:
    centroids: list[list[float]]
    sizes: list[int]
    inertia: float
    rounds: int


def _sq_dist(centroid: Sequence[float], z: Sequence[str]) -> Column:
    out = None
    for value, name in zip(centroid, z):
        term = (F.col(name) - F.lit(float(value))) * (F.col(name) - F.lit(float(value)))
        out = term if out is None else out + term
    return out


def assignment(centroids: Sequence[Sequence[float]], z: Sequence[str] = Z_COLUMNS) -> tuple[Column, Column]:
    """(nearest cluster, squared distance to it); ties go to the lower cluster."""
    dists = [_sq_dist(c, z) for c in centroids]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = F.when(dists[0] == best, F.lit(0))
    for j in range(1, len(dists)):
        cluster = cluster.when(dists[j] == best, F.lit(j))
    return cluster, best


#: Points that are looked at together; their columns fit in a core's cache.
POINTS_AT_ONCE = 1024
#: Side of the cells by which points are sorted, in standard deviations.
CELL = 0.125


def nearest(coords: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each row (ties to the lower index) and the squared
    distance to it, computed as the Spark expressions of ``assignment`` do."""
    label, best = np.zeros(len(coords), dtype=np.int64), np.empty(len(coords))
    for at in range(0, len(coords), POINTS_AT_ONCE):
        part = slice(at, at + POINTS_AT_ONCE)
        label[part], best[part] = _nearest_of_columns(np.ascontiguousarray(coords[part].T), centroids)
    return label, best


def _nearest_of_columns(columns: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` for few points, given one row for each coordinate."""
    label, best = np.zeros(columns.shape[1], dtype=np.int64), None
    for j, centroid in enumerate(centroids):
        distance = np.zeros(columns.shape[1])
        for column, value in zip(columns, centroid):
            step = column - value
            step *= step
            distance += step
        if best is None:
            best = distance
        else:
            np.putmask(label, distance < best, j)
            np.minimum(best, distance, out=best)
    return label, best


def _possibly_nearest(low: np.ndarray, high: np.ndarray, centroids: np.ndarray, exists: np.ndarray) -> np.ndarray:
    """Which centroids of each model can be the nearest of a point between ``low`` and ``high``.

    A centroid is left out if even the corner that favours it most, against the
    centroid nearest to the middle, is nearer to that one.
    """
    middle = np.where(exists, ((centroids - (low + high) / 2) ** 2).sum(axis=2), np.inf)
    rival = centroids[np.arange(len(centroids)), middle.argmin(axis=1)][:, None, :]
    corner = np.where(centroids > rival, high, low)
    own, other = ((corner - centroids) ** 2).sum(axis=2), ((corner - rival) ** 2).sum(axis=2)
    return exists & (own <= other * (1 + 1e-9) + 1e-12)


def _round_stats(points: DataFrame, models: dict[int, list[list[float]]], z: Sequence[str], together: bool = True):
    """One assignment pass for all models: {model: {cluster: (n, sums, d2)}}.

    Each task assigns its points for every model with NumPy on Arrow batches
    and emits only per-cluster partial sums; the driver adds up at most
    (tasks x clusters) small rows.  No shuffle, and no code generation that
    depends on the centroid values.  Points that lie together and can only have
    one nearest centroid are counted for it at once, unless ``together`` is false."""
    dims, ids = len(z), list(models)
    centers = np.zeros((len(ids), max(len(c) for c in models.values()), dims))
    exists = np.zeros(centers.shape[:2], dtype=bool)
    for i, m in enumerate(ids):
        centers[i, : len(models[m])], exists[i, : len(models[m])] = models[m], True

    def partial(batches):
        total = np.zeros((*exists.shape, dims + 2))
        for pdf in batches:
            coords = pdf[list(z)].to_numpy(dtype=float)
            if not together:
                for i, m in enumerate(ids):
                    label, d2 = nearest(coords, centers[i, exists[i]])
                    for at_sum, weights in enumerate([None, *coords.T, d2]):
                        total[i, :, at_sum] += np.bincount(label, weights=weights, minlength=exists.shape[1])
                continue
            for at in range(0, len(coords), POINTS_AT_ONCE):
                columns = np.ascontiguousarray(coords[at : at + POINTS_AT_ONCE].T)
                n, mean = columns.shape[1], columns.mean(axis=1)
                near = _possibly_nearest(columns.min(axis=1), columns.max(axis=1), centers, exists)
                single = near.sum(axis=1) == 1
                one, own = np.flatnonzero(single), near.argmax(axis=1)[single]
                total[one, own, 0] += n
                total[one, own, 1:-1] += columns.sum(axis=1)
                total[one, own, -1] += ((columns - mean[:, None]) ** 2).sum() + n * ((centers[one, own] - mean) ** 2).sum(axis=1)
                for i in np.flatnonzero(~single):
                    which = np.flatnonzero(near[i])
                    label, d2 = _nearest_of_columns(columns, centers[i, which])
                    for at_sum, weights in enumerate([None, *columns, d2]):
                        total[i, which, at_sum] += np.bincount(label, weights=weights, minlength=len(which))
        rows = [(ids[i], j, *total[i, j]) for i, j in zip(*np.nonzero(total[:, :, 0]))]
        cols = ["m", "c", "n", *[f"s{i}" for i in range(dims)], "d2"]
        yield pd.DataFrame(rows, columns=cols)

    schema = "m int, c int, n double, " + ", ".join(f"s{i} double" for i in range(dims)) + ", d2 double"
    rows = points.select(*z).mapInPandas(partial, schema).collect()
    stats: dict[int, dict[int, tuple]] = {m: {} for m in models}
    for r in rows:
        n, sums, d2 = stats[r["m"]].get(r["c"], (0, [0.0] * dims, 0.0))
        stats[r["m"]][r["c"]] = (n + int(r["n"]), [a + r[f"s{i}"] for i, a in enumerate(sums)], d2 + r["d2"])
    return stats


def lloyd(points: DataFrame, starts: dict[int, list[list[float]]], max_rounds: int = MAX_ROUNDS,
          dp: int = CENTROID_DP, z: Sequence[str] = Z_COLUMNS) -> dict[int, Fit]:
    """Lloyd k-means for several models at once, from the given starting
    centroids, until no assignment changes or ``max_rounds`` rounds.

    Each round assigns every point to its nearest centroid (ties to the lower
    cluster) and moves each centroid to its members' mean rounded to ``dp``
    places; an empty cluster keeps its centroid.  Points are sorted by their place
    first, so that most of them need not be compared with every centroid.
    """
    place = [F.floor(F.col(c) / CELL) for c in z[:-1]] + [F.col(z[-1])]
    placed = points.select(*z).repartitionByRange(max(1, points.rdd.getNumPartitions()), *place).sortWithinPartitions(*place)
    placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
    current = {m: [[float(v) for v in c] for c in cs] for m, cs in starts.items()}
    fits: dict[int, Fit] = {}
    active = dict(current)
    for rnd in range(1, max_rounds + 1):
        stats = _round_stats(placed, active, z)
        still = {}
        for m, centroids in active.items():
            k = len(centroids)
            new, sizes, inertia = [], [], 0.0
            for j in range(k):
                n, sums, d2 = stats[m].get(j, (0, None, 0.0))
                sizes.append(n)
                inertia += d2
                new.append([round(s / n, dp) for s in sums] if n else list(centroids[j]))
            if new == centroids or rnd == max_rounds:
                # sizes and inertia belong to the centroids that points were assigned to
                fits[m] = Fit(centroids, sizes, inertia, rnd)
            else:
                still[m] = new
        active = still
        if not active:
            break
    placed.unpersist()
    # summed point by point, as the least inertia may decide between nearly equal fits
    last = _round_stats(points, {m: fit.centroids for m, fit in fits.items()}, z, together=False)
    for m, fit in fits.items():
        fit.inertia = sum((d2 for _, (_, _, d2) in sorted(last[m].items())), 0.0)
    return fits


def fixed_start_ranks(n: int, k: int) -> list[int]:
    """Monetary ranks (1-based) of the fixed starting points of k clusters."""
    return [math.floor((j + 0.5) * n / k) + 1 for j in range(k)]


def fixed_starts(points: DataFrame, ks: Sequence[int], n: int, z: Sequence[str] = Z_COLUMNS,
                 order_col: str = "z_monetary", key: str = "customer_id") -> dict[int, list[list[float]]]:
    """Fixed starting centroids for each k: the points at monetary ranks
    ``floor((j + 0.5) N / k) + 1`` (ties by customer id)."""
    wanted = sorted({r for k in ks for r in fixed_start_ranks(n, k)})
    placed = with_position(points, [F.col(order_col).asc(), F.col(key).asc()], "_rank")
    found = {r["_rank"]: [r[c] for c in z] for r in placed.filter(F.col("_rank").isin(wanted)).collect()}
    return {k: [list(found[r]) for r in fixed_start_ranks(n, k)] for k in ks}


def random_starts(points: DataFrame, k: int, n_starts: int, seed: int, z: Sequence[str] = Z_COLUMNS,
                  key: str = "customer_id") -> dict[int, list[list[float]]]:
    """``n_starts`` sets of k different points, drawn uniformly from the distinct
    points (seeded hash order), one model id per start.  Only where fewer than k
    distinct points exist does the last one repeat."""
    distinct = cut_lineage(points.groupBy(*z).agg(F.min(key).alias(key)))
    out = {}
    for s in range(n_starts):
        rows = distinct.orderBy(F.xxhash64(F.lit(seed), F.lit(s), F.col(key)), F.col(key)).limit(k).collect()
        chosen = [[float(r[c]) for c in z] for r in rows] or [[0.0] * len(z)]
        out[s] = chosen + [list(chosen[-1]) for _ in range(k - len(chosen))]
    return out


def best_fit(fits: dict[int, Fit]) -> tuple[int, Fit]:
    """The fit with the lowest inertia, preferring fits without empty clusters."""
    full = {m: f for m, f in fits.items() if all(n > 0 for n in f.sizes)}
    pool = full or fits
    m = min(pool, key=lambda i: (pool[i].inertia, i))
    return m, pool[m]


def assign(points: DataFrame, centroids: list[list[float]], z: Sequence[str] = Z_COLUMNS,
           name: str = "cluster") -> DataFrame:
    """Add the nearest-centroid cluster of each point."""
    cluster, _ = assignment(centroids, z)
    return points.withColumn(name, cluster.cast("int"))


def centroid_places(centroids: list[list[float]], monetary_index: int = 2) -> dict[int, int]:
    """Place 1..k of each cluster by descending monetary centroid, ties to the
    lower cluster number."""
    order = sorted(range(len(centroids)), key=lambda j: (-centroids[j][monetary_index], j))
    return {j: place + 1 for place, j in enumerate(order)}


def segment_column(centroids: list[list[float]], names_by_rank: dict[int, str], cluster: str = "cluster") -> Column:
    """Segment name of each cluster by its spend place."""
    places = centroid_places(centroids)
    if len(centroids) > len(names_by_rank):
        raise ValueError(f"k = {len(centroids)} clusters but only {len(names_by_rank)} segment names")
    expr = None
    for j, place in places.items():
        cond = F.col(cluster) == F.lit(j)
        expr = F.when(cond, F.lit(names_by_rank[place])) if expr is None else expr.when(cond, F.lit(names_by_rank[place]))
    return expr


def fit_frame(spark, fit: Fit, with_inertia: bool = False) -> DataFrame:
    """One row per cluster: size and centroid (and the fit's inertia)."""
    rows = []
    for j, (c, n) in enumerate(zip(fit.centroids, fit.sizes)):
        row = (j, n, *[float(v) for v in c])
        rows.append(row + ((float(fit.inertia),) if with_inertia else ()))
    schema = "cluster int, size bigint, c_recency double, c_frequency double, c_monetary double"
    if with_inertia:
        schema += ", inertia double"
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------- silhouette


def seeded_sample(points: DataFrame, size: int = SILHOUETTE_SAMPLE, seed: int = 42,
                  key: str = "customer_id") -> DataFrame:
    """A uniform sample without replacement of at most ``size`` rows: the
    rows with the smallest seeded hash of their key (a top-k, bounded)."""
    return points.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(size)


def sample_silhouettes(points: DataFrame, fits: dict, z: Sequence[str] = Z_COLUMNS,
                       size: int = SILHOUETTE_SAMPLE, seed: int = 42) -> dict:
    """Mean Euclidean silhouette of each fit's clustering over a seeded
    uniform sample of at most ``size`` points (a and b measured within the
    sample).  ``fits`` maps a name to centroids; sample points are labelled
    with the nearest-centroid rule.  The sample is bounded and broadcast;
    tasks each score a slice of it against the whole with NumPy."""
    spark = points.sparkSession
    local = seeded_sample(points, size, seed).select(*z).toPandas()
    n = len(local)
    if n == 0:
        return {name: None for name in fits}
    coords = local[list(z)].to_numpy(dtype=float)
    names = list(fits)
    labels = np.stack([nearest(coords, np.asarray(fits[name], dtype=float))[0] for name in names], axis=1)
    shared = spark.sparkContext.broadcast((coords, labels))
    n_label = len(names)

    def score(batches):
        all_xyz, all_lab = shared.value
        for pdf in batches:
            idx = pdf["_i"].to_numpy()
            if len(idx) == 0:
                continue
            d = np.sqrt(((all_xyz[idx, None, :] - all_xyz[None, :, :]) ** 2).sum(axis=2))
            out = {}
            for li in range(n_label):
                uniq, inv = np.unique(all_lab[:, li], return_inverse=True)
                onehot = np.zeros((len(inv), len(uniq)))
                onehot[np.arange(len(inv)), inv] = 1.0
                sums = d @ onehot
                counts = onehot.sum(axis=0)
                rows = np.arange(len(idx))
                own = inv[idx]
                own_count = counts[own]
                a = np.where(own_count > 1, sums[rows, own] / np.maximum(own_count - 1, 1), 0.0)
                if len(uniq) > 1:
                    means = sums / counts[None, :]
                    means[rows, own] = np.inf
                    b = means.min(axis=1)
                else:
                    b = np.zeros(len(idx))
                denom = np.maximum(a, b)
                out[f"s{li}"] = np.where((own_count > 1) & (denom > 0), (b - a) / np.where(denom > 0, denom, 1.0), 0.0)
            yield pd.DataFrame(out)

    schema = ", ".join(f"s{li} double" for li in range(n_label))
    parts = max(1, min(64, n // 256))
    idx_df = spark.range(n).select(F.col("id").alias("_i")).repartition(parts)
    row = idx_df.mapInPandas(score, schema).agg(*[F.avg(f"s{li}").alias(f"s{li}") for li in range(n_label)]).collect()[0]
    shared.unpersist()
    result = {}
    for li, name in enumerate(names):
        result[name] = None if len(np.unique(labels[:, li])) < 2 else float(row[f"s{li}"])
    return result


# ---------------------------------------------------------------------- PCA


def principal_components(points: DataFrame, z: Sequence[str] = Z_COLUMNS, n_components: int = 2) -> np.ndarray:
    """Unit eigenvectors of the population covariance of ``z``, by
    descending eigenvalue, each signed so its largest-magnitude loading is
    positive.  One aggregate; the 3x3 eigenproblem is solved locally."""
    pairs = [(i, j) for i in range(len(z)) for j in range(i, len(z))]
    row = points.agg(*[F.covar_pop(z[i], z[j]).alias(f"c{i}{j}") for i, j in pairs]).collect()[0]
    cov = np.zeros((len(z), len(z)))
    for i, j in pairs:
        v = row[f"c{i}{j}"] or 0.0
        cov[i, j] = cov[j, i] = v
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(-values, kind="stable")
    comps = vectors[:, order[:n_components]].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    return comps


def project(points: DataFrame, comps: np.ndarray, z: Sequence[str] = Z_COLUMNS,
            names: Sequence[str] = ("pc1", "pc2")) -> DataFrame:
    """Add the dot products of each z-vector with each component."""
    out = points
    for name, comp in zip(names, comps):
        expr = None
        for w, col in zip(comp, z):
            term = F.col(col) * F.lit(float(w))
            expr = term if expr is None else expr + term
        out = out.withColumn(name, expr)
    return out


def cache(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)
