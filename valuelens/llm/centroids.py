"""K-means over whole-number vectors with a table of pivot distances.

The distances of every vector to a few fixed pivots are stored once.  In each
round the triangle inequality turns them into lower bounds of the distances to
all centroids: a centroid whose bound exceeds the best distance found so far
cannot win, and only the others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.frames import read_table, small_table
from valuelens.llm.vectors import matrix, whole_vectors
from valuelens.session import cut_lineage


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to one point."""
    apart = vectors - point
    return np.einsum("nd,nd->n", apart, apart)


def choose_pivots(starts: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the starts, each as far as possible from those before it."""
    chosen, nearest = [0], distances(starts, starts[0])
    while len(chosen) < min(n, len(starts)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(starts, starts[chosen[-1]]))
    return starts[chosen]


def pivot_table(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector to each pivot."""
    return np.sqrt(np.stack([distances(vectors, p) for p in pivots], axis=1))


def assign(vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid (ties: the smaller number) and squared distance of each
    vector, and how many distances were computed.

    ``table`` holds the vectors' distances to ``pivots``.
    """
    ours = pivot_table(centroids, pivots)
    bound = np.zeros((len(vectors), len(centroids)))
    for own, other in zip(table.T, ours.T):
        np.maximum(bound, np.abs(own[:, None] - other), out=bound)
    # square roots are rounded, whole-number distances are not
    bound = np.maximum(bound * (1 - 1e-9) - 1e-6, 0) ** 2
    cluster = bound.argmin(axis=1)
    apart = vectors - centroids[cluster]
    best, compared = np.einsum("nd,nd->n", apart, apart), len(vectors)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= best) & (cluster != number))
        exact = distances(vectors[rows], centroid)
        won = (exact < best[rows]) | ((exact == best[rows]) & (number < cluster[rows]))
        best[rows[won]], cluster[rows[won]] = exact[won], number
        compared += len(rows)
    return cluster, best, compared


def cluster_vectors(vectors: DataFrame, starts: np.ndarray, rounds: int = 5, n_pivots: int = 8) -> DataFrame:
    """Assign ``vectors`` (``id`` and whole-number ``vector``) to centroids.

    ``starts`` are the first centroids.  Each of ``rounds`` rounds replaces every
    centroid that has vectors by their mean, rounded down in each component.
    Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``.  Repeated rows count as often as they occur.  Every vector
    must be as long as the starts; without vectors there are no rows.

    Per round only one row of sums for each centroid reaches the driver.
    """
    pivots = choose_pivots(starts, n_pivots)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(pivots=list(pivot_table(matrix(batch["vector"], np.int64), pivots)))

    def nearest(batch: pd.DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = matrix(batch["vector"], np.int64)
        return own, *assign(own, matrix(batch["pivots"]), centroids, pivots)[:2]

    stored = cut_lineage(vectors.mapInPandas(measured, "id long, vector array<int>, pivots array<double>"))
    centroids = starts
    for _ in range(rounds):

        def summed(batches: Iterator[pd.DataFrame], centroids: np.ndarray = centroids) -> Iterator[pd.DataFrame]:
            sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                if len(batch):
                    own, cluster, _ = nearest(batch, centroids)
                    np.add.at(sums, cluster, own)
                    sizes += np.bincount(cluster, minlength=len(centroids))
            used = np.flatnonzero(sizes)
            yield pd.DataFrame({"cluster": used, "size": sizes[used], "sums": list(sums[used])})

        parts = stored.mapInPandas(summed, "cluster int, size long, sums array<long>")
        totals = F.array(*[F.sum(F.col("sums")[i]) for i in range(starts.shape[1])])
        centroids = centroids.copy()
        for row in parts.groupBy("cluster").agg(F.sum("size").alias("size"), totals.alias("sums")).collect():
            centroids[row["cluster"]] = np.array(row["sums"]) // row["size"]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = nearest(batch, centroids)
                yield pd.DataFrame({"id": batch["id"], "cluster": cluster, "distance": distance})

    found = cut_lineage(stored.mapInPandas(placed, "id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = [
        {"cluster": c, "cluster_inertia": total, "inertia": sum(inertia.values()), "centroid": centroids[c].tolist()}
        for c, total in inertia.items()
    ]
    table = small_table(vectors.sparkSession, clusters, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(table), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored embeddings of 64 components in 40 clusters.

    The starts are the vectors whose hashed id comes first, so a run can be
    repeated.  Other vectors, and those ``whole_vectors`` leaves out, have no row.
    """
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding").where("size(vector) = 64")
    first = vectors.orderBy(F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256), "vector").limit(40).collect()
    if not first:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    found = cluster_vectors(vectors, np.array([r["vector"] for r in first], np.int64))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
