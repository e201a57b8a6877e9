"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash is the cell of a vector's projections on a few Gaussian directions.  A
near vector may fall just across a cell's border, so each query also visits the
cells around its own, those first that a neighbour is likeliest to be in.  All
vectors found are compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.llm.frames import read_table
from valuelens.session import cut_lineage


@dataclass(frozen=True)
class Tables:
    """Sizes of the hash tables.

    ``directions`` cut each of ``tables`` into cells, and a query visits
    ``probes`` of them.  Vectors of a cell are compared in parts of at most
    about ``part`` rows, so a cell with very many vectors is no single task.
    """

    tables: int = 2
    directions: int = 6
    probes: int = 34
    part: int = 4000
    sample: int = 4096
    seed: int = 5


@dataclass(frozen=True)
class Hashing:
    """Directions, and the borders between cells along each of them.

    Each direction has two cells of the sample's common width, with the border
    at its median; vectors far out belong to the outer cells.
    """

    directions: np.ndarray  # tables x directions x dimensions
    border: np.ndarray  # tables x directions

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell number of each vector in each table."""
        side = np.einsum("nd,tkd->ntk", vectors, self.directions) > self.border
        return side @ (1 << np.arange(self.border.shape[1]))

    def probes(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """For each query and table its ``n`` likeliest cells, best first.

        Crossing a border costs the squared distance to it; a cell costs the
        sum over the borders between the query and it.
        """
        offset = np.einsum("nd,tkd->ntk", vectors, self.directions) - self.border
        changes = np.array(list(product((0, 1), repeat=self.border.shape[1])))
        cost = (offset**2) @ changes.T
        best = np.argsort(cost, axis=2, kind="stable")[:, :, :n]
        bits = 1 << np.arange(self.border.shape[1])
        return ((offset > 0) @ bits)[:, :, None] ^ (changes @ bits)[best]


def fit_hashing(sample: np.ndarray, sizes: Tables) -> Hashing:
    """Seeded directions with borders that halve the sample."""
    random = np.random.default_rng(sizes.seed)
    directions = random.normal(size=(sizes.tables, sizes.directions, sample.shape[1]))
    return Hashing(directions, np.median(np.einsum("nd,tkd->tkn", sample, directions), axis=2))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def _products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products summed alike for every row, so equal vectors tie."""
    return (vectors * query).sum(axis=1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if scores.size > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        kept = np.arange(scores.size)
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def usable_vectors(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared.

    Left out are null ids and vectors that are null, empty, all zero, or have
    a null or non-finite component.
    """
    values = F.col("vector")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    return rows.where("id is not null and vector is not null").where(finite & F.exists(values, lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, *, sizes: Tables = Tables()
) -> DataFrame:
    """The ``k`` nearest found vectors of each query by inner product.

    Both tables have ``id`` and ``vector`` (see ``usable_vectors``); vectors of
    another length than most are left out.  Returns ``query_id``, ``rank`` from
    1, ``id`` and ``score``, the exact inner product; ties go to the smaller id.
    A query's own id is no neighbour.  Repeated rows count once.  An empty table
    gives no rows.

    Borders are fitted to the ``sizes.sample`` vectors first in hash order.
    The sample is searched whole: each query's k-th best score in it is a lower
    bound of its true one, so cells return only vectors that reach it.
    """
    schema = "query_id long, id long, score double"
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sizes.sample).toPandas()
    if rows.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    length = int(rows["vector"].map(len).mode()[0])
    rows = rows[rows["vector"].map(len) == length]
    vectors, queries = (table.where(F.size("vector") == length) for table in (vectors, queries))
    sample, sample_ids = _matrix(rows["vector"]), rows["id"].to_numpy()
    hashing = fit_hashing(sample, sizes)

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cells = hashing.cells(_matrix(batch["vector"]))
                for table in range(sizes.tables):
                    yield batch.assign(table=table, cell=cells[:, table])

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = _matrix(batch["vector"])
                scores = np.where(batch["id"].to_numpy()[:, None] == sample_ids, -np.inf, own @ sample.T)
                floor = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(own), -np.inf)
                # rounding differs between products of different shapes
                batch = batch.assign(floor=floor - 1e-9 * np.abs(floor).clip(1e-9, 1e300))
                cells = hashing.probes(own, sizes.probes)
                for table in range(sizes.tables):
                    yield batch.assign(table=table, cells=list(cells[:, table].astype(np.int64)))

    def within_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, vector in zip(batch["id"], batch["vector"]):
                others = np.flatnonzero(sample_ids != query)
                exact = _products(np.asarray(vector), sample[others])
                best = _best(exact, sample_ids[others], k)
                yield pd.DataFrame({"query_id": query, "id": sample_ids[others][best], "score": exact[best]})

    def compared(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(found) and len(wanted):
            data, ids = _matrix(found["vector"]), found["id"].to_numpy()
            for start in range(0, len(wanted), 256):
                some = wanted.iloc[start : start + 256]
                scores = _matrix(some["vector"]) @ data.T
                for query, vector, floor, own in zip(some["id"], some["vector"], some["floor"], scores):
                    near = np.flatnonzero((own >= floor) & (ids != query))
                    exact = _products(np.asarray(vector), data[near])
                    best = _best(exact, ids[near], k)
                    parts.append(pd.DataFrame({"query_id": query, "id": ids[near][best], "score": exact[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []})

    index = cut_lineage(vectors.dropDuplicates(["id"]).mapInPandas(indexed, "id long, vector array<double>, table int, cell long"))
    parts = index.groupBy("table", "cell").agg(F.ceil(F.count("*") / sizes.part).cast("int").alias("parts"))
    index = index.join(parts, ["table", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    queries = queries.dropDuplicates(["id"])
    probed = queries.mapInPandas(asked, "id long, vector array<double>, floor double, table int, cells array<long>")
    probed = probed.withColumn("cell", F.explode("cells")).drop("cells").join(parts, ["table", "cell"])
    probed = probed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keys = ["table", "cell", "part"]
    columns = ["id", "vector", *keys]
    found = (
        index.select(columns).groupBy(keys).cogroup(probed.select(*columns, "floor").groupBy(keys)).applyInPandas(compared, schema)
    )
    found = found.union(queries.mapInPandas(within_sample, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    merged = found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    nearest = nearest_neighbours(vectors, vectors.where("id % 20 = 0"))
    return nearest.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
