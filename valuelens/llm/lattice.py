"""Near duplicates among vectors by hashing to points of the E8 lattice.

A vector is turned at random and cut into groups of eight coordinates.  The
nearest lattice point of each group is a hash.  Near vectors have the same or
neighbouring points in some group, so every vector also looks around the points
next to its own; all vectors met there are compared by cosine.

Crowds of near copies would make that quadratic.  A few leaders, fitted to a
sample, stand for the densest regions: two vectors that meet and are both within
half the greatest angle of one leader are linked for certain, without a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.frames import read_table
from valuelens.llm.groups import connected_groups
from valuelens.llm.vectors import finite_vectors, matrix, one_of_each_id
from valuelens.session import cut_lineage


@dataclass(frozen=True)
class Lattice:
    """Sizes of the search.

    Each of ``tables`` hashes eight coordinates, in lattice units of ``width``
    (1 is the usual size of a coordinate), and looks at ``probes`` points.
    Vectors meet in blocks of at most about ``block``, and about ``batch`` of them
    are compared in one call.  Leaders come from ``sample`` vectors, of which at
    least ``crowd`` must be near each.
    """

    tables: int = 6
    width: float = 1.3
    probes: int = 7
    block: int = 2000
    batch: int = 20_000
    sample: int = 4096
    crowd: int = 8
    seed: int = 12


def _shortest() -> np.ndarray:
    """The origin and the 240 lattice points nearest to it."""
    pairs = np.zeros((112, 8))
    for row, ((i, j), signs) in zip(pairs, product(combinations(range(8), 2), product((1, -1), repeat=2))):
        row[[i, j]] = signs
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if sum(s) % 2 == 0])
    return np.concatenate([np.zeros((1, 8)), pairs, halves])


STEPS = _shortest()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    near = np.rint(points)
    apart = points - near
    worst = np.abs(apart).argmax(axis=-1)[..., None]
    other = np.where(np.take_along_axis(apart, worst, -1) >= 0, 1, -1)
    odd = near.sum(axis=-1, keepdims=True) % 2
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + other * odd, -1)
    return near


def nearest_point(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point: whole coordinates with an even sum, or all of them
    shifted by a half."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(-1) <= ((points - half) ** 2).sum(-1)
    return np.where(nearer[..., None], whole, half)


def probed_points(points: np.ndarray, n: int) -> np.ndarray:
    """The nearest lattice point and those around it, nearest first."""
    own = nearest_point(points)
    cost = (STEPS**2).sum(-1) - 2 * (points - own) @ STEPS.T
    cost[..., 0] = -np.inf
    return own[..., None, :] + STEPS[np.argsort(cost, axis=-1, kind="stable")[..., :n]]


def directions(length: int, sizes: Lattice) -> np.ndarray:
    """Eight directions for each table, at right angles as far as there are enough."""
    random = np.random.default_rng(sizes.seed)
    blocks = [np.linalg.qr(random.normal(size=(length, length)))[0] for _ in range(-(-8 * sizes.tables // length))]
    return np.concatenate(blocks, axis=1)[:, : 8 * sizes.tables] * np.sqrt(length) / sizes.width


def cells(units: np.ndarray, turned: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the cells each vector looks at, its own first: vectors x tables x ``n``."""
    points = probed_points((units @ turned).reshape(len(units), -1, 8), n)
    digits = (2 * points).astype(np.int64) % 128
    return digits @ (128 ** np.arange(8))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    own = matrix(vectors)
    own /= np.abs(own).max(axis=1, keepdims=True)  # squares of very large or small numbers are out of range
    return own / np.linalg.norm(own, axis=1, keepdims=True)


def fit_leaders(units: np.ndarray, least: float, crowd: int) -> np.ndarray:
    """Vectors that have ``crowd`` others at a cosine of ``least``, densest first,
    none of them near an earlier one."""
    near = units @ units.T >= least
    chosen, free = [], np.ones(len(units), bool)
    for row in np.argsort(-near.sum(axis=1), kind="stable"):
        if near[row].sum() <= crowd:
            break
        if free[row]:
            chosen.append(row)
            free &= ~near[row]
    return units[chosen]


def _met(members: DataFrame, looking: DataFrame, keys: list[str]) -> DataFrame:
    """For each row of ``looking`` the crowds that it meets among ``members``.

    Both have ``keys``, ``id`` and ``leader``; rows with equal keys meet.  A crowd
    is the members with one leader (-1: with none), ``n`` rows from id ``first``.
    """
    crowds = members.groupBy(*keys, F.col("leader").alias("crowd")).agg(F.count("*").alias("n"), F.min("id").alias("first"))
    return cut_lineage(looking.join(crowds, keys).where("n > 1 or first != id"))


def _compared(members: DataFrame, met: DataFrame, keys: list[str], vectors: DataFrame, dealing: Lattice, compare, schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of ``met`` and the vectors of their crowds.

    Rows of one crowd are dealt into parts and those that meet it into blocks, of
    about ``dealing.block`` rows each.  Every part meets every block in a unit of its
    own; ``compare`` gets many small units at a time.
    """
    keys = [*keys, "crowd"]
    sizes = met.groupBy(keys).agg(F.ceil(F.max("n") / dealing.block).alias("parts"), F.ceil(F.count("*") / dealing.block).alias("blocks"))
    batches = max(1, met.count() // dealing.batch)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.join(sizes, keys).withColumn(own, F.pmod(F.xxhash64("id"), own))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        rows = placed.select("id", F.xxhash64(*keys, "parts", "blocks").alias("unit")).join(vectors, "id")
        columns = [F.col(c).alias(c) for c in ("id", "unit", "vector", "length")]  # both sides hold the same vectors
        return rows.select(*columns, F.pmod("unit", F.lit(batches)).alias("batch")).groupBy("batch", "length")

    members = members.withColumnRenamed("leader", "crowd")
    return dealt(met, "blocks", "parts").cogroup(dealt(members, "parts", "blocks")).applyInPandas(compare, schema)


def _linked(looking: pd.DataFrame, members: pd.DataFrame, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs of one unit with a cosine of ``least``, piece by piece."""
    if looking.empty or members.empty:
        return
    order = np.argsort(members["unit"].to_numpy(), kind="stable")
    units, ids, others = members["unit"].to_numpy()[order], looking["id"].to_numpy(), members["id"].to_numpy()
    own, found = unit_rows(looking["vector"]), unit_rows(members["vector"])
    start, end = (np.searchsorted(units, looking["unit"], side) for side in ("left", "right"))
    total = np.cumsum(end - start)
    row = 0
    while row < len(own):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + 60_000)))
        width = (end - start)[row:stop]
        a = np.repeat(np.arange(row, stop), width)
        b = order[np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + np.repeat(start[row:stop], width)]
        near = (np.einsum("nd,nd->n", own[a], found[b]) >= least) & (ids[a] != others[b])
        yield a[near], b[near]
        row = stop


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the same ids with the same groups: each id to its group's least."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(places, 2)
    first = np.arange(len(ids))
    while True:
        least = first.copy()
        np.minimum.at(least, a, first[b])
        np.minimum.at(least, b, first[a])
        least = least[least]
        if (least == first).all():
            return ids, ids[first]
        first = least


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, *, sizes: Lattice = Lattice()) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least``.

    ``vectors`` has ``id``, ``vector`` and ``label`` (see ``finite_vectors``); only
    vectors of equal label and length are compared.  Zero vectors and null labels
    link with nothing.  Rows with the same id count as one.  Returns for each id
    ``n_links`` (others linked directly), ``component_id`` (least id reachable
    over links) and ``kept`` (it is its own component).  An empty table gives no
    rows.

    Hashing finds the groups; links are then counted within each group, so a pair
    that all tables miss still counts if others join it.
    """
    half = np.cos(np.arccos(least) / 2) + 1e-9
    kind, label = (vectors.schema[c].dataType.simpleString() for c in ("vector", "label"))
    vectors = one_of_each_id(vectors.select("id", "label", "vector"))
    usable = vectors.where("label is not null").where(F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(sizes.sample).toPandas()
    common = int(sample["length"].mode()[0]) if len(sample) else 0
    leaders = fit_leaders(unit_rows(sample["vector"][sample["length"] == common]), half, sizes.crowd) if common else np.empty((0, 0))

    def led(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leader = np.full(len(batch), -1)
            rows = np.flatnonzero(batch["length"] == common)
            if len(rows) and len(leaders):
                near = unit_rows(batch["vector"].iloc[rows]) @ leaders.T
                leader[rows] = np.where(near.max(axis=1) >= half, near.argmax(axis=1), -1)
            yield batch.assign(leader=leader)

    usable = cut_lineage(usable.mapInPandas(led, f"id long, label {label}, vector {kind}, length int, leader int"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby("length"):
                found = cells(unit_rows(rows["vector"]), directions(length, sizes), sizes.probes)
                for table in range(sizes.tables):
                    yield rows[["id", "label", "length", "leader"]].assign(table=table, cells=list(found[:, table]))

    keys = ["label", "length", "table", "cell"]
    looks = cut_lineage(usable.mapInPandas(hashed, f"id long, label {label}, length int, leader int, table int, cells array<long>"))
    members = looks.withColumn("cell", F.col("cells")[0]).drop("cells")
    met = _met(members, looks.withColumn("cell", F.explode("cells")).drop("cells"), keys)
    apart, rows = met.where("crowd < 0 or crowd != leader"), usable.select("id", "vector", "length")

    def links(looking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        a = b = np.empty(0, np.int64)
        for one, other in _linked(looking, members, least):
            ids = looking["id"].to_numpy()[one], members["id"].to_numpy()[other]
            a, b = _stars(np.concatenate([a, ids[0]]), np.concatenate([b, ids[1]]))
        return pd.DataFrame({"a": a, "b": b})

    found = _compared(members, apart, keys, rows, sizes, links, "a long, b long")
    certain = met.where("crowd >= 0 and crowd = leader").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_groups(found.union(certain))
    groups = groups.union(groups.select("first", "first").distinct())  # a group's least id has no row of its own

    members = usable.join(groups, "id").select("id", "leader", F.col("first").alias("component"))
    met = _met(members, members, ["component"])

    def counted(looking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(len(looking), np.int64)
        for one, _ in _linked(looking, members, least):
            np.add.at(n, one, 1)
        return pd.DataFrame({"id": looking["id"], "n_links": n})

    found = _compared(members, met.where("crowd < 0 or crowd != leader"), ["component"], rows, sizes, counted, "id long, n_links long")
    certain = met.where("crowd >= 0 and crowd = leader").select("id", (F.col("n") - 1).alias("n_links"))
    counts = found.union(certain).groupBy("id").agg(F.sum("n_links").alias("n_links"))
    result = vectors.select("id").join(groups.withColumnRenamed("first", "component_id"), "id", "left").join(counts, "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_embeddings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among the stored embeddings of each label.

    Every row has a result; a vector that cannot be compared is its own group.
    """
    table = read_table(spark, tables_dir, "embeddings")
    usable = finite_vectors(table, "vec_id", "embedding", label=F.col("label"))
    found = near_duplicate_vectors(usable)
    rows = table.select("vec_id").join(found.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
    )
