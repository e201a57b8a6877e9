"""Vector operators against brute force on small rows made for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from valuelens.llm.centroids import assign, choose_pivots, cluster_vectors, clustered_embeddings_from_tables, pivot_table
from valuelens.llm.hard_negatives import bounded_scores, hard_negatives, spanning_tree
from valuelens.llm.lattice import STEPS, Lattice, near_duplicate_embeddings_from_tables, near_duplicate_vectors, nearest_point, probed_points
from valuelens.llm.vectors import whole_vectors

NAN = float("nan")


def test_whole_vectors_leave_out_what_cannot_be_counted(spark):
    rows = [(1, [0.5, -0.001], "kept"), (2, None, "a"), (3, [1.0, None], "b"), (4, [NAN, 1.0], "c"), (5, [1e9, 0.0], "d"), (6, [], "e"), (None, [1.0], "f")]
    table = spark.createDataFrame(rows, "key long, v array<double>, vector string")
    assert [tuple(r) for r in whole_vectors(table.select("key", "v"), "key", "v").collect()] == [(1, [128, -1])]


def test_pivot_bounds_change_no_assignment():
    random = np.random.default_rng(3)
    middles = random.integers(-200, 200, (30, 16))
    vectors = middles[random.integers(0, 30, 2000)] + random.integers(-9, 9, (2000, 16))
    centroids = np.concatenate([middles, middles[:3]])  # repeated centroids tie
    pivots = choose_pivots(centroids, 8)
    cluster, distance, compared = assign(vectors, pivot_table(vectors, pivots), centroids, pivots)
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < exact.size / 4


def _plain_clusters(vectors, starts, rounds):
    centroids = starts.copy()
    for n in range(rounds + 1):
        apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster = apart.argmin(axis=1)
        if n < rounds:
            for c in set(cluster.tolist()):
                centroids[c] = vectors[cluster == c].sum(axis=0) // (cluster == c).sum()
    return cluster, apart.min(axis=1), centroids


def test_clusters_equal_plain_k_means(spark):
    vectors = np.random.default_rng(4).integers(-300, 300, (500, 6))
    vectors[100:140] = vectors[0]
    starts = np.concatenate([vectors[:7], vectors[:1]])  # the last one stays empty
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<int>")
    found = cluster_vectors(table, starts, rounds=3, n_pivots=3).orderBy("id").toPandas()
    cluster, distance, centroids = _plain_clusters(vectors, starts, 3)
    assert (found["cluster"] == cluster).all() and (found["distance"] == distance).all()
    assert set(found["inertia"]) == {distance.sum()}
    for c, own in found.groupby("cluster"):
        assert set(own["cluster_inertia"]) == {own["distance"].sum()} and list(own["centroid"].iloc[0]) == centroids[c].tolist()


def test_clustered_embeddings(spark, scratch_dir):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 64))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [1.0] * 63, "x"), (902, [NAN] * 64, None)]
    schema = "vec_id long, embedding array<double>, cluster string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/clusters/embeddings.parquet")
    found = clustered_embeddings_from_tables(spark, f"{scratch_dir}/clusters").orderBy("vec_id").toPandas()
    whole = np.floor(vectors * 256).astype(np.int64)
    first = sorted(range(300), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    cluster, distance, centroids = _plain_clusters(whole, whole[first], 5)
    assert found["vec_id"].tolist() == list(range(300))
    assert (found["cluster"] == cluster).all() and (found["distance"] == distance).all()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert found["centroid_sha256"].tolist() == [digests[c] for c in cluster]
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    assert clustered_embeddings_from_tables(spark, f"{scratch_dir}/none").count() == 0


def test_lattice_points_are_nearest():
    points = np.random.default_rng(6).normal(size=(300, 8)) * 2
    own = nearest_point(points)
    assert np.allclose(nearest_point(own), own) and ((points - own) ** 2).sum(axis=1).max() <= 1
    around = own[:, None] + STEPS
    assert len(np.unique(STEPS, axis=0)) == 241 and np.allclose(nearest_point(around), around)
    cost = ((around - points[:, None]) ** 2).sum(axis=2)
    assert (cost.argmin(axis=1) == 0).all()
    probed = ((probed_points(points, 9) - points[:, None]) ** 2).sum(axis=2)
    assert np.allclose(probed, np.sort(cost, axis=1)[:, :9])


@pytest.fixture
def many_tasks(spark):
    """Keep small shuffles apart, so keys must really meet in one task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _copies(random, base, cosine, n):
    """``n`` unit vectors at the given cosine to ``base``."""
    aside = random.normal(size=(n, len(base)))
    aside -= (aside @ base)[:, None] * base
    return cosine * base + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1)[:, None]


def test_near_duplicate_vectors_equal_brute_force(spark, many_tasks):
    random = np.random.default_rng(7)
    bases = random.normal(size=(400, 64))
    bases /= np.linalg.norm(bases, axis=1)[:, None]
    crowd = _copies(random, bases[0], 0.99, 500)
    pairs = np.concatenate([_copies(random, b, c, 1) for b, c in zip(bases[1:], np.linspace(0.9, 1, 399))])
    vectors = np.concatenate([bases, crowd, crowd[:50], pairs]) * random.uniform(0.1, 50, (1349, 1))
    labels = np.where(random.uniform(size=1349) < 0.9, 1, 2)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    first = np.arange(len(near))
    while (least := np.minimum(first, np.where(near, first, len(near)).min(axis=1))).tolist() != first.tolist():
        first = least
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(vectors, labels))]
    odd = [(2000, [0.0] * 64, 1), (2001, vectors[0].tolist(), None), (2002, vectors[0, :63].tolist(), 1), (3, vectors[3].tolist(), int(labels[3]))]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>, label int")
    for sizes in (Lattice(sample=200, block=100), Lattice(sample=1, batch=300)):  # with leaders, without, in blocks
        found = near_duplicate_vectors(table, sizes=sizes).orderBy("id").toPandas()
        assert found["id"].tolist() == [*range(1349), 2000, 2001, 2002]
        assert found["component_id"].tolist() == [*first, 2000, 2001, 2002]
        assert found["n_links"].tolist() == [*near.sum(axis=1), 0, 0, 0]
        assert (found["kept"] == (found["id"] == found["component_id"])).all()
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_near_duplicate_embeddings_have_all_rows(spark, scratch_dir):
    rows = [(1, [1.0, 0.0], 1, 5), (2, [1.0, 0.1], 1, 5), (3, None, 1, 5), (4, [None, 1.0], 1, 5), (5, [1.0, 0.0], None, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n_links int").write.parquet(f"{scratch_dir}/few/embeddings.parquet")
    found = near_duplicate_embeddings_from_tables(spark, f"{scratch_dir}/few").orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True)]


def test_tree_bounds_save_scores():
    random = np.random.default_rng(8)
    middles = random.integers(-200, 200, (5, 16))
    points, data = (middles[random.integers(0, 5, n)] + random.integers(-3, 4, (n, 16)) for n in (60, 900))
    order, parent, edge = spanning_tree(points)
    assert sorted(order) == list(range(60)) and (parent < np.arange(60)).all()
    assert np.allclose(edge[1:], np.linalg.norm(points[order][1:] - points[order][parent[1:]], axis=1))
    anchors = pd.DataFrame({"id": order, "vector": list(points[order]), "place": range(60), "parent": parent, "edge": edge})
    found = pd.DataFrame({"id": range(900), "vector": list(data)})
    scored = 0
    for anchor, ids, scores in bounded_scores(anchors, found, lambda anchor, found, low, high: high >= 100_000):
        exact = data @ anchor["vector"]
        assert set(np.flatnonzero(exact >= 100_000)) <= set(ids) and (exact[ids] == scores).all() and (np.diff(scores) <= 0).all()
        scored += len(ids)
    assert scored < 60 * 900 / 2


def test_hard_negatives_equal_brute_force(spark, many_tasks):
    random = np.random.default_rng(9)
    vectors = random.integers(-4, 5, (400, 6))  # few values, so many scores tie
    vectors[200:220] = vectors[0]
    labels = random.integers(0, 3, 400)
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(vectors, labels))]
    odd = [(900, vectors[0].tolist(), None), (901, [1, 2], 1), (902, [3, 4], 2), (903, [5, 4], 1), (7, vectors[7].tolist(), int(labels[7]))]
    table = spark.createDataFrame(rows + odd, "id long, vector array<int>, label int")
    found = hard_negatives(table, table.where("id % 10 = 0 or id = 901"), 4, 6, tree=7, part=90).collect()
    wanted = {(901, 903, 1, 902, 13, 11)}
    scores = vectors @ vectors.T
    best = lambda some, anchor: sorted(some, key=lambda i: (-scores[anchor, i], i))
    for anchor in range(0, 400, 10):
        others = [i for i in range(400) if labels[i] != labels[anchor]]
        for positive in best((i for i in range(400) if i != anchor and labels[i] == labels[anchor]), anchor)[:4]:
            score = scores[anchor, positive]
            hard = [i for i in others if 30 * score <= 100 * scores[anchor, i] <= 90 * score]
            wanted |= {(anchor, positive, n, i, score, scores[anchor, i]) for n, i in enumerate(best(hard, anchor)[:6], 1)}
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0
