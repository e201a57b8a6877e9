"""Clustering jobs against reference SQL, NumPy brute force and their laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from compare import assert_same, duck
from valuelens.operators import clustering as C
from valuelens.plans import segmentation as G
from valuelens.sources.tables import read_customer_metrics


@pytest.mark.parametrize(
    "job,sql",
    [
        (G.clustering_input_check_from_tables, G.CLUSTERING_INPUT_CHECK_SQL),
        (G.feature_moments_from_tables, G.FEATURE_MOMENTS_SQL),
        (G.standardized_features_from_tables, G.STANDARDIZED_FEATURES_SQL),
    ],
    ids=["input_check", "moments", "standardized"],
)
@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def _brute_force_fixed(z: np.ndarray, monetary_rank_order: np.ndarray, k: int):
    """Plain NumPy Lloyd from the fixed start, for comparison."""
    n = len(z)
    ranks = [math.floor((j + 0.5) * n / k) + 1 for j in range(k)]
    cents = np.array([z[monetary_rank_order[r - 1]] for r in ranks], dtype=float)
    prev = None
    for _ in range(300):
        d = ((z[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        if prev is not None and np.array_equal(lab, prev):
            break
        prev = lab
        for j in range(k):
            members = z[lab == j]
            if len(members):
                cents[j] = np.round(members.mean(axis=0), 9)
    return lab, cents


def _points_frame(spark, tables_dir):
    pdf = G.standardized_features_from_tables(spark, tables_dir).toPandas()
    raw = spark.read.parquet(f"{tables_dir}/customer_rfm.parquet").select("customer_id", "monetary").toPandas()
    return pdf.merge(raw, on="customer_id")


@pytest.mark.parametrize("which", ["tables_small", "tables_mid", "tables_odd"])
def test_fixed_start_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    pdf = _points_frame(spark, tables_dir).sort_values("customer_id").reset_index(drop=True)
    z = pdf[C.Z_COLUMNS].to_numpy()
    order = np.lexsort((pdf["customer_id"].to_numpy(), pdf["z_monetary"].to_numpy()))
    lab, cents = _brute_force_fixed(z, order, 5)
    got = G.kmeans_fixed_start_from_tables(spark, tables_dir).toPandas()
    merged = pdf[["customer_id"]].assign(expected=lab).merge(got, on="customer_id")
    assert len(merged) == len(pdf)
    assert (merged["expected"] == merged["cluster"]).all()
    centroids = G.kmeans_centroids_from_tables(spark, tables_dir).toPandas().sort_values("cluster")
    assert np.allclose(centroids[C.CENTROID_COLUMNS].to_numpy(), cents, atol=1e-8)
    inertia = G.kmeans_inertia_from_tables(spark, tables_dir).collect()[0]["inertia"]
    expected = sum(((z[lab == j] - cents[j]) ** 2).sum() for j in range(5))
    assert inertia == pytest.approx(expected, rel=1e-6)


def test_best_of_n_laws(spark, tables_mid):
    fit = G.kmeans_best_of_n_from_tables(spark, tables_mid).toPandas().sort_values("cluster")
    pdf = _points_frame(spark, tables_mid)
    z = pdf[C.Z_COLUMNS].to_numpy()
    cents = fit[C.CENTROID_COLUMNS].to_numpy()
    d = ((z[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    lab = d.argmin(axis=1)
    assert fit["size"].sum() == len(z) and (fit["size"] > 0).all()
    assert list(np.bincount(lab, minlength=5)) == list(fit["size"])
    for j in range(5):
        assert np.allclose(z[lab == j].mean(axis=0), cents[j], atol=1e-6)
    assert fit["inertia"].iloc[0] == pytest.approx(d.min(axis=1).sum(), rel=1e-6)


def _silhouette(x: np.ndarray, lab: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_small_fixture(spark):
    pts = pd.DataFrame({"customer_id": [1, 2, 3, 4], "z_recency": [0.0, 1.0, 4.0, 5.0],
                        "z_frequency": 0.0, "z_monetary": 0.0})
    frame = spark.createDataFrame(pts)
    sil = C.sample_silhouettes(frame, {"f": [[0.5, 0.0, 0.0], [4.5, 0.0, 0.0]]})
    assert sil["f"] == pytest.approx(0.746032, abs=1e-6)


def test_silhouette_matches_brute_force(spark, tables_small):
    pdf = _points_frame(spark, tables_small)
    got = G.silhouette_score_from_tables(spark, tables_small).collect()[0]["silhouette"]
    lab = G.kmeans_fixed_start_from_tables(spark, tables_small).toPandas()
    merged = pdf.merge(lab, on="customer_id")
    assert got == pytest.approx(_silhouette(merged[C.Z_COLUMNS].to_numpy(), merged["cluster"].to_numpy()), abs=1e-9)


def test_pca_matches_numpy(spark, tables_mid):
    got = G.pca_projection_from_tables(spark, tables_mid).toPandas()
    pdf = _points_frame(spark, tables_mid).merge(got, on="customer_id")
    z = pdf[C.Z_COLUMNS].to_numpy()
    values, vectors = np.linalg.eigh(np.cov(z.T, bias=True))
    comps = vectors[:, np.argsort(-values)[:2]].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    assert np.allclose(pdf[["pc1", "pc2"]].to_numpy(), z @ comps.T, atol=1e-6)


def test_segment_names_follow_spend(spark, tmp_path):
    # five tight pairs; names follow spend alone
    rows = [(1, 300, 20, 10000.0), (2, 302, 20, 10020.0), (3, 10, 15, 7000.0), (4, 12, 15, 7020.0),
            (5, 150, 10, 4000.0), (6, 152, 10, 4020.0), (7, 5, 4, 1500.0), (8, 7, 4, 1520.0),
            (9, 400, 1, 100.0), (10, 402, 1, 120.0)]
    metrics = spark.createDataFrame(rows, "customer_id bigint, recency_days int, frequency bigint, monetary double")
    names = dict(enumerate(C.DEFAULT_SEGMENT_NAMES, start=1))
    result = G.segment_customers(metrics, names, diagnostics=False)
    seg = {r["customer_id"]: r["segment"] for r in result.segments.collect()}
    assert seg[1] == seg[2] == "Champions"
    assert seg[3] == seg[4] == "Loyal Customers"
    assert seg[5] == seg[6] == "Potential Loyalists"
    assert seg[7] == seg[8] == "At-Risk"
    assert seg[9] == seg[10] == "Lost"
    profile = {r["segment"]: r["revenue_pct"] for r in result.profile.collect()}
    assert profile == {"Champions": 44.2, "Loyal Customers": 30.9, "Potential Loyalists": 17.7,
                       "At-Risk": 6.7, "Lost": 0.5}


def test_segmentation_laws_and_written_file(spark, tables_small):
    seg = G.kmeans_segmentation_from_tables(spark, tables_small).toPandas()
    back = G.segments_csv_roundtrip_from_tables(spark, tables_small).toPandas()
    key = ["customer_id"]
    assert seg.sort_values(key).reset_index(drop=True).equals(back.sort_values(key).reset_index(drop=True))
    pts = _points_frame(spark, tables_small).merge(seg[["customer_id", "cluster", "segment"]], on="customer_id")
    z = pts[C.Z_COLUMNS].to_numpy()
    lab = pts["cluster"].to_numpy()
    assert sorted(set(lab)) == [0, 1, 2, 3, 4]
    cents = np.array([z[lab == j].mean(axis=0) for j in range(5)])
    d = ((z[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(z)), lab] <= d.min(axis=1) + 1e-9).all()
    order = sorted(range(5), key=lambda j: (-cents[j][2], j))
    names = dict(zip(order, C.DEFAULT_SEGMENT_NAMES))
    assert all(names[c] == s for c, s in zip(lab, pts["segment"]))


def test_random_starts_are_distinct_among_repeated_points(spark):
    rows = [(i, float(i % 8 if i < 8 else 3), 0.0, 0.0) for i in range(2000)]
    points = spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, z_monetary double")
    starts = C.random_starts(points, 5, 4, 42)
    assert all(len({tuple(c) for c in start}) == 5 for start in starts.values())


def test_sizes_and_inertia_belong_to_the_centroids_at_the_round_limit(spark):
    rows = [(i, float(i * i % 97), float(i % 13), float(i % 7)) for i in range(300)]
    points = spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, z_monetary double")
    fit = C.lloyd(points, C.random_starts(points, 5, 1, 1), max_rounds=2)[0]
    sizes = {r["cluster"]: r["count"] for r in C.assign(points, fit.centroids).groupBy("cluster").count().collect()}
    assert [sizes.get(j, 0) for j in range(5)] == fit.sizes


def test_random_starts_of_all_k_share_their_passes(spark, tables_small, monkeypatch):
    passes, one_pass = [], C._round_stats
    monkeypatch.setattr(C, "_round_stats", lambda *args, **options: passes.append(1) or one_pass(*args, **options))
    points = G.prepare_points(read_customer_metrics(spark, tables_small))
    fits = G.best_of_starts(points, [2, 3, 6], 3)
    shared = len(passes)
    alone = {k: G.best_of_starts(points, [k], 3)[k] for k in fits}
    assert shared < len(passes) - shared
    assert {k: fit.sizes for k, fit in fits.items()} == {k: fit.sizes for k, fit in alone.items()}


def test_points_that_lie_together_count_like_single_ones(spark):
    x = np.random.default_rng(1).normal(size=(5000, 3)).round(1)
    x = x[np.lexsort(x.T)]
    points = spark.createDataFrame(pd.DataFrame(x, columns=C.Z_COLUMNS))
    models = {k: x[:: 4900 // k][:k].tolist() for k in (1, 4)}
    for k, stats in C._round_stats(points, models, C.Z_COLUMNS).items():
        d = ((x[:, None, :] - np.array(models[k])[None]) ** 2).sum(axis=2)
        assert [stats[j][0] for j in range(k)] == np.bincount(d.argmin(axis=1), minlength=k).tolist()
        assert sum(d2 for _, _, d2 in stats.values()) == pytest.approx(d.min(axis=1).sum())


def test_no_kept_customer_gives_empty_segments(spark, tables_small):
    metrics = read_customer_metrics(spark, tables_small).limit(0)
    points = G.prepare_points(metrics)
    segments = G.named_segments(points, G.fixed_clustering(points, [5]).get(5), {1: "Champions"})
    assert segments.count() == 0
    assert G.segment_profile(segments).count() == 0
    assert G.pca_table(segments).count() == 0


def test_elbow_curve_values(spark, tables_small):
    curve = {r.k: r for r in G.elbow_curve_from_tables(spark, tables_small).collect()}
    assert sorted(curve) == list(range(2, 11))
    points = G.standardized_features_from_tables(spark, tables_small).toPandas().set_index("customer_id")
    for k in (2, 7):
        cluster = G.kmeans_fixed_start_from_tables(spark, tables_small, k).toPandas().set_index("customer_id")["cluster"]
        label = cluster.loc[points.index].to_numpy()
        x = points.to_numpy()
        inertia = sum(((x[label == c] - x[label == c].mean(axis=0)) ** 2).sum() for c in set(label))
        assert np.isclose(curve[k].inertia, inertia) and np.isclose(curve[k].silhouette, _silhouette(x, label))


def test_elbow_curve_without_customers(spark, tmp_path):
    schema = "customer_id long, last_order_date timestamp_ntz, recency_days int, frequency long, monetary double"
    spark.createDataFrame([(1, None, None, 1, 2.0)], schema).write.parquet(str(tmp_path / "customer_rfm.parquet"))
    rows = G.elbow_curve_from_tables(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [(k, 0.0, None) for k in range(2, 11)]
