"""A stored segment model against the tables of its fit."""

from __future__ import annotations

import numpy as np

from valuelens.operators.clustering import FEATURES
from valuelens.plans import segment_model as M
from valuelens.plans import segmentation


def test_customers_are_placed_from_the_stored_model(spark, tables_small):
    found = M.current_customer_segments_from_tables(spark, tables_small).toPandas()
    moments = segmentation.feature_moments_from_tables(spark, tables_small).toPandas().set_index("feature").loc[FEATURES]
    centroids = segmentation.kmeans_centroids_from_tables(spark, tables_small).toPandas().sort_values("cluster")
    named = segmentation.customer_segments_from_tables(spark, tables_small).toPandas()
    points = (found[FEATURES].to_numpy(float) - moments["mean"].to_numpy()) / moments["std"].to_numpy()
    apart = ((points[:, None] - centroids[["c_recency", "c_frequency", "c_monetary"]].to_numpy()) ** 2).sum(axis=2)
    assert len(found) and (found["cluster"] == apart.argmin(axis=1)).all()
    names = dict(zip(named["cluster"], named["segment"]))
    assert (found["segment"] == found["cluster"].map(names)).all()
    before = dict(zip(named["customer_id"], named["segment"]))
    assert [before.get(c) for c in found["customer_id"]] == found["previous_segment"].where(found["previous_segment"].notna(), None).tolist()
    assert found["customer_id"].is_unique

    pairs = M.segment_refit_check_from_tables(spark, tables_small).toPandas()
    assert pairs["customers"].sum() == len(found) and np.isclose(pairs["revenue"].sum(), found["monetary"].sum())
    assert dict(pairs.groupby("stored_segment")["customers"].sum()) == dict(found["segment"].value_counts())


def test_a_segment_does_not_depend_on_others(spark, tmp_path):
    rows = [(i, i % 90, i % 7 + 1, float(i * i % 500)) for i in range(200)]
    metrics = spark.createDataFrame(rows, "customer_id long, recency_days int, frequency long, monetary double")
    names = {1: "high", 2: "middle", 3: "low"}
    M.store_model(spark, M.fit_model(metrics, names, 3), str(tmp_path / "model"))
    model = M.load_model(spark, str(tmp_path / "model"))
    together = {r.customer_id: r.segment for r in M.place_customers(metrics, model).collect()}
    apart = {r.customer_id: r.segment for i in (0, 1) for r in M.place_customers(metrics.where(f"customer_id % 2 = {i}"), model).collect()}
    assert together == apart and set(together.values()) == set(names.values())
    # the same rows give the same model again
    assert all(r.stored_segment == r.refit_segment for r in M.refit_comparison(M.place_customers(metrics, model), names, 3).collect())


def test_no_customers_no_model(spark, tmp_path):
    none = spark.createDataFrame([(1, None, 1, 2.0)], "customer_id long, recency_days int, frequency long, monetary double")
    M.store_model(spark, M.fit_model(none, {1: "all"}, 1), str(tmp_path / "model"))
    model = M.load_model(spark, str(tmp_path / "model"))
    assert model is None and M.place_customers(none, model).count() == 0
