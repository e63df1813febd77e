"""k-means buyer segments: every buyer sits with its nearest centre."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from shoplytics.plans import customers, segmentation
from shoplytics.sources.tables import read_raw


def test_segments_assign_nearest_centre(spark, data_root):
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"))
    metrics = customers.customer_metrics(raw.orders, raw.items)
    result = segmentation.customer_kmeans_segments(metrics, k=4, seed=7)
    rows = result.collect()
    buyers = metrics.where(F.col("days_inactive").isNotNull()).count()
    assert len(rows) == buyers
    assert {r["segment"] for r in rows} == {1, 2, 3, 4}
    # Mean net revenue must fall with the segment number.
    means = {s: np.mean([r["net_revenue"] for r in rows if r["segment"] == s]) for s in range(1, 5)}
    assert means[1] >= means[2] >= means[3] >= means[4]
    # Brute force: each buyer's distance is its distance to the closest centre.
    feats = segmentation.rfm_features(metrics).toPandas()
    x = feats[list(segmentation.FEATURES)].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    by_user = {r["user_id"]: r for r in rows}
    per_segment = {}
    for uid, vec in zip(feats["user_id"], z):
        per_segment.setdefault(by_user[uid]["segment"], []).append(vec)
    centres = {s: np.mean(v, axis=0) for s, v in per_segment.items()}
    for uid, vec in zip(feats["user_id"], z):
        nearest = min(np.linalg.norm(vec - c) for c in centres.values())
        assert by_user[uid]["distance"] <= nearest + 1e-6 or abs(by_user[uid]["distance"] - nearest) < 1e-6


def test_segments_do_not_depend_on_partitions(spark, data_root):
    raw = read_raw(spark, os.path.join(data_root, "sf0.01"))
    metrics = customers.customer_metrics(raw.orders, raw.items)
    one, other = (
        {r["user_id"]: r["segment"] for r in segmentation.customer_kmeans_segments(metrics.repartition(n)).collect()}
        for n in (2, 7)
    )
    assert sum(one[u] != other[u] for u in one) <= 0.01 * len(one)
    assert segmentation.customer_kmeans_segments(metrics.limit(0)).collect() == []
