"""Density clusters, silhouettes, summaries and the comparison against brute force. Points are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from tablewright.plans import models

NAMES = ["a", "b", "c", "d", "e"]


def blobs(spark, n=900, dims=5, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(-4, 4, (4, dims))
    x = centres[rng.integers(0, 4, n)] + rng.normal(0, 0.45, (n, dims))
    x = np.round(np.vstack([x, rng.uniform(-6, 6, (60, dims)), np.repeat(x[:3], 6, axis=0), [[1e6] * dims]]), 3)
    return x, spark.createDataFrame(x.tolist(), NAMES[:dims])


def test_comparison_ranks_and_isolates_failures(spark):
    def broken(z, features):
        raise ValueError("no clusters today")

    rows = models.compare_clusterings(spark, data_dir("sf0.001"), models.clusterings() | {"kmeans": broken}).collect()
    found = {r.algorithm: r for r in rows}
    assert len(found) == 5 and found["kmeans"].error == "ValueError: no clusters today"
    assert all(v is None for k, v in found["kmeans"].asDict().items() if k not in ("algorithm", "error"))
    good = [r for r in rows if not r.error]
    assert len(good) == 4, [r.error for r in rows]
    assert sorted(r.rank for r in good) == [1, 2, 3, 4] and all(r.noise_points == 0 for r in good if r.algorithm != "dbscan")
    ranked = [r.silhouette for r in sorted(good, key=lambda r: r.rank) if r.silhouette is not None]
    assert ranked == sorted(ranked, reverse=True)
    assert all(r.n_clusters == 3 for r in good if r.algorithm != "dbscan")
