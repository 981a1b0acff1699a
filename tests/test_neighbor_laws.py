"""Neighbour jobs against brute-force numpy versions on the small tables."""

from __future__ import annotations

import numpy as np

from conftest import data_dir, spark_to_pandas
from tablewright.plans import models


def _complete(spark, folder, cols):
    raw = spark.read.parquet(f"{data_dir(folder)}/loan_applications.parquet").toPandas()
    x = raw[cols].astype(float).replace([np.inf, -np.inf], np.nan)
    keep = x.notna().all(axis=1)
    return raw.loc[keep, ["application_id", "loaded_at"]].reset_index(drop=True), x[keep].to_numpy()


def _lof_brute(x, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    kd = np.sort(d, axis=1)[:, k - 1]
    neigh = [np.flatnonzero(d[i] <= kd[i]) for i in range(len(x))]
    lrd = np.array([1.0 / (np.mean(np.maximum(kd[nb], d[i, nb])) + 1e-10) for i, nb in enumerate(neigh)])
    return np.array([np.mean(lrd[nb]) / lrd[i] for i, nb in enumerate(neigh)])


def test_lof_matches_brute_force(spark):
    folder = "sf0.001"
    ids, x = _complete(spark, folder, models.LOF_FEATURES)
    expected = _lof_brute(x, 20)
    out = spark_to_pandas(models.lof_flags(spark, data_dir(folder)))
    assert len(out) == len(ids)
    got = np.sort(out["lof"].astype(float).values)
    assert np.allclose(got, np.sort(expected), rtol=1e-6)
    cut = np.quantile(expected, 0.95)
    assert int(out["flagged"].sum()) == int((expected > cut).sum())


def _dbscan_brute(x, eps, min_samples):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    core = (d <= eps).sum(axis=1) >= min_samples
    label = -np.ones(len(x), dtype=int)
    cid = 0
    for i in np.flatnonzero(core):
        if label[i] >= 0:
            continue
        stack = [i]
        label[i] = cid
        while stack:
            j = stack.pop()
            for nb in np.flatnonzero((d[j] <= eps) & core & (label < 0)):
                label[nb] = cid
                stack.append(nb)
        cid += 1
    return core, label, d


def test_dbscan_partition_matches_brute_force(spark):
    folder = "sf0.001"
    ids, x = _complete(spark, folder, models.DBSCAN_FEATURES)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    core, label, d = _dbscan_brute(z, 0.5, 5)
    out = spark_to_pandas(models.dbscan_clusters(spark, data_dir(folder)))
    assert len(out) == len(ids)
    out = out.astype({"application_id": "int64"})
    out["loaded_at"] = out["loaded_at"].astype("datetime64[ns]")
    merged = ids.assign(core=core, ref=label).merge(out, on=["application_id", "loaded_at"])
    merged = merged.drop_duplicates(subset=["application_id", "loaded_at"])
    assert (merged["core"] == merged["is_core"].astype(bool)).all()
    cores = merged[merged["core"]]
    # the same partition of core points, whatever the numbering
    pairs = cores.groupby("ref")["cluster"].nunique()
    assert (pairs == 1).all()
    assert cores.groupby("cluster")["ref"].nunique().max() == 1
    noise = merged[~merged["core"]]
    # a non-core point is noise exactly when no core point lies within eps
    idx = {(a, b): i for i, (a, b) in enumerate(zip(ids["application_id"], ids["loaded_at"]))}
    for _, r in noise.iterrows():
        i = idx[(r["application_id"], r["loaded_at"])]
        near_core = bool(((d[i] <= 0.5) & core).any())
        assert (r["cluster"] != -1) == near_core


def test_knn_impute_matches_brute_force(spark):
    folder = "sf0.001"
    out = spark_to_pandas(models.knn_impute_numeric(spark, data_dir(folder)))
    raw = spark.read.parquet(f"{data_dir(folder)}/loan_applications.parquet").toPandas()
    feats = models.IMPUTE_FEATURES
    x = raw[feats].astype(float).replace([np.inf, -np.inf], np.nan).to_numpy()
    keys = list(zip(raw["application_id"], raw["loaded_at"]))
    n, nf = x.shape
    res = x.copy()
    for r in range(n):
        miss = np.flatnonzero(np.isnan(x[r]))
        if not len(miss):
            continue
        both = ~np.isnan(x[r]) & ~np.isnan(x)
        p = both.sum(axis=1)
        diff = np.where(both, x - x[r], 0.0)
        d = np.sqrt(nf / np.maximum(p, 1) * (diff ** 2).sum(axis=1))
        d[p == 0] = np.inf
        d[r] = np.inf
        for c in miss:
            ok = np.flatnonzero(~np.isnan(x[:, c]) & np.isfinite(d))
            ok = sorted(ok, key=lambda s: (d[s], keys[s]))[:5]
            res[r, c] = np.mean(x[ok, c]) if ok else np.nan
    got = out.sort_values(["application_id", "loaded_at", *feats]).reset_index(drop=True)
    exp = raw[["application_id", "loaded_at"]].assign(**{c: res[:, i] for i, c in enumerate(feats)}) \
        .sort_values(["application_id", "loaded_at", *feats]).reset_index(drop=True)
    for c in feats:
        a, b = got[c].astype(float).values, exp[c].astype(float).values
        assert ((np.isnan(a) & np.isnan(b)) | np.isclose(a, b, rtol=1e-9, atol=1e-9)).all(), c


def test_requests_take_the_majority_of_their_neighbours(spark):
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    from tablewright.operators import ml
    from tablewright.sources.tables import applications
    folder = data_dir("sf0.001")
    out = spark_to_pandas(models.knn_classify_requests(spark, folder))
    labelled = applications(spark, folder).where("defaulted is not null")
    prep = PipelineModel(ml.fit_preprocessing(labelled, [f for f in models.SERVING_FEATURES if f in models.NUMERIC],
                                              [f for f in models.SERVING_FEATURES if f in models.CATEGORICAL]).stages)
    known = prep.transform(labelled).select(vector_to_array("features").alias("x"), "defaulted").toPandas()
    asked = prep.transform(spark.read.parquet(f"{folder}/score_requests.parquet")).select(
        "request_id", vector_to_array("features").alias("x")).toPandas()
    assert len(out) == len(asked)
    share = dict(zip(out["request_id"], out["share_of_defaults"]))
    x, y, checked = np.stack(known["x"]), known["defaulted"].to_numpy(float), 0
    for i, q in zip(asked["request_id"], asked["x"]):
        d = ((x - q) ** 2).sum(axis=1)
        near = np.argsort(d, kind="stable")[:6]
        if d[near[5]] - d[near[4]] > 1e-9:  # no tie at the edge
            assert abs(share[i] - y[near[:5]].mean()) < 1e-9
            checked += 1
    assert checked > len(asked) / 2
