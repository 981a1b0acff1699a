"""Model jobs checked by laws and brute-force numpy fits."""

from __future__ import annotations

import numpy as np

from conftest import data_dir, spark_to_pandas
from tablewright.plans import models


def _apps(spark, folder):
    return spark.read.parquet(f"{data_dir(folder)}/loan_applications.parquet").toPandas()


def _finite(pdf, cols):
    out = pdf[cols].astype(float).replace([np.inf, -np.inf], np.nan)
    return out.dropna()


def test_ols_matches_numpy(spark):
    folder = "odd"
    out = spark_to_pandas(models.ols_interest_rate(spark, data_dir(folder)))
    d = _finite(_apps(spark, folder), ["interest_rate", *models.OLS_FEATURES])
    x = np.column_stack([np.ones(len(d)), d[models.OLS_FEATURES].values])
    beta = np.linalg.lstsq(x, d["interest_rate"].values, rcond=None)[0]
    assert np.allclose(out["estimate"].astype(float).values, beta, rtol=1e-6, atol=1e-8)
    assert int(out["n"].iloc[0]) == len(d)


def test_linear_contributions_add_up(spark):
    out = spark_to_pandas(models.linear_contributions(spark, data_dir("odd")))
    # repeated input rows give identical output rows; keep one copy of each
    out = out.drop_duplicates(subset=["application_id", "loaded_at", "feature"])
    per_row = out.groupby(["application_id", "loaded_at"], dropna=False).agg(
        total=("contribution", "sum"), base=("base", "first"), prediction=("prediction", "first"))
    lhs = (per_row["base"] + per_row["total"]).astype(float).values
    assert np.allclose(lhs, per_row["prediction"].astype(float).values, atol=1e-8)


def test_stratified_split_sizes(spark):
    folder = "sf0.01"
    out = spark_to_pandas(models.stratified_split(spark, data_dir(folder)))
    n = len(out)
    test = out[out["part"] == "test"]
    assert len(test) == int(np.ceil(0.2 * n))
    for cls, group in out.groupby("defaulted"):
        t = (group["part"] == "test").sum()
        assert abs(t - 0.2 * len(group)) <= 1
        assert (group["part"] == "train").sum() >= 1
    again = spark_to_pandas(models.stratified_split(spark, data_dir(folder)))
    assert (again.sort_values(["application_id", "loaded_at", "part"])["part"].values ==
            out.sort_values(["application_id", "loaded_at", "part"])["part"].values).all()


def test_train_compare_laws(spark):
    out = spark_to_pandas(models.train_compare_models(spark, data_dir("sf0.01")))
    assert (out["rank"] == 1).sum() == 1
    assert out["roc_auc"].astype(float).max() > 0.6
    assert out["accuracy"].dropna().between(0, 1).all()
    scored = spark_to_pandas(models.batch_predict_requests(spark, data_dir("sf0.01")))
    requests = spark.read.parquet(f"{data_dir('sf0.01')}/score_requests.parquet").count()
    assert len(scored) == requests
    assert set(scored["prediction"].unique()) <= {0, 1}
    assert scored["probability"].astype(float).between(0, 1).all()
