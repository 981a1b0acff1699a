"""Analysis jobs checked against brute-force numpy versions."""

from __future__ import annotations

import numpy as np

from conftest import data_dir, spark_to_pandas
from tablewright.plans import analysis
from tablewright.sources.tables import APPLICATION_NUMERIC


def test_pca_matches_numpy(spark):
    folder = "odd"
    out = spark_to_pandas(analysis.pca_explained_variance(spark, data_dir(folder)))
    raw = spark.read.parquet(f"{data_dir(folder)}/loan_applications.parquet") \
        .select(*APPLICATION_NUMERIC).toPandas().astype(float)
    raw = raw.replace([np.inf, -np.inf], np.nan).dropna()
    z = (raw - raw.mean()) / raw.std(ddof=0)
    eig = np.sort(np.linalg.eigvalsh(np.cov(z.values.T, ddof=0)))[::-1]
    ratios = eig / eig.sum()
    assert np.allclose(out["explained_ratio"].astype(float).values, ratios, atol=1e-9)
    assert abs(float(out["cumulative_ratio"].iloc[-1]) - 1.0) < 1e-9
