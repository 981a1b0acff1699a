"""Shape transforms against direct Python computations on the same column."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

from conftest import data_dir, spark_to_pandas
from tablewright.plans import cleaning

COLS = ["income", "loan_amount", "dti_ratio"]


def _filled(spark, folder):
    raw = spark.read.parquet(f"{data_dir(folder)}/loan_applications.parquet").select(
        "application_id", "loaded_at", *COLS).toPandas()
    for c in COLS:
        v = raw[c].astype(float).replace([np.inf, -np.inf], np.nan)
        raw[c] = v.fillna(v.median())
    return raw


def test_quantile_normal_matches_python(spark):
    folder = "sf0.001"
    out = spark_to_pandas(cleaning.quantile_normal_transform(spark, data_dir(folder)))
    raw = _filled(spark, folder)
    nd = NormalDist()
    for c in COLS:
        x = raw[c].values
        n = len(x)
        s = np.sort(x)
        below = np.searchsorted(s, x, side="left")
        at_most = np.searchsorted(s, x, side="right")
        z = np.clip([nd.inv_cdf((b + a) / (2 * n)) for b, a in zip(below, at_most)], -5.1993, 5.1993)
        exp = pd.Series(z).sort_values().values
        got = out[c].astype(float).sort_values().values
        assert np.allclose(got, exp, atol=1e-6)


def _yj(x, lam):
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _llf(x, lam):
    psi = _yj(x, lam)
    return -len(x) / 2 * math.log(psi.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_yeo_johnson_lambda_is_a_maximum(spark):
    folder = "sf0.001"
    out = spark_to_pandas(cleaning.yeo_johnson_transform(spark, data_dir(folder)))
    raw = _filled(spark, folder)
    for c in COLS:
        lam = float(out[f"{c}_lambda"].iloc[0])
        x = raw[c].values
        best = _llf(x, lam)
        for d in (-0.01, 0.01):
            assert _llf(x, lam + d) <= best + 1e-6
        z = out[c].astype(float).values
        assert abs(z.mean()) < 1e-6 and abs(z.std() - 1) < 1e-6
