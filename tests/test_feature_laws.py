"""Derived features against pandas on the small table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from tablewright.plans import models


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_match_pandas(spark, folder):
    raw = spark.read.parquet(f"{data_dir(folder)}/loan_applications.parquet").toPandas()
    x = raw[models.NUMERIC].astype(float).replace([np.inf, -np.inf], np.nan)
    at = pd.to_datetime(raw["submitted_at"])
    table = {c: ("original", x[c]) for c in x} | {f"submitted_at_{n}": ("date", v) for n, v in {
        "year": at.dt.year, "month": at.dt.month, "day": at.dt.day, "weekday": at.dt.weekday + 1, "hour": at.dt.hour}.items()}
    table |= {f"log_{c}": ("log", np.sign(x[c]) * np.log1p(x[c].abs())) for c in x if abs(x[c].skew()) > 1}
    table |= {f"{a}_x_{b}": ("interaction", x[a] * x[b]) for i, a in enumerate(x) for b in list(x)[i + 1 :]}
    whole, kept, expected = pd.DataFrame({n: v for n, (_, v) in table.items()}), [], []
    r = whole.corr()
    for i, name in enumerate(whole):
        same = next((k for k in kept if abs(r.loc[name, k]) > 0.95), None)
        reason = "constant" if whole[name].nunique() < 2 else "correlated" if same else None
        kept += [] if reason else [name]
        expected.append((name, i + 1, table[name][0], int(whole[name].count()), reason is None, reason, same if reason == "correlated" else None))
    rows = sorted(models.engineer_features(spark, data_dir(folder)).collect(), key=lambda f: f.position)
    assert [(f.feature, f.position, f.kind, f.present, f.kept, f.reason, f.correlated_with) for f in rows] == expected
    assert np.allclose([f.mean for f in rows], whole.mean(), rtol=1e-9) and np.allclose([f.std for f in rows], whole.std(), rtol=1e-9)
    assert 5 < len(kept) < len(rows) <= 60
