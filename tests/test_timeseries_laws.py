"""Time-series jobs without reference SQL: known-answer and law checks on
small series built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from conftest import spark_to_pandas
from tablewright.functions import adf as adf_math
from tablewright.operators import timeseries as ts


def _readings(spark, series: dict[str, list[float]]):
    rows = []
    rid = 0
    start = dt.datetime(2024, 1, 1)
    for key, values in series.items():
        for i, v in enumerate(values):
            rid += 1
            day = start + dt.timedelta(days=i)
            rows.append((rid, key, "m", day, v, "u", "batch", day + dt.timedelta(hours=1)))
    return spark.createDataFrame(rows, "reading_id long, series_key string, metric string, "
                                       "reading_date timestamp_ntz, value double, unit string, "
                                       "source string, ingested_at timestamp_ntz")


def test_adf_separates_noise_from_random_walk():
    rng = np.random.default_rng(7)
    noise = rng.normal(size=400)
    walk = np.cumsum(rng.normal(size=400))
    assert adf_math.adfuller(noise)["p_value"] < 0.01
    assert adf_math.adfuller(walk)["p_value"] > 0.05
    crit = adf_math.mackinnon_crit(10_000)
    assert abs(crit["crit_5"] - (-2.8618)) < 1e-3


def test_adf_statistic_matches_direct_least_squares():
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(size=120)) * 0.3 + rng.normal(size=120)
    res = adf_math.adfuller(y)
    p = res["lag"]
    dy = np.diff(y)
    rows = len(dy) - p
    x = np.column_stack([np.ones(rows), y[p:-1]] + [dy[p - i:len(dy) - i] for i in range(1, p + 1)])
    beta, *_ = np.linalg.lstsq(x, dy[p:], rcond=None)
    resid = dy[p:] - x @ beta
    se = math.sqrt(resid @ resid / (rows - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1])
    assert abs(res["statistic"] - beta[1] / se) < 1e-9
    assert res["n_used"] == rows


def test_forecast_extends_a_line(spark):
    line = [10.0 + 2.0 * i for i in range(120)]
    s = ts.series(_readings(spark, {"line:a": line}))
    out = spark_to_pandas(ts.forecast(s, 30, ridge=1e-6)).sort_values("ds")
    assert len(out) == 30
    expected = [10.0 + 2.0 * i for i in range(120, 150)]
    assert np.allclose(out["yhat"].astype(float).values, expected, atol=0.5)
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()
    assert out["ds"].iloc[0] == dt.datetime(2024, 1, 1) + dt.timedelta(days=120)


def test_period_of_a_weekly_cycle(spark):
    values = [math.sin(2 * math.pi * i / 7) for i in range(140)]
    s = ts.series(_readings(spark, {"weekly:a": values}))
    out = spark_to_pandas(ts.period_from_acf(ts.acf(s), s))
    assert int(out["period"].iloc[0]) == 7


def test_dickey_fuller_p_value_has_no_jump():
    """Both branches of the approximation meet, and known values hold."""
    assert abs(adf_math.mackinnon_p(-1.6101) - adf_math.mackinnon_p(-1.6099)) < 0.01
    assert math.isclose(adf_math.mackinnon_p(-0.698), 0.847, abs_tol=0.002)
    assert math.isclose(adf_math.mackinnon_p(-2.86), 0.05, abs_tol=0.002)


def test_constant_series_has_no_correlation_and_no_change_points(spark):
    s = ts.series(_readings(spark, {"flat": [0.1] * 60}))
    assert {r.acf for r in ts.acf(s).collect()} == {None}
    assert ts.change_points(s).count() == 0
