"""Uploads profiled, users' SQL checked, back-tests and feature effects: small cases built here."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from tablewright.operators import timeseries
from tablewright.plans import insights
from tablewright.sources import user_sql


@pytest.mark.parametrize("text,fine", [
    ("select 1", True), (" WITH a AS (SELECT 1) SELECT * FROM a", True), ("SELECT update_no FROM t", True),
    ("SELECT 'Drop'", False), ("DELETE FROM t", False), ("", False), ("EXPLAIN SELECT 1", False)])
def test_only_reading_sql_is_accepted(text, fine):
    assert (user_sql.refusal(text) is None) == fine


def test_backtest_sees_earlier_readings_only(spark):
    def series(late):
        day = datetime.datetime(2024, 1, 1)
        rows = [("a", day + datetime.timedelta(days=i), float(i) if i < 70 else late, i, 100) for i in range(100)]
        rows.append(("b", day, 1.0, 0, 1))
        df = spark.createDataFrame(rows, "series_key string, reading_date timestamp_ntz, y double, t int, n long")
        return {r["series_key"]: r for r in timeseries.forecast_backtest(df).collect()}

    one, two = series(0.0), series(10.0)
    assert (one["a"]["n_train"], one["a"]["n_test"]) == (70, 30)
    # readings ten higher lie ten nearer to a forecast far above them
    assert abs(one["a"]["mae"] - two["a"]["mae"] - 10) < 1e-6
    assert one["b"]["mae"] is None and one["b"]["train_end"] is None


def test_distributions_cover_every_column(spark):
    df = spark.createDataFrame([(float(i), i % 4, None) for i in range(100)], "x double, n int, gap double")
    bins, boxes = insights.distributions(df, ["x", "n", "gap"])
    counts = {r["column_name"]: r["n"] for r in bins.groupBy("column_name").agg(F.sum("count").alias("n")).collect()}
    assert counts == {"x": 100, "n": 100}
    figures = {r["column_name"]: (r["min"], r["median"], r["max"]) for r in boxes.collect()}
    assert figures == {"x": (0.0, 49.5, 99.0), "n": (0.0, 1.5, 3.0)}
