"""Jobs without reference SQL, checked against brute-force pandas versions
or the laws they must satisfy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir, spark_to_pandas
from tablewright.operators.impute import column_modes
from tablewright.operators.stats import quantiles
from tablewright.plans import cleaning


def _raw(spark, folder):
    return spark.read.parquet(f"{data_dir(folder)}/loan_applications.parquet")


def test_numeric_mode_ties_go_to_the_smaller_number(spark):
    df = spark.createDataFrame([(10, "b"), (9, "a"), (None, None)], "n int, t string")
    assert column_modes(df, ["n", "t"]) == {"n": "9", "t": "a"}


def test_quantiles_with_one_frequent_value(spark):
    """90 % equal values, and a group without a name."""
    values = [5.0] * 9000 + [float(i) for i in range(1000)]
    df = spark.createDataFrame([(None if i % 2 else "g", v) for i, v in enumerate(values)], "g string, v double")
    both = quantiles(df, ["v"], [0.0, 0.04, 0.5, 0.97, 1.0]).first().q
    assert both == pytest.approx(list(np.quantile(values, [0.0, 0.04, 0.5, 0.97, 1.0])))
    for row in quantiles(df, ["v"], [0.33, 0.951], by=["g"]).collect():
        own = [v for i, v in enumerate(values) if (i % 2 == 1) == (row.g is None)]
        assert row.q == pytest.approx(list(np.quantile(own, [0.33, 0.951])))


def test_sample_rows_laws(spark):
    folder = "sf0.001"
    n = 300
    a = cleaning.sample_rows(spark, data_dir(folder), n=n, seed=42)
    b = cleaning.sample_rows(spark, data_dir(folder), n=n, seed=42)
    assert a.count() == n
    assert a.exceptAll(b).count() == 0
    # a sub-multiset of the input
    assert a.exceptAll(_raw(spark, folder)).count() == 0
    everything = cleaning.sample_rows(spark, data_dir(folder), n=10**7, seed=1)
    assert everything.count() == _raw(spark, folder).count()


def test_sample_rows_is_uniform(spark):
    folder = "sf0.01"
    raw_n = _raw(spark, folder).count()
    hits = pd.Series(0, index=range(10))
    for seed in range(4):
        s = cleaning.sample_rows(spark, data_dir(folder), n=raw_n // 2, seed=seed)
        counts = s.groupBy((s.application_id % 10).alias("b")).count().toPandas()
        for _, r in counts.iterrows():
            hits[int(r["b"])] += r["count"]
    share = hits / hits.sum()
    assert share.min() > 0.07 and share.max() < 0.13


def test_latest_records_rerun_adds_nothing(spark):
    folder = "odd"
    out = cleaning.latest_application_records(spark, data_dir(folder))
    ids = _raw(spark, folder).select("application_id").distinct().count()
    assert out.count() == ids
    assert out.select("application_id").distinct().count() == ids


def test_removed_plus_kept_is_input(spark):
    folder = "odd"
    removed = cleaning.rows_removed_by_dedup(spark, data_dir(folder)).count()
    raw = _raw(spark, folder)
    assert removed + raw.select("application_id").distinct().count() == raw.count()
