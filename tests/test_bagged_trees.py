"""Forests scored on folds: how a tree is shared out doesn't change it, and smaller forests are part of larger ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from conftest import data_dir
from tablewright.operators import ml
from tablewright.plans import models


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows: the label says on which side of the middle two numbers differ, one row in ten is wrong."""
    rng = np.random.default_rng(3)
    x = rng.random((1500, 4))
    x[:, 3] = x[:, 3] > 0.7
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)) != (rng.random(1500) < 0.1)
    return spark.createDataFrame([(*map(float, r), "ab"[int(r[3])], int(v)) for r, v in zip(x, y)],
                                 "a double, b double, c double, d double, kind string, y int").cache()


@pytest.fixture(scope="module")
def parts(planted):
    ready = planted.rdd.map(lambda r: (Vectors.dense(r[:4]), float(r["y"]), r["c"])).toDF(["features", "label", "c"]).cache()
    return [(ready.where(F.col("c") > cut), ready.where(F.col("c") <= cut)) for cut in (0.3, 0.4)]


@pytest.fixture
def no_fit(monkeypatch):
    def fit(*_):
        raise AssertionError("this forest would be held by Spark's driver")

    monkeypatch.setattr(RandomForestClassifier, "fit", fit)


def test_grid_search_holds_no_forest_on_the_driver(planted, no_fit):
    split = ml.stratified_split(planted, "y")
    rows = ml.grid_search_forest(split.where("part = 'train'"), split.where("part = 'test'"), "y", ["a", "b", "c"], ["kind"],
                                 trees=(5, 10), depths=(None, 2))
    assert [(r["n_trees"], r["max_depth"]) for r in rows] == [(5, None), (5, 2), (10, None), (10, 2)]
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["cv_accuracy"] == max(r["cv_accuracy"] for r in rows) > 0.75
    assert best[0]["test_accuracy"] > 0.75 and all(r["test_accuracy"] is None for r in rows if not r["best"])


def test_trials_share_their_folds(spark, no_fit):
    rows = models.tune_bayesian(spark, data_dir("sf0.001"), trials=2).collect()
    assert [r["trial"] for r in rows] == [1, 2] and sum(r["best"] for r in rows) == 1
    assert all(0.5 < r["cv_accuracy"] <= 1 for r in rows)


def test_cross_validation_scores_forests_in_tasks(planted, no_fit):
    forest = RandomForestClassifier(numTrees=10, maxDepth=8, seed=1)
    found = ml.cross_validate(planted, "y", ["a", "b", "c"], ["kind"], 2, candidates={"random_forest": forest})
    assert found[0]["folds"] == 2 and found[0]["mean_accuracy"] > 0.75
