"""Model building on MLlib: target analysis, feature checks, stratified
splits and folds, preprocessing fitted on training rows only, the classifier
zoo, comparison, cross-validation, grid search, a versioned model registry and
batch scoring.

Preprocessing is fitted with exact statistics (medians, means, population
standard deviations, most frequent values) computed by Spark aggregates on the
training part, then frozen into built-in MLlib stages (``SQLTransformer``,
``StringIndexer``, ``OneHotEncoder``, ``VectorAssembler``) so that the saved
``PipelineModel`` carries its preprocessing and scores batch or streaming
DataFrames alike.
"""

from __future__ import annotations

import json
import math
import os
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import is_floating
from tablewright.operators.bagged_trees import ForestFolds
from tablewright.operators.evaluate import classification_metrics
from tablewright.operators.impute import column_medians, column_modes
from tablewright.operators.regression import EPS_MAPE
from tablewright.operators.stats import content_order, rank_within
from tablewright.sources import versions

MAX_CATEGORIES = 50
OTHER = "__other__"
#: Rows that one task trains on at most; forests hold two to three kilobytes for each.
TRAINED_AT_ONCE = 50_000
ID_SUFFIXES = ("id", "identifier", "uuid", "key", "index")


# ---------------------------------------------------------------- target and features

def analyze_target(df: DataFrame, target: str) -> DataFrame:
    """Task type, class balance, missing share of a target column."""
    dtype = df.schema[target].dataType
    is_int = isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    is_num = is_int or isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType))
    stats = df.agg(F.count("*").alias("rows"), F.count(target).alias("nn"),
                   F.countDistinct(target).alias("d")).first()
    rows, nn, d = stats["rows"], stats["nn"], stats["d"]
    if d == 2 or not is_num or (is_int and d <= 20 and rows and d / rows < 0.05):
        task = "classification"
    else:
        task = "regression"
    missing_pct = round(100.0 * (rows - nn) / rows, 2) if rows else 0.0
    counts = df.where(F.col(target).isNotNull()).groupBy(target).agg(F.count("*").alias("count"))
    pct = F.round(100.0 * F.col("count") / F.lit(nn), 2)
    out = counts.select(F.col(target).alias("class_value"), "count", pct.alias("pct"))
    smallest = F.min("pct").over(Window.partitionBy())
    return out.select(F.col("class_value").cast("int").alias("class_value"), "count", "pct",
                      F.lit(task).alias("task"), F.lit(missing_pct).alias("missing_pct"),
                      F.lit(missing_pct > 20).alias("missing_warning"),
                      (smallest < 10).alias("imbalanced"))


def validate_features(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Errors (target leakage, unknown columns) and, when none, warnings
    (identifier, constant, target-like name, small or wide data)."""
    spark = df.sparkSession
    findings: list[tuple[str, str, str | None]] = []
    if target in features:
        findings.append(("error", "target_leakage", target))
    for f in features:
        if f not in df.columns:
            findings.append(("error", "not_found", f))
    if not findings:
        present = list(features)
        agg = df.agg(F.count("*").alias("_rows"),
                     *[F.countDistinct(f).alias(f"_d{i}") for i, f in enumerate(present)]).first()
        rows = agg["_rows"]
        norm_target = target.lower().replace("_", "").replace(" ", "")
        for i, f in enumerate(present):
            name = f.lower()
            d = agg[f"_d{i}"]
            if any(name == s or name.endswith(s) for s in ID_SUFFIXES) and d == rows:
                findings.append(("warning", "identifier", f))
            if d <= 1:
                findings.append(("warning", "constant", f))
            if name.replace("_", "").replace(" ", "") == norm_target:
                findings.append(("warning", "target_like", f))
        if rows < 200:
            findings.append(("warning", "small_dataset", None))
        if len(present) > rows:
            findings.append(("warning", "high_dimensional", None))
    valid = not any(s == "error" for s, _, _ in findings)
    return spark.createDataFrame([(s, c, n, valid) for s, c, n in findings],
                                 "severity string, code string, column_name string, valid boolean")


# ---------------------------------------------------------------- splits and folds

def _random_order(df: DataFrame, seed: int) -> DataFrame:
    """Add ``_h`` and ``_h2``, a seeded order by content: equal rows are interchangeable, so any file split gives the same parts."""
    first, second = content_order(df, seed)
    return df.withColumns({"_h": first, "_h2": second})


def _test_counts(class_counts: dict, share: float) -> dict:
    """Per class test sizes: floor shares plus the remainder by largest fraction,
    summing to ceil(share·n), each within 1 of share·n_c, keeping one train row."""
    n = sum(class_counts.values())
    target = math.ceil(share * n)
    base = {c: math.floor(share * k) for c, k in class_counts.items()}
    rest = target - sum(base.values())
    by_frac = sorted(class_counts, key=lambda c: (-(share * class_counts[c] - base[c]), str(c)))
    for c in by_frac[:max(rest, 0)]:
        base[c] += 1
    return {c: min(max(v, 1), class_counts[c] - 1) for c, v in base.items()}


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def stratified_split(df: DataFrame, label: str, test_share: float = 0.2, seed: int = 42,
                     min_per_class: int = 3) -> DataFrame:
    """Add ``part`` ('train'/'test'): exact per-class test counts, rows chosen by
    a seeded random order; rows with a null label are dropped first."""
    labelled = df.where(F.col(label).isNotNull())
    counts = class_counts(labelled, label)
    if len(counts) < 2:
        raise ValueError("stratified split needs at least two classes")
    small = {c: k for c, k in counts.items() if k < min_per_class}
    if small:
        raise ValueError(f"each class needs at least {min_per_class} rows; too few in {sorted(small)}")
    tests = _test_counts(counts, test_share)
    ranked = rank_within(_random_order(labelled, seed), [label], ["_h", "_h2"])
    limit = F.create_map(*[x for c, t in tests.items() for x in (F.lit(c), F.lit(t))])
    return ranked.select(*df.columns, F.when(F.col("_rank") < limit[F.col(label)], "test")
                         .otherwise("train").alias("part"))


def stratified_folds(df: DataFrame, label: str, k: int, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k−1: within each class, rows in seeded random order are
    dealt round-robin, so fold sizes differ by at most one per class."""
    ranked = rank_within(_random_order(df, seed), [label], ["_h", "_h2"])
    return ranked.select(*df.columns, (F.col("_rank") % k).cast("int").alias("fold"))


# ---------------------------------------------------------------- preprocessing

def _num_expr(df: DataFrame, c: str) -> str:
    q = f"`{c}`"
    if is_floating(df.schema[c].dataType):
        return f"CASE WHEN isnan({q}) OR abs({q}) = double('inf') THEN NULL ELSE CAST({q} AS DOUBLE) END"
    return f"CAST({q} AS DOUBLE)"


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Preprocessing:
    """A fitted preprocessing: the frozen stages and the assembled column name."""
    stages: list
    features: list[str]
    numeric: list[str]
    categorical: list[str]


def fit_preprocessing(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                      scaling: str = "standard", numeric_fill: str = "median",
                      max_categories: int = MAX_CATEGORIES) -> Preprocessing:
    """Fit fills, scaling and category lists on ``train`` only."""
    numeric, categorical = list(numeric), list(categorical)
    clean = train.select(*[F.expr(_num_expr(train, c)).alias(c) for c in numeric], *categorical)
    fills = column_medians(clean, numeric) if numeric_fill == "median" else \
        {c: v for c, v in zip(numeric, clean.agg(*[F.avg(c) for c in numeric]).first())}
    filled = clean.select(*[F.coalesce(F.col(c), F.lit(fills[c] if fills[c] is not None else 0.0))
                            .alias(c) for c in numeric])
    st = filled.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(numeric)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(numeric)]).first() if numeric else {}
    modes = column_modes(clean, categorical)
    tops: dict[str, list[str]] = {}
    for c in categorical:
        counts = (clean.where(F.col(c).isNotNull()).groupBy(c).count()
                  .orderBy(F.col("count").desc(), F.col(c).asc()).limit(max_categories).collect())
        tops[c] = [r[c] for r in counts]
    selects = []
    for i, c in enumerate(numeric):
        fill = fills[c] if fills[c] is not None else 0.0
        x = f"coalesce({_num_expr(train, c)}, {float(fill)!r})"
        if scaling == "standard":
            m, s = st[f"m{i}"], st[f"s{i}"]
            x = f"(({x}) - {float(m or 0.0)!r}) / {float(s) if s else 1.0!r}"
        selects.append(f"{x} AS `{c}__num`")
    for c in categorical:
        mode = modes.get(c) or OTHER
        allowed = ", ".join(_sql_str(v) for v in tops[c]) or "''"
        selects.append(f"CASE WHEN `{c}` IS NULL THEN {_sql_str(mode)} WHEN `{c}` IN ({allowed}) "
                       f"THEN `{c}` ELSE {_sql_str(OTHER)} END AS `{c}__cat`")
    sql = SQLTransformer(statement="SELECT *, " + ", ".join(selects) + " FROM __THIS__")
    indexers = [StringIndexer(inputCol=f"{c}__cat", outputCol=f"{c}__idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                            outputCols=[f"{c}__vec" for c in categorical], handleInvalid="keep") \
        if categorical else None
    assembler = VectorAssembler(inputCols=[f"{c}__num" for c in numeric] + [f"{c}__vec" for c in categorical],
                                outputCol="features", handleInvalid="keep")
    stages = [sql, *indexers] + ([encoder] if encoder else []) + [assembler]
    fitted = Pipeline(stages=stages).fit(train)
    return Preprocessing(fitted.stages, [f"{c}__num" for c in numeric] + [f"{c}__vec" for c in categorical],
                         numeric, categorical)


# ---------------------------------------------------------------- the classifier zoo

def classifiers(seed: int = 42, fast: bool = True) -> dict:
    trees = 30 if fast else 100
    return {
        "logistic_regression": LogisticRegression(maxIter=100, regParam=0.0),
        "random_forest": RandomForestClassifier(cacheNodeIds=True, maxMemoryInMB=1024, numTrees=trees, maxDepth=10, seed=seed),
        "decision_tree": DecisionTreeClassifier(maxDepth=10, seed=seed),
        "gradient_boosting": GBTClassifier(maxIter=30, maxDepth=3, seed=seed),
        "naive_bayes": NaiveBayes(modelType="gaussian"),
        "linear_svm": LinearSVC(maxIter=100, regParam=0.01),
    }


def _with_label(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def score_column(pred: DataFrame) -> F.Column:
    """Probability of class 1 when the model gives one, else the logistic of the
    raw margin (a monotone score in [0, 1])."""
    if "probability" in pred.columns:
        return vector_to_array("probability")[1]
    return 1.0 / (1.0 + F.exp(-vector_to_array("rawPrediction")[1]))


def test_metrics(pred: DataFrame, label: str = "label") -> dict:
    scored = pred.select(F.lit(1).alias("_g"), F.col(label).cast("int").alias("_y"),
                         F.col("prediction").cast("int").alias("_p"), score_column(pred).alias("_s"))
    row = classification_metrics(scored, ["_g"], "_y", "_p", "_s").first()
    return {k: row[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")}


def spread(rows: DataFrame, most: int = TRAINED_AT_ONCE) -> DataFrame:
    """``rows`` dealt to so many tasks that none has more than about ``most``; fewer rows stay as they are."""
    n = rows.count()
    return rows.repartition(max(math.ceil(n / most), rows.sparkSession.sparkContext.defaultParallelism)) if n > most else rows


def prepared(prep: Preprocessing, train: DataFrame, label: str) -> DataFrame:
    """Training rows with features assembled and the label as DOUBLE, cached."""
    return PipelineModel(prep.stages).transform(_with_label(spread(train), label)).select("features", "label").cache()


def fit_candidate(prep: Preprocessing, estimator, train: DataFrame, label: str,
                  ready: DataFrame | None = None) -> PipelineModel:
    ready = ready if ready is not None else prepared(prep, train, label)
    model = estimator.copy().setFeaturesCol("features").setLabelCol("label").fit(ready)
    return PipelineModel(prep.stages + [model])


def compare_models(train: DataFrame, test: DataFrame, label: str, numeric: Sequence[str],
                   categorical: Sequence[str], seed: int = 42, candidates: dict | None = None):
    """Fit every candidate on ``train`` (preprocessing fitted there), score on
    ``test``. Returns (rows, fitted models); a failing candidate gets null
    metrics and its error, the others are unaffected."""
    train, test = train.cache(), test.cache()
    prep = fit_preprocessing(train, numeric, categorical)
    ready = prepared(prep, train, label)
    rows, models = [], {}
    for name, est in (candidates or classifiers(seed)).items():
        start = time.perf_counter()
        try:
            model = fit_candidate(prep, est, train, label, ready)
            metrics = test_metrics(model.transform(_with_label(test, label)))
            models[name] = model
            rows.append({"model_name": name, **metrics, "error": None,
                         "seconds": time.perf_counter() - start})
        except Exception as exc:
            rows.append({"model_name": name, "accuracy": None, "precision": None, "recall": None,
                         "f1": None, "roc_auc": None, "error": f"{type(exc).__name__}: {exc}"[:500],
                         "seconds": time.perf_counter() - start})
    ranked = sorted(rows, key=lambda r: (r["accuracy"] is None, -(r["accuracy"] or 0.0), r["model_name"]))
    for i, r in enumerate(ranked):
        r["rank"] = i + 1
    return ranked, models


def _penalised(l1: float, l2: float, spread: float) -> LinearRegression:
    """Least squares: half the mean squared error plus l1·Σ|w| + l2/2·Σw². MLlib
    divides the squared part by the target's standard deviation."""
    total = l1 + l2 * spread
    return LinearRegression(regParam=total, elasticNetParam=l1 / total if total else 0.0, standardization=False)


def regressors(n: int, spread: float, seed: int = 42) -> dict:
    """The regression candidates for ``n`` training rows whose target has the
    standard deviation ``spread``. Ridge penalises the summed, lasso and elastic
    net the mean squared error, each with strength 1."""
    return {
        "linear_regression": LinearRegression(),
        "ridge": _penalised(0.0, 1.0 / n, spread),
        "lasso": _penalised(1.0, 0.0, spread),
        "elastic_net": _penalised(0.5, 0.5, spread),
        "decision_tree": DecisionTreeRegressor(maxDepth=10, seed=seed),
        "random_forest": RandomForestRegressor(cacheNodeIds=True, maxMemoryInMB=1024, numTrees=100, maxDepth=10,
                                               seed=seed),
        "gradient_boosting": GBTRegressor(maxIter=100, maxDepth=3, seed=seed),
    }


def regression_metrics(pred: DataFrame, label: str = "label") -> dict:
    """r², rmse, mae and mape of ``prediction``."""
    y, miss = F.col(label), F.col(label) - F.col("prediction")
    r = pred.agg(F.avg(miss * miss).alias("mse"), F.var_pop(y).alias("var"), F.avg(F.abs(miss)).alias("mae"),
                 F.avg(F.abs(miss) / F.greatest(F.abs(y), F.lit(EPS_MAPE))).alias("mape")).first()
    return {"r2": 1 - r["mse"] / r["var"] if r["var"] else None, "rmse": math.sqrt(r["mse"]), "mae": r["mae"],
            "mape": r["mape"]}


def compare_regressors(df: DataFrame, target: str, numeric: Sequence[str], categorical: Sequence[str],
                       seed: int = 42, candidates: dict | None = None):
    """Fit every candidate on four fifths of the rows with a target and measure it on
    the rest. A hash of the whole row decides its part, so copies stay together.
    Returns (rows ranked by r², fitted models); a failing candidate gets an error
    and null metrics, the others are unaffected."""
    part = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(5))
    known = df.where(F.col(target).isNotNull()).withColumn("_part", part)
    train, test = known.where("_part > 0").drop("_part"), known.where("_part = 0").drop("_part")
    prep = fit_preprocessing(train, numeric, categorical)
    ready = prepared(prep, train, target)
    ready_test = PipelineModel(prep.stages).transform(_with_label(test, target)).select("features", "label").cache()
    size = ready.agg(F.count("*").alias("n"), F.stddev("label").alias("spread")).first()
    rows, models = [], {}
    for name, est in (candidates or regressors(size["n"], size["spread"] or 1.0, seed)).items():
        row = {"model_name": name, "r2": None, "rmse": None, "mae": None, "mape": None, "error": None}
        try:
            model = est.fit(ready)
            row |= regression_metrics(model.transform(ready_test))
            models[name] = PipelineModel(prep.stages + [model])
        except Exception as exc:
            row["error"] = f"{type(exc).__name__}: {exc}"[:500]
        rows.append(row)
    ready.unpersist()
    ready_test.unpersist()
    ranked = sorted(rows, key=lambda r: (r["r2"] is None, -(r["r2"] or 0.0), r["model_name"]))
    return [{**r, "rank": i} for i, r in enumerate(ranked, start=1)], models


class FoldSet:
    """Stratified folds with preprocessing fitted on each fold's training part,
    prepared once and reused for every candidate scored on them."""

    def __init__(self, df: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str],
                 folds: int = 5, seed: int = 42):
        labelled = df.where(F.col(label).isNotNull())
        smallest = min(class_counts(labelled, label).values())
        self.k = max(2, min(folds, smallest))
        assigned = stratified_folds(labelled, label, self.k, seed).cache()
        self.parts = []
        for fold in range(self.k):
            train = assigned.where(F.col("fold") != fold)
            test = assigned.where(F.col("fold") == fold)
            prep = fit_preprocessing(train, numeric, categorical)
            ready_train = prepared(prep, train, label)
            ready_test = PipelineModel(prep.stages).transform(_with_label(test, label)) \
                .select("features", "label").cache()
            self.parts.append((ready_train, ready_test))

    @cached_property
    def forests(self) -> ForestFolds:
        """The folds as forests are scored on them."""
        return ForestFolds(self.parts)

    def accuracies(self, estimator) -> list[float]:
        if isinstance(estimator, RandomForestClassifier):
            size, depth = estimator.getNumTrees(), estimator.getMaxDepth()
            return self.forests.accuracies([size], [depth], estimator.getMinInstancesPerNode(), estimator.getSeed())[size, depth]
        out = []
        for ready_train, ready_test in self.parts:
            model = estimator.copy().setFeaturesCol("features").setLabelCol("label").fit(ready_train)
            pred = model.transform(ready_test)
            out.append(float(pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]))
        return out


def cross_validate(df: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str],
                   folds: int = 5, seed: int = 42, candidates: dict | None = None,
                   fold_set: FoldSet | None = None) -> list[dict]:
    """Stratified k-fold accuracy per candidate; preprocessing refitted in every fold.
    Folds are capped by the smallest class and at least 2."""
    fs = fold_set or FoldSet(df, label, numeric, categorical, folds, seed)
    out = []
    for name, est in (candidates or classifiers(seed)).items():
        accs = fs.accuracies(est)
        mean = sum(accs) / len(accs)
        std = math.sqrt(sum((a - mean) ** 2 for a in accs) / len(accs))
        out.append({"model_name": name, "folds": fs.k, "mean_accuracy": mean, "std_accuracy": std})
    return out


def grid_search_forest(train: DataFrame, test: DataFrame, label: str, numeric: Sequence[str],
                       categorical: Sequence[str], trees=(50, 100), depths=(None, 10, 20),
                       folds: int = 3, seed: int = 42, unlimited_depth: int = 30) -> list[dict]:
    """Cross-validated accuracy of each (trees, depth) pair on ``train``; the best
    (ties: fewer trees, then smaller depth, unlimited last) is refitted on all of
    ``train`` and scored on ``test``."""
    grid = [(t, d) for t in trees for d in depths]
    scored = FoldSet(train, label, numeric, categorical, folds, seed).forests.accuracies(
        trees, [d or unlimited_depth for d in depths], seed=seed)
    cv = {(t, d): sum(found) / len(found) for t, d in grid for found in [scored[t, d or unlimited_depth]]}

    def order(g):
        t, d = g
        return (-cv[g], t, d if d is not None else unlimited_depth + 1)

    best = sorted(grid, key=order)[0]
    prep = fit_preprocessing(train, numeric, categorical)
    size, depth = best[0], best[1] or unlimited_depth
    ready_test = PipelineModel(prep.stages).transform(_with_label(test, label)).select("features", "label")
    test_acc = ForestFolds([(prepared(prep, train, label), ready_test)]).accuracies([size], [depth], seed=seed)[size, depth][0]
    return [{"n_trees": t, "max_depth": d, "cv_accuracy": cv[t, d], "best": (t, d) == best,
             "test_accuracy": test_acc if (t, d) == best else None} for t, d in grid]


# ---------------------------------------------------------------- registry and scoring

REGISTRY_SCHEMA = ("version int, model_name string, path string, features string, classes string, "
                   "metrics string, active boolean, saved_at timestamp")


def save_model(spark: SparkSession, root: str, model: PipelineModel, model_name: str,
               features: Sequence[str], classes: Sequence, metrics: dict) -> int:
    """Store the model as the next version and mark older versions inactive."""
    current = versions.read_current(spark, os.path.join(root, "registry"))
    previous = [] if current is None else [r.asDict() for r in current.collect()]
    version = max([r["version"] for r in previous], default=0) + 1
    path = os.path.join(root, "models", f"v{version}")
    model.write().save(path)
    rows = [{**r, "active": False} for r in previous]
    rows.append({"version": version, "model_name": model_name, "path": path,
                 "features": json.dumps(list(features)), "classes": json.dumps(list(classes)),
                 "metrics": json.dumps(metrics, default=str), "active": True, "saved_at": None})
    table = spark.createDataFrame(
        [(r["version"], r["model_name"], r["path"], r["features"], r["classes"], r["metrics"], r["active"],
          r["saved_at"]) for r in rows], REGISTRY_SCHEMA)
    table = table.withColumn("saved_at", F.coalesce("saved_at", F.current_timestamp()))
    versions.write_version(spark, os.path.join(root, "registry"), table)
    return version


def active_model(spark: SparkSession, root: str) -> tuple[PipelineModel, dict] | None:
    current = versions.read_current(spark, os.path.join(root, "registry"))
    if current is None:
        return None
    rows = current.where("active").collect()
    if not rows:
        return None
    meta = rows[0].asDict()
    return PipelineModel.load(meta["path"]), meta


def batch_predict(model: PipelineModel, df: DataFrame, required: Sequence[str],
                  out_name: str = "prediction") -> DataFrame:
    """Score ``df`` keeping its columns, adding the predicted label and the
    probability of class 1; fails early naming missing feature columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {', '.join(missing)}")
    name = out_name
    while name in df.columns:
        name = "_" + name
    scored = model.transform(df)
    prob = score_column(scored)
    return scored.select(*df.columns, F.col("prediction").cast("int").alias(name),
                         F.least(F.lit(1.0), F.greatest(F.lit(0.0), prob)).alias("probability"))
