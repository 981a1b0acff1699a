"""Model jobs: target and feature checks, splits, training and comparison,
cross-validation, tuning, the model registry and batch scoring."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators import cluster, features, ml, regression
from tablewright.plans.common import CLEAN_APPLICATIONS_SQL
from tablewright.session import fresh_path, shared_dir
from tablewright.sources.tables import MODEL_FEATURES, applications, read_table

TARGET = "defaulted"
NUMERIC = MODEL_FEATURES[:8]
CATEGORICAL = MODEL_FEATURES[8:]
IDS = ["application_id", "loaded_at"]
PROPOSED_FEATURES = ["application_id", "age", "income", "category", "defaulted", "postcode"]


# Features a new request carries: the model features except interest_rate,
# which is priced after the application and is absent from score requests.
SERVING_FEATURES = [f for f in MODEL_FEATURES if f != "interest_rate"]


def model_root(spark: SparkSession, data_dir: str, purpose: str = "default") -> str:
    """Registry folder of the models trained on one data folder for one purpose."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "models", digest, purpose)


def analyze_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task type, class balance and missing share of the default label."""
    return ml.analyze_target(applications(spark, data_dir), TARGET)


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of a proposed feature list for the default model."""
    return ml.validate_features(applications(spark, data_dir), TARGET, PROPOSED_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test split of labelled applications, stratified by label."""
    df = applications(spark, data_dir).select(*IDS, TARGET)
    return ml.stratified_split(df, TARGET, 0.2, seed=42)


def _split(spark: SparkSession, data_dir: str, features=MODEL_FEATURES):
    df = applications(spark, data_dir).select(*IDS, *features, TARGET)
    parts = ml.stratified_split(df, TARGET, 0.2, seed=42).cache()
    return parts.where("part = 'train'").drop("part"), parts.where("part = 'test'").drop("part")


def train_and_register(spark: SparkSession, data_dir: str, features=MODEL_FEATURES,
                       purpose: str = "default") -> list[dict]:
    """Train the classifier zoo, rank it, save the best as the next version."""
    numeric = [f for f in features if f in NUMERIC]
    categorical = [f for f in features if f in CATEGORICAL]
    train, test = _split(spark, data_dir, features)
    ranked, models = ml.compare_models(train, test, TARGET, numeric, categorical)
    best = ranked[0]
    if best["model_name"] in models:
        metrics = {k: best[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")}
        ml.save_model(spark, model_root(spark, data_dir, purpose), models[best["model_name"]],
                      best["model_name"], features, [0, 1], metrics)
    return ranked


def train_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set metrics of every candidate classifier, ranked; the best is saved."""
    ranked = train_and_register(spark, data_dir)
    return spark.createDataFrame(
        [(r["model_name"], r["rank"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["roc_auc"],
          r["error"]) for r in ranked],
        "model_name string, rank int, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double, error string")


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of every regression candidate for the loan amount; the best is saved."""
    target = "loan_amount"
    numeric = [c for c in NUMERIC if c != target]
    df = applications(spark, data_dir).select(*IDS, *numeric, *CATEGORICAL, target)
    ranked, fitted = ml.compare_regressors(df, target, numeric, CATEGORICAL)
    best = ranked[0]
    if best["model_name"] in fitted:
        ml.save_model(spark, model_root(spark, data_dir, target), fitted[best["model_name"]], best["model_name"],
                      [*numeric, *CATEGORICAL], [], {k: best[k] for k in ("r2", "rmse", "mae", "mape")})
    return spark.createDataFrame(
        [tuple(r[c] for c in ("model_name", "rank", "r2", "rmse", "mae", "mape", "error")) for r in ranked],
        "model_name string, rank int, r2 double, rmse double, mae double, mape double, error string")


def serving_model(spark: SparkSession, data_dir: str):
    """The active scoring model (trained on the request features), trained and
    registered first when the registry is empty."""
    root = model_root(spark, data_dir, "serving")
    found = ml.active_model(spark, root)
    if found is None:
        train_and_register(spark, data_dir, SERVING_FEATURES, "serving")
        found = ml.active_model(spark, root)
    return found


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model registry after registering a newly trained default model."""
    train_and_register(spark, data_dir)
    from tablewright.sources import versions
    return versions.read_current(spark, os.path.join(model_root(spark, data_dir), "registry")) \
        .orderBy("version")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified k-fold accuracy of every candidate classifier."""
    df = applications(spark, data_dir).select(*MODEL_FEATURES, TARGET)
    rows = ml.cross_validate(df, TARGET, NUMERIC, CATEGORICAL, folds=5)
    return spark.createDataFrame([(r["model_name"], r["folds"], r["mean_accuracy"], r["std_accuracy"])
                                  for r in rows],
                                 "model_name string, folds int, mean_accuracy double, std_accuracy double")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated grid over forest size and depth; the best refitted and tested."""
    train, test = _split(spark, data_dir)
    rows = ml.grid_search_forest(train, test, TARGET, NUMERIC, CATEGORICAL)
    return spark.createDataFrame([(r["n_trees"], r["max_depth"], r["cv_accuracy"], r["best"],
                                   r["test_accuracy"]) for r in rows],
                                 "n_trees int, max_depth int, cv_accuracy double, best boolean, "
                                 "test_accuracy double")


def batch_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score request scored by the active default model; stored as a table."""
    model, meta = serving_model(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    scored = ml.batch_predict(model, requests, SERVING_FEATURES)
    out = fresh_path(spark, "predictions")
    scored.write.parquet(out)
    return spark.read.parquet(out)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features derived from applications and the fate of each; the kept ones are written as a table."""
    df = applications(spark, data_dir)
    derived = features.derived(df, NUMERIC, ["submitted_at"])
    table = df.select(*[F.col(c).alias(f"_id_{c}") for c in IDS], *[x.alias(name) for name, (_, x) in derived.items()]).checkpoint()
    found = features.chosen_features(table, derived)
    table.select(*[F.col(f"_id_{c}").alias(c) for c in IDS], *[f["feature"] for f in found if f["kept"]]).write.parquet(
        fresh_path(spark, "features"))
    return spark.createDataFrame(
        [tuple(f.values()) for f in found], "feature string, position int, kind string, present long, mean double, std double, "
        "kept boolean, reason string, correlated_with string")


NB_FEATURES = ["age", "income", "credit_score", "loan_amount", "dti_ratio"]
OLS_FEATURES = ["credit_score", "dti_ratio", "term_months"]
CLUSTER_FEATURES = ["age", "income", "credit_score", "loan_amount", "dti_ratio"]


def naive_bayes_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes priors, means and variances of the default label."""
    return regression.gaussian_nb_params(applications(spark, data_dir), TARGET, NB_FEATURES)


def ols_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares regression of interest rate with in-sample fit metrics."""
    rows, fit = regression.ols(applications(spark, data_dir), "interest_rate", OLS_FEATURES)
    m = regression.fit_metrics(rows, "interest_rate", fit)
    terms = ["intercept", *OLS_FEATURES]
    return spark.createDataFrame([(t, b, m["n"], m["r2"], m["rmse"], m["mae"], m["mape"])
                                  for t, b in zip(terms, fit["beta"])],
                                 "term string, estimate double, n long, r2 double, rmse double, mae double, "
                                 "mape double")


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley contributions of the interest-rate linear model per row."""
    df = applications(spark, data_dir)
    rows, fit = regression.ols(df.select(*IDS, "interest_rate", *OLS_FEATURES).dropna(
        subset=["interest_rate", *OLS_FEATURES]), "interest_rate", OLS_FEATURES)
    keyed = df.select(*IDS, *[F.col(c).cast("double").alias(c) for c in ["interest_rate", *OLS_FEATURES]]) \
        .dropna(subset=["interest_rate", *OLS_FEATURES])
    return regression.linear_contributions(keyed, IDS, fit)


def rf_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest importances for the default label (text label-encoded,
    numbers mean-filled), largest first."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    df = applications(spark, data_dir).where(F.col(TARGET).isNotNull())
    means = df.agg(*[F.avg(c).alias(c) for c in NUMERIC]).first()
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(means[c] or 0.0)).alias(c) for c in NUMERIC],
                       *[F.coalesce(F.col(c), F.lit("Missing")).alias(c) for c in CATEGORICAL],
                       F.col(TARGET).cast("double").alias("label"))
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}__code" for c in CATEGORICAL],
                        stringOrderType="alphabetAsc").fit(filled)
    idx = indexer.transform(filled)
    cols = NUMERIC + [f"{c}__code" for c in CATEGORICAL]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(idx)
    vec = ml.spread(vec.select("features", "label"))
    model = RandomForestClassifier(cacheNodeIds=True, maxMemoryInMB=1024, numTrees=100, seed=42, maxBins=max(32, *map(len, indexer.labelsArray))).fit(vec)
    imp = model.featureImportances.toArray()
    rows = sorted(zip(NUMERIC + CATEGORICAL, [float(round(v, 4)) for v in imp]), key=lambda r: -r[1])
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def kmeans_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters of complete applications, profiled per feature."""
    df = applications(spark, data_dir).select(*IDS, *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES]) \
        .dropna(subset=CLUSTER_FEATURES)
    labelled = cluster.kmeans_labels(df, CLUSTER_FEATURES, k=3).cache()
    return cluster.cluster_profiles(labelled, CLUSTER_FEATURES)


def cluster_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calinski-Harabasz and Davies-Bouldin of applications grouped by category."""
    df = applications(spark, data_dir).select("category", *[F.col(c).cast("double").alias(c)
                                                           for c in CLUSTER_FEATURES]) \
        .dropna(subset=["category", *CLUSTER_FEATURES])
    z = cluster.standardise(df, CLUSTER_FEATURES)
    m = cluster.validity_indices(z, "category", [f"{c}__z" for c in CLUSTER_FEATURES])
    return spark.createDataFrame([(m["n"], m["k"], m["calinski_harabasz"], m["davies_bouldin"])],
                                 "n long, k int, calinski_harabasz double, davies_bouldin double")


_C = f"({CLEAN_APPLICATIONS_SQL})"

# naive_bayes_class_stats: priors, class means and smoothed population variances
NAIVE_BAYES_CLASS_STATS_SQL = f"""
WITH r AS (SELECT defaulted, {", ".join(f"{c}::DOUBLE AS {c}" for c in NB_FEATURES)} FROM {_C}
           WHERE defaulted IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in NB_FEATURES)}),
eps AS (SELECT 1e-9 * greatest({", ".join(f"var_pop({c})" for c in NB_FEATURES)}) AS e, count(*) AS n FROM r),
long AS (UNPIVOT r ON {", ".join(NB_FEATURES)} INTO NAME feature VALUE x),
cls AS (SELECT defaulted, count(*) AS c FROM r GROUP BY defaulted)
SELECT l.defaulted::INTEGER AS class_value, feature, c / n AS prior, avg(x) AS mean, var_pop(x) + e AS var
FROM long l JOIN cls USING (defaulted), eps GROUP BY l.defaulted, feature, c, n, e
"""

_Z = ", ".join(f"({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () AS {c}" for c in CLUSTER_FEATURES)
_DIST = " + ".join(f"power(a.{c} - b.{c}, 2)" for c in CLUSTER_FEATURES)
_DIST_X = " + ".join(f"power(x.{c} - g.{c}, 2)" for c in CLUSTER_FEATURES)
_DIST_O = " + ".join(f"power(g.{c} - o.{c}, 2)" for c in CLUSTER_FEATURES)

# cluster_quality_metrics: CH and DB indices of category groups on standardised features
CLUSTER_QUALITY_METRICS_SQL = f"""
WITH r AS (SELECT category, {", ".join(f"{c}::DOUBLE AS {c}" for c in CLUSTER_FEATURES)} FROM {_C}
           WHERE category IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in CLUSTER_FEATURES)}),
x AS (SELECT category, {_Z} FROM r),
g AS (SELECT category, count(*) AS n, {", ".join(f"avg({c}) AS {c}" for c in CLUSTER_FEATURES)} FROM x GROUP BY 1),
o AS (SELECT {", ".join(f"avg({c}) AS {c}" for c in CLUSTER_FEATURES)}, count(*) AS n FROM x),
w AS (SELECT x.category, sum({_DIST_X}) AS ss, avg(sqrt({_DIST_X})) AS s FROM x JOIN g USING (category) GROUP BY 1),
k AS (SELECT count(*) AS k FROM g),
b AS (SELECT sum(g.n * ({_DIST_O})) AS between FROM g, o),
db AS (SELECT avg(m) AS db FROM (SELECT a.category, max((wa.s + wb.s) / sqrt({_DIST})) AS m
       FROM g a JOIN g b ON a.category <> b.category JOIN w wa ON wa.category = a.category
       JOIN w wb ON wb.category = b.category GROUP BY a.category))
SELECT o.n::BIGINT AS n, k::INTEGER AS k,
       CASE WHEN k > 1 AND k < o.n THEN (between / (k - 1)) / ((SELECT sum(ss) FROM w) / (o.n - k)) END
         AS calinski_harabasz,
       CASE WHEN k > 1 AND k < o.n THEN db END AS davies_bouldin
FROM o, k, b, db
"""

# analyze_target: task type, class shares and missing share of defaulted
ANALYZE_TARGET_SQL = """
WITH s AS (SELECT count(*) AS rows, count(defaulted) AS nn, count(DISTINCT defaulted) AS d FROM loan_applications),
c AS (SELECT defaulted AS class_value, count(*) AS n FROM loan_applications WHERE defaulted IS NOT NULL GROUP BY 1),
p AS (SELECT class_value, n, round(100.0 * n / nn, 2) AS pct FROM c, s)
SELECT class_value::INTEGER AS class_value, n AS "count", pct,
       CASE WHEN d = 2 OR (d <= 20 AND d / rows < 0.05) THEN 'classification' ELSE 'regression' END AS task,
       round(100.0 * (rows - nn) / rows, 2) AS missing_pct, round(100.0 * (rows - nn) / rows, 2) > 20 AS missing_warning,
       (SELECT min(pct) FROM p) < 10 AS imbalanced
FROM p, s
"""

# validate_features: defaulted is a feature (leakage) and postcode is unknown
VALIDATE_FEATURES_SQL = """
SELECT * FROM (VALUES ('error', 'target_leakage', 'defaulted', false), ('error', 'not_found', 'postcode', false))
AS t(severity, code, column_name, valid)
"""


LOF_FEATURES = ["age", "income", "credit_score", "loan_amount", "dti_ratio"]
DBSCAN_FEATURES = ["credit_score", "dti_ratio"]


def lof_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local outlier factor (20 neighbours) of complete applications; the share
    above the exact 95th percentile flagged. The applications without the
    flagged rows are written under the shared folder."""
    from tablewright.operators import neighbors
    df = applications(spark, data_dir).dropna(subset=IDS)
    out = neighbors.outlying_rows(df, LOF_FEATURES, IDS)
    kept = df.join(out.where("flagged").select(*IDS), IDS, "left_anti")
    kept.write.parquet(fresh_path(spark, "lof_kept"))
    return out


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters (eps 0.5, 5 samples) of standardised credit score and debt ratio."""
    from tablewright.operators import density, neighbors
    df = applications(spark, data_dir)
    rows = df.select(*IDS, *[F.col(c).cast("double").alias(c) for c in DBSCAN_FEATURES]).dropna()
    z = cluster.standardise(rows, DBSCAN_FEATURES).select(*IDS, *[F.col(f"{c}__z").alias(c) for c in DBSCAN_FEATURES])
    pts = neighbors.collapse(z, DBSCAN_FEATURES).cache()
    lab = density.density_clusters(pts, 0.5, 5)
    return z.join(pts.select("pid", *DBSCAN_FEATURES), DBSCAN_FEATURES).join(lab, "pid") \
        .select(*IDS, "is_core", F.col("cluster").cast("int").alias("cluster"))


IMPUTE_FEATURES = ["age", "income", "credit_score", "loan_amount", "term_months", "employment_years",
                   "dti_ratio", "interest_rate", "defaulted"]


def knn_impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numeric values filled with the mean of the five nearest donors."""
    from tablewright.operators import neighbors
    return neighbors.knn_impute(applications(spark, data_dir), IDS, IMPUTE_FEATURES, 5)


def agglomerative_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Ward, complete and average linkage and Birch clusterings of complete
    applications into k groups, profiled per method and cluster."""
    df = applications(spark, data_dir).select(*IDS, *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES]) \
        .dropna(subset=CLUSTER_FEATURES)
    labelled = cluster.hierarchical(df, CLUSTER_FEATURES, k).cache()
    total = df.count()
    return labelled.groupBy("method", "cluster").agg(
        F.count("*").alias("size"), *[F.avg(c).alias(f"mean_{c}") for c in CLUSTER_FEATURES]) \
        .withColumn("pct", F.round(100.0 * F.col("size") / F.lit(total), 1)).orderBy("method", "cluster")


def _density_labels(z: DataFrame, features: list[str]) -> DataFrame:
    from tablewright.operators import density, neighbors
    points = neighbors.collapse(z, features).checkpoint()
    labels = density.density_clusters(points, 0.5, 5)
    return z.join(points.select("pid", *features).join(labels, "pid").drop("pid", "is_core"), features)


def clusterings(k: int = 3) -> dict:
    """The algorithms on offer: functions that add ``cluster`` to standardised rows."""
    from tablewright.operators import birch
    return {
        "agglomerative": lambda z, f: cluster.hierarchical(z, f, k, ["ward"]).drop("method"),
        "birch": lambda z, f: birch.birch_labels(z, f, k),
        "dbscan": _density_labels,
        "kmeans": lambda z, f: cluster.kmeans_labels(z, f, k),
        "mini_batch_kmeans": lambda z, f: cluster.mini_batch_labels(z, f, k),
    }


def compare_clusterings(spark: SparkSession, data_dir: str, algorithms: dict | None = None) -> DataFrame:
    """Complete applications clustered by each algorithm, ranked by silhouette.

    Every row's cluster is written under the shared folder, one part for each
    algorithm. An algorithm that fails is reported with its error; the others go on.
    """
    from tablewright.operators.silhouette import silhouette
    z = [f"{c}__z" for c in CLUSTER_FEATURES]
    rows = applications(spark, data_dir).select(*IDS, *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES]).dropna(
        subset=CLUSTER_FEATURES)
    rows = cluster.standardise(rows, CLUSTER_FEATURES).select(*IDS, *z).checkpoint()
    folder = fresh_path(spark, "clusterings")
    found = []
    for name, labels in (algorithms or clusterings()).items():
        try:
            path = os.path.join(folder, f"algorithm={name}")
            labels(rows, z).select(*IDS, *z, F.col("cluster").cast("int").alias("cluster")).write.parquet(path)
            table = spark.read.parquet(path)
            clustered = table.where("cluster >= 0")
            scores = cluster.validity_indices(clustered, "cluster", z)
            value = silhouette(clustered, "cluster", z, tolerance=0.015)[0]
            found.append((name, scores["k"], table.count() - scores["n"], value, scores["calinski_harabasz"], scores["davies_bouldin"], None))
        except Exception as error:  # one algorithm must not end the comparison
            found.append((name, None, None, None, None, None, f"{type(error).__name__}: {str(error)[:500]}"))
    found.sort(key=lambda r: (r[3] is None, -(r[3] or 0), r[0]))
    return spark.createDataFrame(
        [(r[0], None if r[-1] else i + 1, *r[1:]) for i, r in enumerate(found)],
        "algorithm string, rank int, n_clusters int, noise_points long, silhouette double, calinski_harabasz double, "
        "davies_bouldin double, error string")


def tune_bayesian(spark: SparkSession, data_dir: str, trials: int = 10, seed: int = 42) -> DataFrame:
    """Ten-trial search of forest size (30–150), depth (3–15) and minimum split
    size (2–10), each trial scored by 3-fold stratified cross-validation: after
    four random trials, the next one lies where good trials are dense and others rare."""
    from tablewright.operators.search import density_ratio_search
    train, _ = _split(spark, data_dir)
    folds = ml.FoldSet(train.cache(), TARGET, NUMERIC, CATEGORICAL, folds=3, seed=seed)

    def accuracy(settings: tuple[int, ...]) -> float:
        trees, depth, split = settings
        found = folds.forests.accuracies([trees], [depth], max(1, split // 2), seed)[trees, depth]
        return sum(found) / len(found)

    tried = density_ratio_search(accuracy, [(30, 150), (3, 15), (2, 10)], trials, seed=seed)
    best = max(range(len(tried)), key=lambda i: (tried[i][1], -i))
    return spark.createDataFrame(
        [(i + 1, *t, s, i == best) for i, (t, s) in enumerate(tried)],
        "trial int, n_trees int, max_depth int, min_samples_split int, cv_accuracy double, best boolean")


def knn_classify_requests(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each request classified by majority vote of its five nearest labelled
    applications in the standard preprocessing space (exact search)."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    from tablewright.operators.nearest import nearest
    from tablewright.operators.stats import rank_within
    labelled = applications(spark, data_dir).where(F.col(TARGET).isNotNull())
    prep = ml.fit_preprocessing(labelled, [f for f in SERVING_FEATURES if f in NUMERIC],
                                [f for f in SERVING_FEATURES if f in CATEGORICAL])
    pm = PipelineModel(prep.stages)
    # numbered by content, so that ties fall alike however the table is split
    data = rank_within(labelled, [], [*IDS, *sorted(set(labelled.columns) - set(IDS))]).withColumnRenamed("_rank", "did")
    data = pm.transform(data).select("did", vector_to_array("features").alias("x"),
                                     F.lit(1).cast("long").alias("w"), F.col(TARGET).alias("_y")).cache()
    # request ids may repeat
    requests = read_table(spark, data_dir, "score_requests")
    requests = rank_within(requests, [], requests.columns).withColumnRenamed("_rank", "qid")
    q = pm.transform(requests).select("qid", vector_to_array("features").alias("x"))
    cand = nearest(q, data.select("did", "x", "w"), k)
    ranked = cand.join(data.select("did", "_y"), "did").withColumn(
        "_r", F.row_number().over(Window.partitionBy("qid").orderBy("d", "did")))
    votes = ranked.where(F.col("_r") <= k).groupBy("qid").agg(
        F.sum(F.col("_y")).alias("ones"), F.count("*").alias("n"))
    out = requests.join(votes, "qid", "left")
    return out.select("request_id", (F.col("ones") * 2 > F.col("n")).cast("int").alias("prediction"),
                      (F.col("ones") / F.col("n")).alias("share_of_defaults"), F.col("n").alias("neighbours"))
