"""Evaluation jobs over the deployed models' scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import evaluate
from tablewright.sources.tables import read_table

BY = ["model_name", "model_version"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablewright.functions.columns import nonfinite_to_null
    return nonfinite_to_null(read_table(spark, data_dir, "model_scores"))


def classification_metrics_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision/recall/F1 and ROC AUC per model version."""
    return evaluate.classification_metrics(_scores(spark, data_dir), BY, "actual_label",
                                           "predicted_label", "score")


def confusion_matrix_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two confusion matrix per model version."""
    return evaluate.confusion_matrix(_scores(spark, data_dir), BY, "actual_label", "predicted_label")


def roc_curve_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points and trapezoid AUC per model version, thinned for display."""
    return evaluate.roc_curve(_scores(spark, data_dir), BY, "actual_label", "score", 200)


def leaderboard_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model versions ranked by accuracy on realised outcomes."""
    s = _scores(spark, data_dir).where(F.col("actual_label").isNotNull() & F.col("predicted_label").isNotNull())
    m = s.groupBy(*BY).agg(F.count("*").alias("n"),
                           F.avg((F.col("actual_label") == F.col("predicted_label")).cast("double"))
                           .alias("accuracy"))
    return evaluate.leaderboard(m, "accuracy", BY).select("rank", *BY, "n", "accuracy")


_L = "actual_label IS NOT NULL AND predicted_label IS NOT NULL"

# classification_metrics_from_scores: per model version metrics and rank-sum AUC
CLASSIFICATION_METRICS_FROM_SCORES_SQL = f"""
WITH l AS (SELECT * FROM model_scores WHERE {_L}),
c AS (SELECT model_name, model_version, count(*) AS n, count_if(actual_label = predicted_label) AS hit,
             count_if(actual_label = 0 AND predicted_label = 0) AS tp0, count_if(predicted_label = 0) AS pp0,
             count_if(actual_label = 0) AS ap0,
             count_if(actual_label = 1 AND predicted_label = 1) AS tp1, count_if(predicted_label = 1) AS pp1,
             count_if(actual_label = 1) AS ap1 FROM l GROUP BY ALL),
m AS (SELECT *, CASE WHEN pp0 > 0 THEN tp0 / pp0 ELSE 0 END AS p0, CASE WHEN ap0 > 0 THEN tp0 / ap0 ELSE 0 END AS r0,
             CASE WHEN pp1 > 0 THEN tp1 / pp1 ELSE 0 END AS p1, CASE WHEN ap1 > 0 THEN tp1 / ap1 ELSE 0 END AS r1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
             CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_ FROM m),
s AS (SELECT model_name, model_version, actual_label,
             rank() OVER w + (count(*) OVER (PARTITION BY model_name, model_version, score) - 1) / 2.0 AS r
      FROM model_scores WHERE score IS NOT NULL AND actual_label IS NOT NULL
      WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score)),
a AS (SELECT model_name, model_version, sum(r) FILTER (WHERE actual_label = 1) AS rs,
             count_if(actual_label = 1) AS n1, count_if(actual_label <> 1) AS n0 FROM s GROUP BY ALL)
SELECT f.model_name, f.model_version, n, hit / n AS accuracy, (p0 * ap0 + p1 * ap1) / (ap0 + ap1) AS precision,
       (r0 * ap0 + r1 * ap1) / (ap0 + ap1) AS recall, (f0 * ap0 + f1_ * ap1) / (ap0 + ap1) AS f1,
       CASE WHEN n1 > 0 AND n0 > 0 THEN (rs - n1 * (n1 + 1) / 2.0) / (n1 * n0) END AS roc_auc
FROM f LEFT JOIN a USING (model_name, model_version)
"""

# confusion_matrix_scores: all four cells per model version
CONFUSION_MATRIX_SCORES_SQL = f"""
WITH l AS (SELECT * FROM model_scores WHERE {_L}),
g AS (SELECT DISTINCT model_name, model_version FROM l),
cells AS (SELECT * FROM g, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)),
c AS (SELECT model_name, model_version, actual_label AS actual, predicted_label AS predicted, count(*) AS n
      FROM l GROUP BY ALL)
SELECT model_name, model_version, actual::INTEGER AS actual, predicted::INTEGER AS predicted,
       coalesce(n, 0)::BIGINT AS "count"
FROM cells LEFT JOIN c USING (model_name, model_version, actual, predicted)
"""

# roc_curve_scores: thresholds by descending score, collinear points dropped, trapezoid AUC, thinned
ROC_CURVE_SCORES_SQL = """
WITH s AS (SELECT model_name, model_version, score, count_if(actual_label = 1) AS pos,
                  count_if(actual_label <> 1) AS neg
           FROM model_scores WHERE score IS NOT NULL AND actual_label IS NOT NULL GROUP BY ALL),
z AS (SELECT model_name, model_version, sum(pos) AS P, sum(neg) AS N FROM s GROUP BY ALL HAVING P > 0 AND N > 0),
c AS (SELECT s.model_name, s.model_version, -score AS k,
             sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, P, N
      FROM s JOIN z USING (model_name, model_version)
      WINDOW w AS (PARTITION BY s.model_name, s.model_version ORDER BY score DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, lag(tp) OVER w AS tp0, lag(fp) OVER w AS fp0, lead(tp) OVER w AS tp2, lead(fp) OVER w AS fp2
      FROM c WINDOW w AS (PARTITION BY model_name, model_version ORDER BY k)),
kept AS (SELECT model_name, model_version, k, fp / N AS fpr, tp / P AS tpr FROM d
         WHERE tp0 IS NULL OR tp2 IS NULL OR NOT (tp2 - 2 * tp + tp0 = 0 AND fp2 - 2 * fp + fp0 = 0)
         UNION ALL SELECT model_name, model_version, '-inf'::DOUBLE, 0, 0 FROM z),
ar AS (SELECT *, lag(fpr) OVER w AS f0, lag(tpr) OVER w AS t0,
              row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY model_name, model_version) AS m
       FROM kept WINDOW w AS (PARTITION BY model_name, model_version ORDER BY k)),
au AS (SELECT model_name, model_version, sum(coalesce((fpr - f0) * (tpr + t0) / 2, 0)) AS auc FROM ar GROUP BY ALL),
th AS (SELECT ar.*, auc FROM ar JOIN au USING (model_name, model_version)
       WHERE i % (CASE WHEN m > 200 THEN m // 200 ELSE 1 END) = 0)
SELECT model_name, model_version,
       (row_number() OVER (PARTITION BY model_name, model_version ORDER BY k) - 1)::INTEGER AS pos, fpr, tpr, auc
FROM th
"""

# leaderboard_from_scores: rank by accuracy desc, ties by name and version
LEADERBOARD_FROM_SCORES_SQL = f"""
WITH m AS (SELECT model_name, model_version, count(*) AS n, avg((actual_label = predicted_label)::INT) AS accuracy
           FROM model_scores WHERE {_L} GROUP BY ALL)
SELECT row_number() OVER (ORDER BY accuracy DESC, model_name, model_version)::INTEGER AS rank,
       model_name, model_version, n, accuracy FROM m
"""
