"""Model evaluation from prediction tables: classification metrics, confusion
matrices, ROC curves and leaderboards, per model (group) at once.

Ranks for AUC and ROC thresholds are computed per distinct score with
distributed running totals, so a model with many rows never sorts its whole
score column in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.stats import running_totals

LOWER_IS_BETTER = ("rmse", "mae", "mape", "mse")


def classification_metrics(df: DataFrame, by: Sequence[str], actual: str, predicted: str,
                           score: str | None = None, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """n, accuracy and class-count-weighted precision, recall and F1 per group;
    roc_auc by the rank-sum formula with average ranks for tied scores."""
    by = list(by)
    labelled = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    aggs = [F.count("*").alias("n"), F.count_if(F.col(actual) == F.col(predicted)).alias("_hit")]
    for c in classes:
        aggs += [F.count_if((F.col(actual) == c) & (F.col(predicted) == c)).alias(f"_tp{c}"),
                 F.count_if(F.col(predicted) == c).alias(f"_pp{c}"),
                 F.count_if(F.col(actual) == c).alias(f"_ap{c}")]
    agg = labelled.groupBy(*by).agg(*aggs)

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)

    prec = {c: ratio(f"_tp{c}", f"_pp{c}") for c in classes}
    rec = {c: ratio(f"_tp{c}", f"_ap{c}") for c in classes}
    f1 = {c: F.when(prec[c] + rec[c] > 0, 2 * prec[c] * rec[c] / (prec[c] + rec[c])).otherwise(0.0)
          for c in classes}
    total = sum(F.col(f"_ap{c}") for c in classes)

    def weighted(m):
        return sum(m[c] * F.col(f"_ap{c}") for c in classes) / total

    metrics = agg.select(*by, "n", (F.col("_hit") / F.col("n")).alias("accuracy"),
                         weighted(prec).alias("precision"), weighted(rec).alias("recall"),
                         weighted(f1).alias("f1"))
    if score is None:
        return metrics.withColumn("roc_auc", F.lit(None).cast("double"))
    return metrics.join(roc_auc(df, by, actual, score), by, "left")


def _score_counts(df: DataFrame, by: Sequence[str], actual: str, score: str) -> DataFrame:
    scored = df.where(F.col(actual).isNotNull() & F.col(score).isNotNull())
    return scored.groupBy(*by, score).agg(F.count_if(F.col(actual) == 1).alias("pos"),
                                          F.count_if(F.col(actual) != 1).alias("neg"))


def roc_auc(df: DataFrame, by: Sequence[str], actual: str, score: str) -> DataFrame:
    """Mann-Whitney AUC per group: (Σ average ranks of positives − n1(n1+1)/2)/(n1·n0)."""
    by = list(by)
    counts = _score_counts(df, by, actual, score).withColumn("_all", F.col("pos") + F.col("neg"))
    rt = running_totals(counts, by, score, ["_all"])
    avg_rank = F.col("_all_before") + (F.col("_all") + 1) / 2.0
    sums = rt.groupBy(*by).agg(F.sum(F.col("pos") * avg_rank).alias("_rs"), F.sum("pos").alias("_n1"),
                               F.sum("neg").alias("_n0"))
    auc = (F.col("_rs") - F.col("_n1") * (F.col("_n1") + 1) / 2.0) / (F.col("_n1") * F.col("_n0"))
    return sums.select(*by, F.when((F.col("_n1") > 0) & (F.col("_n0") > 0), auc).alias("roc_auc"))


def confusion_matrix(df: DataFrame, by: Sequence[str], actual: str, predicted: str,
                     classes: Sequence[int] = (0, 1)) -> DataFrame:
    """(by..., actual, predicted, count) with every class pair present per group."""
    by = list(by)
    labelled = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    counts = labelled.groupBy(*by, actual, predicted).agg(F.count("*").alias("count"))
    groups = labelled.select(*by).distinct()
    grid = groups.select(*by, F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in classes for p in classes])))
    counts = counts.withColumnRenamed(actual, "actual").withColumnRenamed(predicted, "predicted")
    out = grid.join(counts, [*by, "actual", "predicted"], "left")
    return out.select(*by, F.col("actual").cast("int").alias("actual"),
                      F.col("predicted").cast("int").alias("predicted"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def roc_curve(df: DataFrame, by: Sequence[str], actual: str, score: str, max_points: int = 200) -> DataFrame:
    """ROC points per group: (0,0) then one point per distinct score descending
    without those on a line between their neighbours, the first and last kept; trapezoid AUC over the kept points, then
    thinned to about ``max_points`` for display."""
    by = list(by)
    counts = _score_counts(df, by, actual, score)
    desc = counts.withColumn("_neg_score", -F.col(score))
    rt = running_totals(desc, by, "_neg_score", ["pos", "neg"])
    sizes = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    pts = rt.join(F.broadcast(sizes), by).where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        *by, "_neg_score", (F.col("pos_before") + F.col("pos")).alias("tp"),
        (F.col("neg_before") + F.col("neg")).alias("fp"), "_P", "_N")
    w = Window.partitionBy(*by).orderBy("_neg_score")
    d = pts.select("*", F.lag("tp").over(w).alias("_tp0"), F.lag("fp").over(w).alias("_fp0"),
                    F.lead("tp").over(w).alias("_tp2"), F.lead("fp").over(w).alias("_fp2"))
    collinear = ((F.col("_tp2") - 2 * F.col("tp") + F.col("_tp0")) == 0) & \
                ((F.col("_fp2") - 2 * F.col("fp") + F.col("_fp0")) == 0)
    kept = d.where(F.col("_tp0").isNull() | F.col("_tp2").isNull() | ~collinear).select(
        *by, "_neg_score", (F.col("fp") / F.col("_N")).alias("fpr"), (F.col("tp") / F.col("_P")).alias("tpr"))
    origin = sizes.where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        *by, F.lit(float("-inf")).alias("_neg_score"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    kept = origin.unionByName(kept)
    area = kept.select("*", F.lag("fpr").over(w).alias("_f0"), F.lag("tpr").over(w).alias("_t0"))
    auc = area.groupBy(*by).agg(F.sum(F.coalesce((F.col("fpr") - F.col("_f0")) * (F.col("tpr") + F.col("_t0")) / 2,
                                                 F.lit(0.0))).alias("auc"),
                                F.count("*").alias("_m"))
    numbered = kept.select("*", (F.row_number().over(w) - 1).alias("_i")).join(auc, by)
    step = F.when(F.col("_m") > max_points, F.floor(F.col("_m") / max_points)).otherwise(1)
    thinned = numbered.where(F.col("_i") % step == 0)
    return thinned.select(*by, (F.row_number().over(w) - 1).cast("int").alias("pos"), "fpr", "tpr", "auc")


def leaderboard(metrics: DataFrame, metric: str, tie_break: Sequence[str]) -> DataFrame:
    """1-based rank by ``metric`` (descending unless lower is better), ties by ``tie_break``."""
    order = F.col(metric).asc() if metric in LOWER_IS_BETTER else F.col(metric).desc()
    w = Window.orderBy(order, *[F.col(c).asc() for c in tie_break])
    return metrics.select(F.row_number().over(w).cast("int").alias("rank"), *metrics.columns)
