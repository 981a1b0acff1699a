"""Insight jobs: anomaly detection, drivers and root causes, recommendations,
the prioritised insight feed, one orchestrated insight run and the report
tables."""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators import charts, correlate, distribution, forest, insights, profile, quality
from tablewright.operators import timeseries as ts
from tablewright.operators.evaluate import leaderboard
from tablewright.operators.stats import rank_within
from tablewright.session import fresh_path
from tablewright.sources.tables import APPLICATION_NUMERIC, APPLICATION_TEXT, applications, kpi_readings, read_table

IDS = ["application_id", "loaded_at"]
FOREST_FEATURES = APPLICATION_NUMERIC
DRIVER_NUMERIC = ["age", "income", "credit_score", "term_months", "employment_years", "dti_ratio",
                  "interest_rate"]
DRIVER_TEXT = ["category", "status", "channel"]


def isolation_forest_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest scores of complete applications; the 5 % most isolated flagged."""
    return forest.isolation_forest(applications(spark, data_dir), FOREST_FEATURES, IDS, contamination=0.05)


def quality_score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score with its anomaly share from an isolation forest (contamination 0.1)."""
    df = applications(spark, data_dir)
    flags = forest.isolation_forest(df, FOREST_FEATURES, IDS, contamination=0.1)
    row = flags.agg(F.avg(F.col("flagged").cast("double"))).first()[0]
    return quality.quality_score(df, anomaly_pct=100.0 * (row or 0.0),
                                 raw=applications(spark, data_dir, clean=False))


def _ensemble(df: DataFrame, top: int = 50):
    uni = insights.univariate_anomalies(df, IDS, APPLICATION_NUMERIC[:8])
    flags = forest.isolation_forest(df, FOREST_FEATURES, IDS, contamination=0.05)
    bounds = flags.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    span = (bounds["hi"] - bounds["lo"]) if bounds["hi"] is not None else 0.0
    first = FOREST_FEATURES[0]
    fo = flags.where("flagged").join(df.select(*IDS, F.col(first).cast("double").alias("value")), IDS) \
        .select(*IDS, F.lit(first).alias("column_name"), "value", F.lit(None).cast("double").alias("z"),
                (F.col("score") - F.lit(bounds["lo"])) / F.lit(span if span else 1.0),
                F.lit("isolation_forest").alias("method"),
                F.lit(None).cast("double").alias("expected_low"), F.lit(None).cast("double").alias("expected_high"))
    fo = fo.toDF(*IDS, "column_name", "value", "z", "score", "method", "expected_low", "expected_high")
    both = uni.unionByName(fo)
    w = Window.partitionBy(*IDS, "column_name").orderBy(F.col("score").desc(), F.col("method"))
    best = both.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    rows = df.count()
    anomalous = best.select(*IDS).distinct().count()
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("score").desc(), *[F.col(c) for c in IDS], "column_name")))
    return ranked.where(F.col("rank") <= top), 100.0 * anomalous / rows if rows else 0.0


def ensemble_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariate and isolation-forest anomalies, best per (row, column), top 50,
    with the share of rows that are anomalous."""
    top, pct = _ensemble(applications(spark, data_dir).cache())
    return top.withColumn("anomalous_row_pct", F.lit(pct)).orderBy("rank")


def tree_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-3 tree drivers of top-quartile loan amounts."""
    return insights.tree_drivers(applications(spark, data_dir), "loan_amount", DRIVER_NUMERIC, DRIVER_TEXT)


def root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five root causes of loan amount: tree drivers and segment contrasts."""
    df = applications(spark, data_dir).cache()
    return insights.root_causes(insights.tree_drivers(df, "loan_amount", DRIVER_NUMERIC, DRIVER_TEXT),
                                insights.segment_contrast(df, "loan_amount"), "loan_amount")


def _facts(spark: SparkSession, data_dir: str) -> dict:
    df = applications(spark, data_dir).cache()
    summary = profile.dataset_summary(df).first()
    _, anomaly_pct = _ensemble(df)
    trend = ts.trends(ts.series(kpi_readings(spark, data_dir))).cache()
    causes = insights.root_causes(insights.tree_drivers(df, "loan_amount", DRIVER_NUMERIC, DRIVER_TEXT),
                                  insights.segment_contrast(df, "loan_amount"), "loan_amount").cache()
    return {"df": df, "summary": summary, "anomaly_pct": anomaly_pct, "trends": trend, "causes": causes}


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based action list from quality, duplicates, anomalies, trends and root causes."""
    f = _facts(spark, data_dir)
    return insights.recommendations(f["summary"]["missing_pct"], f["summary"]["duplicate_rows"],
                                    f["anomaly_pct"], f["trends"], f["causes"])


INSIGHT_SCHEMA = "priority string, category string, title string, detail string"


def _feed(spark: SparkSession, f: dict) -> DataFrame:
    df, s = f["df"], f["summary"]
    items = []
    quality_figure = 100.0 - s["missing_pct"]
    if quality_figure < 70:
        items.append(("high", "quality", "Low data quality", f"quality {quality_figure:.1f}"))
    elif quality_figure < 90:
        items.append(("medium", "quality", "Data quality could improve", f"quality {quality_figure:.1f}"))
    for r in profile.missing_counts(df).collect():
        pct = 100.0 * r["missing"] / r["rows"] if r["rows"] else 0.0
        if pct > 10:
            items.append(("medium", "missing", f"{r['column_name']} is often missing", f"{pct:.1f}% missing"))
    if s["duplicate_rows"]:
        items.append(("medium", "duplicates", "Duplicate rows", f"{s['duplicate_rows']} rows"))
    for r in profile.describe_numeric(df, APPLICATION_NUMERIC).collect():
        if abs(r["skew"] or 0) > 2:
            items.append(("low", "distribution", f"{r['column_name']} is highly skewed", f"skew {r['skew']:.2f}"))
    for r in correlate.strong_correlations(correlate.pearson_matrix(df, APPLICATION_NUMERIC),
                                           APPLICATION_NUMERIC, 0.7).collect():
        items.append(("medium", "correlation", f"{r['col_a']} and {r['col_b']} move together", f"r = {r['r']}"))
    for r in quality.outlier_report(df, APPLICATION_NUMERIC).collect():
        if r["pct"] > 5:
            items.append(("medium", "outliers", f"{r['column_name']} has many outliers", f"{r['pct']:.1f}%"))
    if f["anomaly_pct"] > 0:
        items.append(("high" if f["anomaly_pct"] > 3 else "low", "anomalies", "Anomalous rows",
                      f"{f['anomaly_pct']:.1f}% of rows"))
    for r in f["causes"].collect():
        items.append(("medium", "root_cause", r["condition"], r["text"]))
    recs = insights.recommendations(s["missing_pct"], s["duplicate_rows"], f["anomaly_pct"], f["trends"],
                                    f["causes"]).collect()
    for r in recs:
        items.append((r["impact"] if r["impact"] in ("high", "medium", "low") else "medium", "recommendation",
                      r["title"], r["evidence"]))
    moving = f["trends"].where(F.col("direction").isin("upward", "downward")).select(
        F.lit("medium").alias("priority"), F.lit("trend").alias("category"),
        F.format_string("%s is %s", "series_key", "direction").alias("title"),
        F.format_string("%.1f%% change", "pct_change").alias("detail"))
    order = F.when(F.col("priority") == "high", 0).when(F.col("priority") == "medium", 1).otherwise(2)
    feed = spark.createDataFrame(items, INSIGHT_SCHEMA).unionByName(moving).withColumn("_order", order)
    counts = feed.groupBy("priority").agg(F.count("*").alias("priority_count"))
    return rank_within(feed, [], ["_order", "category", "title", "detail"]).join(F.broadcast(counts), "priority").select(
        (F.col("_rank") + 1).cast("int").alias("rank"), *feed.columns[:-1], "priority_count").orderBy("rank")


def insight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritised insights over applications, counted by priority."""
    return _feed(spark, _facts(spark, data_dir))


def full_insight_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One orchestrated run over one cached input: trends, anomalies, root
    causes, recommendations, a summary and the quality figure, as one long table."""
    f = _facts(spark, data_dir)
    s = f["summary"]
    quality_row = {"quality": 100.0 - s["missing_pct"], "missing_pct": s["missing_pct"], "anomaly_pct": f["anomaly_pct"]}
    few = [("summary", 1, "rows", json.dumps({"rows": s["n_rows"], "columns": s["n_columns"]})),
           ("summary", 2, "quality", json.dumps(quality_row))]
    # one row for each rule that applies
    recs = insights.recommendations(
        s["missing_pct"], s["duplicate_rows"], f["anomaly_pct"], f["trends"], f["causes"]).collect()
    few += [("recommendations", i, r["title"], json.dumps(r.asDict())) for i, r in enumerate(recs, start=1)]

    def section(name: str, table: DataFrame, rank, item: str) -> DataFrame:
        return table.select(F.lit(name).alias("section"), rank.cast("int").alias("rank"), F.col(item).alias("item"),
                            F.to_json(F.struct(*[c for c in table.columns if c != "_rank"]), {"ignoreNullFields": "false"}).alias("detail"))

    return reduce(DataFrame.unionByName, [
        spark.createDataFrame(few, "section string, rank int, item string, detail string"),
        section("trends", rank_within(f["trends"], [], ["series_key"]), F.col("_rank") + 1, "series_key"),
        section("anomalies", _ensemble(f["df"], 10)[0], F.col("rank"), "column_name"),
        section("root_causes", f["causes"], F.col("rank"), "condition")])


def distributions(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Histogram bins and box figures of every column; columns without values have none."""
    bins = [distribution.histogram(df, c).select(F.lit(c).alias("column_name"), "*") for c in columns]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in columns])))
    boxes = distribution.box_stats(long, "x", "name").withColumnRenamed("name", "column_name")
    return reduce(DataFrame.unionAll, bins), boxes


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report section written as a table from one cached scan; returns
    the index of sections (name, rows, location)."""
    df = applications(spark, data_dir).cache()
    root = fresh_path(spark, "report")
    scores = read_table(spark, data_dir, "model_scores")
    acc = scores.where(F.col("actual_label").isNotNull() & F.col("predicted_label").isNotNull()) \
        .groupBy("model_name", "model_version").agg(
            F.count("*").alias("n"), F.avg((F.col("actual_label") == F.col("predicted_label")).cast("double"))
            .alias("accuracy"))
    summary = profile.dataset_summary(df)
    s = summary.first()
    kpi = spark.createDataFrame([
        ("missing cells", float(s["missing_pct"]), "WARNING" if s["missing_pct"] > 5 else "OK"),
        ("duplicate rows", float(s["duplicate_rows"]), "WARNING" if s["duplicate_rows"] > 0 else "OK")],
        "kpi string, value double, status string")
    bins, boxes = distributions(df, APPLICATION_NUMERIC)
    sections = {
        "overview": summary,
        "quality": quality.quality_score(df, raw=applications(spark, data_dir, clean=False)),
        "statistics": profile.describe_numeric(df, APPLICATION_NUMERIC),
        "correlations": correlate.pearson_matrix(df, APPLICATION_NUMERIC),
        "distributions": bins,
        "boxes": boxes,
        "loan_totals": charts.grouped_agg(df, "category", "loan_amount"),
        "outliers": quality.outlier_report(df, APPLICATION_NUMERIC),
        "categories": profile.categorical_summary(df, APPLICATION_TEXT, ["is_existing_customer"]),
        "models": leaderboard(acc, "accuracy", ["model_name", "model_version"]),
        "insights": _feed(spark, _facts(spark, data_dir)),
        "kpis": kpi,
    }
    index = []
    for name, table in sections.items():
        path = os.path.join(root, name)
        table.write.parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "section string, rows long, path string")
