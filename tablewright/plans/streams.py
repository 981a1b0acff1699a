"""Streaming jobs run to completion over the stored tables.

Each job streams the table's files through a checkpointed query (trigger
available-now), then returns the table the stream maintains.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.models import SERVING_FEATURES, serving_model
from tablewright.session import fresh_path
from tablewright.sources import versions
from tablewright.sources.payloads import FLAT_COLUMNS
from tablewright.sources.tables import table_path
from tablewright.streaming import jobs


def stream_flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau records flattened continuously from landed payload files."""
    root = fresh_path(spark, "payload_stream")
    jobs.flatten_payload_stream(spark, table_path(data_dir, "api_payloads"), os.path.join(root, "out"),
                                os.path.join(root, "checkpoint"))
    return spark.read.parquet(os.path.join(root, "out", "records")).select(*FLAT_COLUMNS)


def stream_upsert_kpi_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of each series day maintained from a stream of readings."""
    root = fresh_path(spark, "kpi_stream")
    table = os.path.join(root, "current")
    jobs.upsert_latest_stream(spark, table_path(data_dir, "kpi_readings"), table,
                              os.path.join(root, "checkpoint"), ["series_key", "reading_date"],
                              ["ingested_at", "reading_id"])
    return versions.read_current(spark, table).select(
        "series_key", "reading_date", "reading_id", "metric", "value", "unit", "source", "ingested_at")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored continuously by the active default model."""
    model, _ = serving_model(spark, data_dir)
    root = fresh_path(spark, "score_stream")
    jobs.score_stream(spark, table_path(data_dir, "score_requests"), model, SERVING_FEATURES,
                      os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    return spark.read.parquet(os.path.join(root, "out"))


# stream_upsert_kpi_readings: the latest reading per (series, day)
STREAM_UPSERT_KPI_READINGS_SQL = """
SELECT series_key, reading_date, reading_id, metric, value, unit, source, ingested_at FROM kpi_readings
QUALIFY row_number() OVER (PARTITION BY series_key, reading_date ORDER BY ingested_at DESC, reading_id DESC) = 1
"""
