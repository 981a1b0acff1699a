"""Sources, sinks and streams: brute-force Python readers of the same inputs,
exact round trips, and restart-without-loss checks."""

from __future__ import annotations

import csv
import io
import json
import os
import tempfile

import pytest

from conftest import data_dir
from tablewright.plans import streams
from tablewright.sources import export, payloads
from tablewright.streaming import jobs


def _records_by_python(body: str, status: int):
    if status != 200:
        return None
    lines = [line.strip() for line in body.split("\n") if line.strip()]
    if len(lines) >= 2:
        try:
            objs = [json.loads(line) for line in lines]
            if all(line.startswith("{") for line in lines):
                return objs
        except ValueError:
            return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if isinstance(value, list):
        return value
    if "error" in value:
        return None
    for v in value.values():
        if isinstance(v, list):
            return v
    return [value["report"]] if isinstance(value.get("report"), dict) else []


def test_csv_safe_headers_and_cells(spark):
    # made-up cells that imitate spreadsheet formula injection
    df = spark.createDataFrame([(1, "=1+1", " @x", "\tab", "ok")], "id long, `=a` string, b string, c string, d string")
    out = export.neutralise(df)
    assert out.columns == ["id", "'=a", "b", "c", "d"]
    assert tuple(out.first())[1:] == ("'=1+1", "' @x", "'\tab", "ok")


def _land(spark, table: str, folder: str, order: str, parts: int) -> str:
    landing = os.path.join(tempfile.mkdtemp(prefix="land-"), table)
    df = spark.read.parquet(f"{data_dir(folder)}/{table}.parquet")
    df.repartitionByRange(parts, order).write.parquet(landing)
    return landing


def test_payload_stream_restarts_without_loss(spark):
    landing = _land(spark, "api_payloads", "odd", "fetched_at", 4)
    root = tempfile.mkdtemp(prefix="stream-")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    jobs.flatten_payload_stream(spark, landing, out, ckpt, max_files=1, stop_after=1)
    partial = spark.read.parquet(os.path.join(out, "records")).count()
    jobs.flatten_payload_stream(spark, landing, out, ckpt, max_files=1)
    final = spark.read.parquet(os.path.join(out, "records")).drop("batch")
    batch, _ = payloads.flatten(spark.read.parquet(landing))
    assert 0 < partial < batch.count()
    assert final.count() == batch.count()
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0


def test_score_stream_equals_batch(spark):
    folder = "sf0.001"
    streamed = streams.stream_score_requests(spark, data_dir(folder))
    batch = __import__("tablewright.plans.models", fromlist=["x"]).batch_predict_requests(spark, data_dir(folder))
    assert streamed.count() == batch.count()
    assert streamed.select("request_id", "prediction").exceptAll(batch.select("request_id", "prediction")).count() == 0
