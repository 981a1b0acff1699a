"""Structured Streaming jobs: payload flattening, KPI upserts and request
scoring, each restartable from its checkpoint without loss or repeats.

Sinks are idempotent per micro-batch: a batch writes (or rewrites) a folder
named by its batch id, so a batch replayed after a failure replaces its own
output instead of adding to it. The upsert job keeps its current table as
numbered versions: batch k builds version k from the newest version before k,
so replaying batch k rebuilds the same version.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.dedup import keep_one
from tablewright.operators.ml import batch_predict
from tablewright.sources import payloads, versions


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream source needs a folder or a pattern: a single file is
    addressed as a one-name pattern in its folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return os.path.join(os.path.dirname(path), "{" + os.path.basename(path) + "}")
    return path


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_stream_path(spark, path))


def _run(writer, stop_after: int | None) -> StreamingQuery:
    """Run until all available input is processed, or stop after
    ``stop_after`` micro-batches (as an operator stopping the job would)."""
    if stop_after is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime="0 seconds").start()
    while query.isActive:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= stop_after:
            break
        time.sleep(0.2)
    query.stop()
    return query


def flatten_payload_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files: int | None = None, stop_after: int | None = None) -> StreamingQuery:
    """Flatten landed payload files into ``out``/records and ``out``/quarantine."""
    schema = spark.read.parquet(source).schema
    stream = _source(spark, source, schema, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        flat, quarantine = payloads.flatten(batch)
        flat.write.mode("overwrite").parquet(os.path.join(out, "records", f"batch={batch_id}"))
        quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine", f"batch={batch_id}"))

    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), stop_after)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch outputs under ``path`` (empty when none was written yet)."""
    try:
        return spark.read.parquet(path).drop("batch")
    except Exception:
        return spark.createDataFrame([], schema)


def upsert_latest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         key: Sequence[str], order: Sequence[str], max_files: int | None = None,
                         stop_after: int | None = None) -> StreamingQuery:
    """Keep, per key, the row greatest by ``order`` in a versioned table; no
    lateness cutoff, so a late correction replaces the value whenever it lands."""
    schema = spark.read.parquet(source).schema
    stream = _source(spark, source, schema, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # batch k writes version k+1 on top of the newest version written before it
        base_version = max((v for v in versions.committed_versions(spark, table) if v <= batch_id),
                           default=None)
        incoming = keep_one(batch, key, order, keep="last")
        if base_version is not None:
            current = spark.read.parquet(os.path.join(table, f"v{base_version}"))
            incoming = keep_one(current.unionByName(incoming), key, order, keep="last")
        incoming.write.mode("overwrite").parquet(os.path.join(table, f"v{batch_id + 1}"))

    return _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), stop_after)


def score_stream(spark: SparkSession, source: str, model: PipelineModel, features: Sequence[str],
                 out: str, checkpoint: str, max_files: int | None = None, stop_after: int | None = None) -> StreamingQuery:
    """Score arriving requests with ``model`` into a Parquet table (the file
    sink commits each batch exactly once through its log)."""
    schema = spark.read.parquet(source).schema
    stream = _source(spark, source, schema, max_files)
    scored = batch_predict(model, stream, features)
    writer = scored.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _run(writer, stop_after)
