"""Session helpers.

The library never starts a cluster of its own: jobs receive a ``SparkSession``.
``build_session`` exists for command-line runs and tests, with settings suited
to analytics over wide tables (AQE on, UTC clock, Arrow transfer, no web UI).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "tablewright",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the defaults the operators rely on.

    ``checkpoint_dir`` is applied only when the session has none configured;
    on a cluster the deployment names the shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_KEY, None):
        spark.conf.set(CHECKPOINT_KEY, checkpoint_dir)
    shared = spark.conf.get(CHECKPOINT_KEY, None)
    if shared:
        spark.sparkContext.setCheckpointDir(shared)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, streaming checkpoints and lineage cuts live under it, so
    they survive the loss of any executor.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for this session"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder name under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), kind, uuid.uuid4().hex)


def stored(df: DataFrame, kind: str = "steps") -> DataFrame:
    """``df`` written under the shared folder and read back. Like a checkpoint it cuts the
    lineage, but it is compressed and read by column."""
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
