"""Isolation forest: planted outliers among generated points must score highest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F


def test_training_rows_are_dealt_to_enough_tasks(spark):
    from tablewright.operators import ml
    one = spark.range(1000).coalesce(1)
    parts = ml.spread(one, 50).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) >= 20 and max(r["count"] for r in parts) <= 60
    assert ml.spread(one, 1000) is one


def test_a_hundred_thousand_training_rows_are_not_one_task(spark):
    from tablewright.operators import ml
    parts = ml.spread(spark.range(100_000).coalesce(1)).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in parts) <= 51_000
