"""Seeded choices of rows are the same however the table is split into files."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from tablewright.operators import ml
from tablewright.plans import cleaning, models


def test_seeded_rows_do_not_depend_on_file_splits(spark, scratch_dir):
    source = spark.read.parquet(f"{data_dir('sf0.001')}/loan_applications.parquet")
    found = []
    for parts in (2, 4, 8):
        folder = f"{scratch_dir}/split{parts}"
        source.repartition(parts).write.parquet(f"{folder}/loan_applications.parquet")
        sample = cleaning.sample_rows(spark, folder, n=100).collect()
        assert len(sample) == 100 < source.count()
        split = models.stratified_split(spark, folder).collect()
        labelled = spark.read.parquet(f"{folder}/loan_applications.parquet").where("defaulted is not null").select(
            "application_id", "income", "defaulted")
        folds = ml.stratified_folds(labelled, "defaulted", 3).groupBy("fold").agg(F.sum(F.xxhash64("application_id", "income") % 1000)).collect()
        found.append([sorted(map(str, x)) for x in (sample, split, folds)])
    assert found[0] == found[1] == found[2]
