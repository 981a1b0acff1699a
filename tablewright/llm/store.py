"""Cutting lineage through tables in the shared folder.

A written table survives the loss of any executor; later steps read it instead
of computing its parents again. The folder comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.session import fresh_path


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back."""
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
