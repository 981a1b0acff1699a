"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then passages that stand earlier in the corpus, near copies
and documents that hold benchmark items; what is left is packed. Each stage's
result is written to the shared folder and read by the next one, so a lost
executor costs no more than its part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import decontaminate, lines, near_duplicates, packing, toxicity
from tablewright.llm.store import stored
from tablewright.sources.tables import read_table


def _free(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the threshold; the score is learnt from the labels of two thirds."""
    labels = read_table(spark, data_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    name = _free(docs, "toxicity")
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels), name=name)
    return scored.where(F.col(name) < toxicity.THRESHOLD).drop(name)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated passages; those of which nothing is left go."""
    name = _free(docs, "lines_removed")
    cut = lines.drop_repeated_lines(docs, count_col=name).where((F.col(name) == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col(name) == 0, F.col("n_chars")).otherwise(size))
    return cut.drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_sequences(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
