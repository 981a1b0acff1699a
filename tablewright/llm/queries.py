"""The corpus jobs over stored tables: functions of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import decontaminate, lines, mixing, near_duplicates, packing, phrases, pseudonyms, sharding
from tablewright.llm import substrings, toxicity, vector_search, web_archives
from tablewright.sources.tables import read_table

SHARDS = 8
#: Stands for the secret that a deployment passes to ``with_pseudonyms``.
PSEUDONYM_KEY = b"replace this key"
NEIGHBOURS = 5


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, for even training readers."""
    return sharding.equal_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same format."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, PSEUDONYM_KEY)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: one row per record."""
    archives = web_archives.write_archives(read_table(spark, data_dir, "pages"))
    return web_archives.read_archives(archives, with_data=False).where("last").select(
        F.col("id").alias("page_id"), F.col("end_byte").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once word sequences that stand earlier in the corpus are gone."""
    kept = substrings.remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return substrings.digests(kept).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, up to a few edits."""
    return decontaminate.benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as tokens in sequences of 4096; the tokenizer file is in ``TOKENIZER_DIR`` unless given."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_sequences(read_table(spark, data_dir, "documents"), path).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, exactly."""
    vectors = vector_search.scaled(read_table(spark, data_dir, "embeddings"))
    return vector_search.nearest_vectors(vectors, vectors.where("id % 50 = 0"), NEIGHBOURS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document is in, and which one of it stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of three and more lines that stand earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without the third of labels that is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most unexpectedly."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes of every document."""
    return mixing.mixed_sizes(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
