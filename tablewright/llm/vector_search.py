"""Exact nearest vectors by inner product over a vector-approximation file.

The file holds vectors in blocks. Beside a block's exact components stand their
cells: each dimension's range is cut into 256 even steps, one byte a component.
A search first scans the cells, which bound every score from both sides, then
reads exact vectors in the order of their upper bounds until no other vector can
reach the k best. Every block gives its own k best, and the best of those are
the answer, whatever the data look like.

Defined cases: vectors that are null, empty or hold a null or non-finite
component take no part; vectors are compared with those of their own length
only; a query does not find rows of its own id; scores are exact below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.store import stored

#: Rows in a block of vectors, and in a block of queries.
BLOCK, QUERIES = 8192, 2048
CELLS = 256


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["v"].to_list()).astype(np.float64)


def _vector_block(rows: pd.DataFrame) -> pd.DataFrame:
    exact = _matrix(rows)
    low = exact.min(axis=0)
    step = np.maximum(np.ceil((exact.max(axis=0) - low + 1) / CELLS), 1)
    cells = np.minimum((exact - low) // step, CELLS - 1).astype(np.uint8)
    return pd.DataFrame({
        "dims": [exact.shape[1]], "ids": [rows["id"].to_numpy(np.int64).tobytes()], "low": [low.tobytes()],
        "step": [step.tobytes()], "cells": [cells.tobytes()], "exact": [exact.tobytes()]})


def _query_block(rows: pd.DataFrame) -> pd.DataFrame:
    exact = _matrix(rows)
    return pd.DataFrame({
        "dims": [exact.shape[1]], "q": [rows["q"].iloc[0]],
        "asked": [rows["id"].to_numpy(np.int64).tobytes()], "queries": [exact.tobytes()]})


def nearest_in_block(
    query: np.ndarray, own: int, base: np.ndarray, width: float, ids: np.ndarray, exact: np.ndarray, k: int,
) -> list[tuple[int, float]]:
    """The ``k`` best (id, score) of a block. ``base`` are the lower bounds, ``width`` is how far above them scores lie."""
    allowed = np.flatnonzero(ids != own)
    if not len(allowed):
        return []
    base = base[allowed]
    if len(base) > k:
        certain = np.partition(base, -k)[-k]
        allowed, base = allowed[base + width >= certain], base[base + width >= certain]
    order = np.argsort(-base, kind="stable")
    best: list[tuple[float, int]] = []
    for at in range(0, len(order), 32):
        some = order[at : at + 32]
        if len(best) == k and base[some[0]] + width < -best[-1][0]:
            break
        rows = allowed[some]
        best = sorted([*best, *zip((-(exact[rows] @ query)).tolist(), ids[rows].tolist())])[:k]
    return [(i, -s) for s, i in best]


def _search(k: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                x = {n: batch.column(i)[r].as_py() for i, n in enumerate(batch.schema.names)}
                dims = x["dims"]
                ids, asked = np.frombuffer(x["ids"], np.int64), np.frombuffer(x["asked"], np.int64)
                low, step = np.frombuffer(x["low"]), np.frombuffer(x["step"])
                exact, queries = np.frombuffer(x["exact"]).reshape(-1, dims), np.frombuffer(x["queries"]).reshape(-1, dims)
                cells = np.frombuffer(x["cells"], np.uint8).reshape(-1, dims) * step + low
                out = []
                for at in range(0, len(asked), 256):
                    some = queries[at : at + 256]
                    base = some @ cells.T + (np.minimum(some, 0) @ (step - 1))[:, None]
                    width = np.abs(some) @ (step - 1)
                    for i, query in enumerate(some):
                        own = int(asked[at + i])
                        out += [(own, *hit) for hit in nearest_in_block(query, own, base[i], width[i], ids, exact, k)]
                columns = list(zip(*out)) or [[]] * 3
                score = np.clip(np.array(columns[2], np.float64), -2.0**62, 2.0**62).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(columns[0]), pa.int64()), pa.array(list(columns[1]), pa.int64()), pa.array(score)],
                    ["query_id", "vec_id", "score"])
    return rows


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query its ``k`` highest scores over all ``vectors``.

    Both tables are (id, v) with whole-numbered components; ties go to the
    smaller id. Every block of vectors meets every block of queries once.
    """
    parts = 1 + vectors.count() // BLOCK
    asked = 1 + queries.count() // QUERIES
    file = stored(
        vectors.groupBy(F.size("v"), F.pmod(F.xxhash64("id"), F.lit(parts))).applyInPandas(
            _vector_block, "dims int, ids binary, low binary, step binary, cells binary, exact binary"),
        "vector-file")
    blocks = queries.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(asked)).cast("int")).groupBy(
        F.size("v"), "q").applyInPandas(_query_block, "dims int, q int, asked binary, queries binary")
    found = file.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(asked - 1)))).join(blocks, ["dims", "q"]).select(
        "dims", "ids", "low", "step", "cells", "exact", "asked", "queries").mapInArrow(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def scaled(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(id, v): usable vectors with each component x as the whole number floor(scale * x)."""
    return vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
