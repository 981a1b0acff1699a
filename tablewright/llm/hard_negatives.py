"""Hard negatives for contrastive training: near rows of another label.

Vectors lie in tiles of whole numbers. Every tile of anchors is multiplied with
tiles of candidates by Strassen's recursion, which trades one of eight products
of half size for a few additions; the additions are exact on 64-bit integers and
odd sizes are padded with zeros. Each product feeds heaps, one for each anchor,
that hold its best rows so far; heaps of different tiles merge to the same best
rows in any order. The first pass multiplies tiles that can share a label and
keeps each anchor's positives. The second pass knows the positives' scores and
keeps, for each of them, the best rows of other labels within its window.

Defined cases: rows with a null id or label, a null or empty vector, or a null or
non-finite component take no part. Rows that share an id count once, as the one
with the smallest label and vector. Vectors are compared with those of their own
length only. Components beyond ``limit(length)`` are taken as that limit, so that
no score leaves 64 bits; it is above 33 million for 64 dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.store import stored
from tablewright.llm.vector_search import usable

#: Most vectors in a tile of candidates and in a tile of anchors, and anchors multiplied at a time.
CANDIDATES, ANCHORS, SLICE = 16384, 1024, 256
#: Numbers in a tile: long vectors make tiles of fewer rows.
NUMBERS = 1 << 20
#: Labels are dealt to so many kinds of tile.
KINDS = 16
#: Side of a product that is no longer divided.
LEAF = 32


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices, modulo 2^64, by Strassen's recursion."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return _leaf_product(a, b)
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, m, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :m], a[:r, m:], a[r:, :m], a[r:, m:]
    b11, b12, b21, b22 = b[:m, :c], b[:m, c:], b[m:, :c], b[m:, c:]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = p1 + p4 - p5 + p7
    out[:r, c:] = p3 + p5
    out[r:, :c] = p2 + p4
    out[r:, c:] = p1 - p2 + p3 + p6
    return out[:rows, :columns]


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A plain product; through floating point where every sum is exact there, which is many times faster."""
    largest = [max(abs(int(x.max())), abs(int(x.min()))) if x.size else 0 for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def limit(length: int) -> int:
    """Largest component for which a hundred times any score fits 64 bits."""
    return int((2.0**56 / max(length, 1)) ** 0.5)


def best_of(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id, best first."""
    at = np.arange(len(score))
    if len(score) > k:
        at = np.flatnonzero(score >= np.partition(score, -k)[-k])
    return at[np.lexsort((ids[at], -score[at]))[:k]]


def whole_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
) -> DataFrame:
    """(id, label, v): the rows that take part, each component x as the whole number floor(scale * x)."""
    rows = table.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v")


def _dealt(rows: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the tile that each belongs to, and (dims, kind, first, tiles) of every kind.

    A kind with many rows has many tiles, so one label may hold most rows.
    """
    keyed = rows.withColumns({"dims": F.size("v"), "kind": F.pmod(F.xxhash64("label"), F.lit(KINDS)).cast("int")})
    size = F.least(F.lit(most), F.greatest(F.lit(1), F.floor(F.lit(NUMBERS) / F.col("dims"))))
    before = Window.partitionBy("dims").orderBy("kind").rowsBetween(Window.unboundedPreceding, -1)
    kinds = keyed.groupBy("dims", "kind").agg(F.count(F.lit(1)).alias("n")).select(
        "dims", "kind", F.ceil(F.col("n") / size).alias("tiles")).withColumn(
        "first", F.coalesce(F.sum("tiles").over(before), F.lit(0)))
    tile = F.col("first") + F.pmod(F.xxhash64("id"), F.col("tiles"))
    return keyed.join(kinds, ["dims", "kind"]).withColumn("tile", tile).drop("first", "tiles"), kinds


def _packed(names: dict[str, str]):
    """One row for each tile: numbers of 64 bits laid end to end, under the given names."""
    def tile(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        top = limit(key[0])
        out = {"dims": key[0], "kind": key[1], "tile": key[2]}
        for column, name in names.items():
            some = rows[column]
            if column == "v":
                some = np.clip(np.stack(some.to_list()).astype(np.int64), -top, top)
            elif column == "wanted":
                some = np.array([list(w) for row in some for w in row], np.int64)
            out[name] = np.asarray(some, np.int64).tobytes()
        return pd.DataFrame({n: [v] for n, v in out.items()})
    return tile


def _tiles(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    schema = ", ".join(["dims int", "kind int", "tile long", *(f"{n} binary" for n in names.values())])
    return rows.groupBy("dims", "kind", "tile").applyInPandas(_packed(names), schema)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[np.ndarray]]]:
    """The unpacked columns of each pair of tiles, and the scores of one anchor after another."""
    def rows(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
        for at in range(0, len(a), SLICE):
            yield from product(a[at : at + SLICE], b.T)

    for batch in batches:
        for r in range(len(batch)):
            x = {n: batch.column(i)[r].as_py() for i, n in enumerate(batch.schema.names)}
            x |= {n: np.frombuffer(v, np.int64) for n, v in x.items() if isinstance(v, bytes)}
            yield x, rows(x["asked"].reshape(-1, x["dims"]), x["numbers"].reshape(-1, x["dims"]))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names)


def _positive_heaps(k: int):
    """For each anchor of a pair of tiles, its ``k`` best other rows of the same label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, scores in _products(batches):
            out = []
            for own, label, score in zip(x["anchors"].tolist(), x["anchor_labels"], scores):
                at = np.flatnonzero((x["labels"] == label) & (x["ids"] != own))
                at = at[best_of(score[at], x["ids"][at], k)]
                out += zip([own] * len(at), x["ids"][at].tolist(), score[at].tolist())
            yield _batch(out, ["anchor_id", "positive_id", "positive_score"])
    return run


def _window_heaps(k: int, low: int, high: int):
    """For each anchor and positive, the ``k`` best rows of other labels with scores in the positive's window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, scores in _products(batches):
            out, wanted, at = [], x["wanted"].reshape(-1, 3).tolist(), 0
            for own, label, score in zip(x["anchors"].tolist(), x["anchor_labels"], scores):
                other = np.flatnonzero(x["labels"] != label)
                hundredfold = 100 * score[other]
                while at < len(wanted) and wanted[at][0] == own:
                    found = other[(hundredfold >= low * wanted[at][2]) & (hundredfold <= high * wanted[at][2])]
                    found = found[best_of(score[found], x["ids"][found], k)]
                    out += [(*wanted[at], i, s) for i, s in zip(x["ids"][found].tolist(), score[found].tolist())]
                    at += 1
            yield _batch(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def _merged(heaps: DataFrame, keys: list[str], score: str, own: str, k: int) -> DataFrame:
    """The ``k`` best rows of all heaps with the same keys, ranked from 1."""
    best = Window.partitionBy(*keys).orderBy(F.desc(score), own)
    return heaps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor.

    ``vectors`` and ``anchors``, some of the same rows, are as ``whole_vectors``
    gives them. A positive is one of the anchor's ``positives`` nearest rows of its
    own label, by inner product. Its negatives are the ``negatives`` nearest rows
    of other labels that score from ``low`` to ``high`` percent of it. Higher scores
    come first, ties by smaller id. A pair without negatives gives no row.
    """
    dealt, kinds = _dealt(vectors, CANDIDATES)
    kinds = stored(kinds, "kinds-of-tile")
    tiles = stored(_tiles(dealt, {"id": "ids", "label": "labels", "v": "numbers"}), "vector-tiles").drop("kind")
    anchors = stored(_dealt(anchors, ANCHORS)[0], "anchors")
    names = {"id": "anchors", "label": "anchor_labels", "v": "asked"}

    of_kind = _tiles(anchors, names).drop("tile").join(kinds, ["dims", "kind"]).withColumn(
        "tile", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("tiles") - 1))).drop("kind", "first", "tiles")
    found = of_kind.join(tiles, ["dims", "tile"]).mapInArrow(
        _positive_heaps(positives), "anchor_id long, positive_id long, positive_score long")
    wanted = _merged(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.array("anchor_id", "positive_id", "positive_score")).alias("wanted"))

    asking = anchors.join(wanted, anchors["id"] == wanted["anchor_id"]).drop("anchor_id")
    all_tiles = kinds.groupBy("dims").agg(F.sum("tiles").alias("tiles"))
    everywhere = _tiles(asking, names | {"wanted": "wanted"}).drop("tile", "kind").join(all_tiles, "dims").withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).drop("tiles")
    near = everywhere.join(tiles, ["dims", "tile"]).mapInArrow(
        _window_heaps(negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _merged(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
