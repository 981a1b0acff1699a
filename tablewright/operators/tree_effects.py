"""Exact Shapley values of decision trees and random forests.

A forest's probability is the mean of its trees', and a tree's is the sum over its
leaves of the leaf's share of the class, counted where a row ends up. So the values of
each leaf can be found apart and added. Mix a row with a reference, some features from
one and some from the other: the mix reaches a leaf if every feature on the way there
comes from a side that meets all of its conditions. Only two things matter, then: the
features with which the row fails, and those with which the reference fails. One pass
over the table counts the references of a leaf by the set of features they fail with.
From these counts follow the values of every set that a row can fail with, and a second
pass reads them off. Every row of the table is a reference, every order of the features
counts, and the work grows with rows times nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.additive import vector_features
from tablewright.session import fresh_path

#: Numbers in the table of all leaves' values, 4 bytes each; it is sent to every executor.
MOST_VALUES = 1 << 25
#: A leaf's set of failed features is kept in 16 bits.
MOST_FEATURES = 16


@dataclass
class Forest:
    """The nodes of all trees, one after the other. A leaf has no children."""
    column: np.ndarray
    feature: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    threshold: np.ndarray
    categories: dict[int, np.ndarray]
    roots: list[int]
    paths: dict[int, tuple[int, ...]] = field(default_factory=dict)

    def __post_init__(self):
        waiting = [(root, ()) for root in self.roots]
        while waiting:
            node, path = waiting.pop()
            if self.left[node] < 0:
                self.paths[node] = path
                continue
            f = int(self.feature[node])
            path = path if f in path else (*path, f)
            waiting += [(self.left[node], path), (self.right[node], path)]
        self.starts, at = {}, 0
        for leaf, path in self.paths.items():
            self.starts[leaf] = at
            at += 1 << len(path)
        self.sets = at

    def size(self) -> int:
        """Numbers in the table of values."""
        return sum(len(p) << len(p) for p in self.paths.values())

    def failures(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf with the set of features that each row of ``x`` fails with on the way there; bit i is the i-th of its path."""
        waiting = [(root, np.zeros(len(x), np.uint16), ()) for root in self.roots]
        while waiting:
            node, failed, path = waiting.pop()
            if self.left[node] < 0:
                yield node, failed
                continue
            f, column = int(self.feature[node]), x[:, self.column[node]]
            path = path if f in path else (*path, f)
            goes_left = np.isin(column, self.categories[node]) if node in self.categories else column <= self.threshold[node]
            bit = np.uint16(1 << path.index(f))
            waiting.append((self.left[node], failed | np.where(goes_left, np.uint16(0), bit), path))
            waiting.append((self.right[node], failed | np.where(goes_left, bit, np.uint16(0)), path))


def exported_forest(model: PipelineModel, sample: DataFrame, features: Sequence[str]) -> Forest | None:
    """The trees of a fitted tree or forest for two classes; None for other models and for trees too large to explain this way."""
    last = model.stages[-1]
    if not isinstance(last, (DecisionTreeClassificationModel, RandomForestClassificationModel)) or last.numClasses != 2:
        return None
    names = vector_features(model, sample)
    if len(features) > MOST_FEATURES or not set(names) <= set(features):
        return None
    path = fresh_path(sample.sparkSession, "trees")
    last.write().save(path)
    saved = sample.sparkSession.read.parquet(f"{path}/data")
    if "nodeData" in saved.columns:
        saved = saved.select("treeID", "nodeData.*")
    else:
        saved = saved.withColumn("treeID", F.lit(0))
    nodes = saved.select(
        "treeID", "id", "leftChild", "rightChild", "split.*", F.col("impurityStats")[1].alias("ones"),
        F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b).alias("all")).orderBy("treeID", "id").toPandas()
    tree = nodes["treeID"].to_numpy()
    roots = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]])
    first = roots[np.cumsum(np.r_[True, tree[1:] != tree[:-1]]) - 1]
    inner = nodes["leftChild"].to_numpy() >= 0
    column = np.where(inner, nodes["featureIndex"], 0).astype(int)
    sides = nodes["leftCategoriesOrThreshold"]
    by_category = inner & (nodes["numCategories"].to_numpy() >= 0)
    forest = Forest(
        column, np.array([features.index(names[c]) for c in column]),
        np.where(inner, nodes["leftChild"] + first, -1), np.where(inner, nodes["rightChild"] + first, -1),
        (nodes["ones"] / nodes["all"].where(nodes["all"] > 0, 1.0)).to_numpy() / len(roots),
        np.array([s[0] if i and not c else 0.0 for s, i, c in zip(sides, inner, by_category)]),
        {int(n): np.array(sides[n], float) for n in np.flatnonzero(by_category)}, [int(r) for r in roots])
    return forest if forest.size() <= MOST_VALUES else None


def _counts(forest) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(forest.value.sets, np.int64)
        for batch in batches:
            if len(batch):
                for leaf, failed in forest.value.failures(np.stack(batch["x"].to_list())):
                    found, at = np.bincount(failed), forest.value.starts[leaf]
                    total[at : at + len(found)] += found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"place": seen, "n": total[seen]})
    return run


def leaf_values(shares: np.ndarray) -> np.ndarray:
    """(leaves, 2^d, d): what a row that fails with each set gets for each feature.

    ``shares`` (leaves, 2^d) are the references by the set they fail with. A mix reaches
    the leaf if it takes from the row all that the reference fails with, s features, and
    nothing that the row fails with, r features. In a random order the last of the s
    completes the way, or the first of the r closes it; references that fail with one of
    the r never get there.
    """
    n, sets = shares.shape
    d = sets.bit_length() - 1
    every = np.arange(sets)
    size = (every[:, None] >> np.arange(d) & 1).sum(axis=1)
    # references whose s failures all lie within each set
    within = np.zeros((d + 1, n, sets))
    for s in range(d + 1):
        within[s][:, size == s] = shares[:, size == s]
    for i in range(d):
        has = every[every >> i & 1 == 1]
        within[:, :, has] += within[:, :, has ^ (1 << i)]
    out = np.zeros((n, sets, d))
    rest = sets - 1 - every
    for s in range(d + 1):
        opened = np.array([factorial(s - 1) * factorial(r) / factorial(s + r) if s else 0.0 for r in range(d + 1)])[size]
        closed = np.array([factorial(s) * factorial(r - 1) / factorial(s + r) if r else 0.0 for r in range(d + 1)])[size]
        meeting = within[s][:, rest]
        for i in range(d):
            fails = every >> i & 1 == 1
            with_it = meeting - within[s][:, rest & ~(1 << i)]
            out[:, :, i] += np.where(fails, -closed * meeting, opened * with_it)
    return out


def _tables(forest: Forest, counts: np.ndarray, rows: int) -> dict[int, np.ndarray]:
    """Each leaf's values, found together for leaves with equally many features on their way."""
    by_length: dict[int, list[int]] = {}
    for leaf, path in forest.paths.items():
        by_length.setdefault(len(path), []).append(leaf)
    tables = {}
    for d, leaves in by_length.items():
        step = max((1 << 16) >> d, 1)
        for at in range(0, len(leaves), step):
            some = leaves[at : at + step]
            shares = np.stack([counts[forest.starts[leaf] : forest.starts[leaf] + (1 << d)] for leaf in some]) / rows
            values = leaf_values(shares) * forest.value[some][:, None, None]
            tables.update(zip(some, values.astype(np.float32)))
    return tables


def contributions(vectors: DataFrame, forest: Forest, p: int) -> Callable[[Column], Column]:
    """A function of a column of assembled vectors that gives its rows' contributions, with
    all rows of ``vectors``, a table with the one column ``x``, as references."""
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast(forest)
    found = vectors.mapInPandas(_counts(shared), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(forest.sets)
    counts[found["place"]] = found["n"]
    # every row is counted once at each leaf
    any_leaf = next(iter(forest.paths))
    rows = counts[forest.starts[any_leaf] : forest.starts[any_leaf] + (1 << len(forest.paths[any_leaf]))].sum()
    tables = context.broadcast(_tables(forest, counts, max(rows, 1)))

    def values(column: pd.Series) -> pd.Series:
        x = np.stack(column.to_list()) if len(column) else np.zeros((0, 1))
        total = np.zeros((len(x), p))
        for leaf, failed in shared.value.failures(x):
            total[:, shared.value.paths[leaf]] += tables.value[leaf][failed]
        return pd.Series(list(total), dtype=object)

    udf = F.pandas_udf(values, "array<double>")
    return lambda column: udf(column)


def tree_contributions(model: PipelineModel, scored: DataFrame, features: Sequence[str]) -> Column | None:
    """The contributions of a tree or forest as a column over ``scored``, the model's own output; None for other models."""
    forest = exported_forest(model, scored.select(*features), features)
    if forest is None:
        return None
    return contributions(scored.select(vector_to_array("features").alias("x")), forest, len(features))(vector_to_array("features"))
