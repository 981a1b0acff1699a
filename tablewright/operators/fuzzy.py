"""Fuzzy deduplication of a text column within a look-ahead window.

The greedy rule — for i ascending, a row still kept drops every later similar
row in its window — means a row is dropped exactly when one of the kept rows
shortly before it is similar. So a scan in the given order needs no pairs: it
holds the kept rows of one window and compares each row with those. A length
and a character-count bound of the Ratcliff/Obershelp ratio spare most exact
ratios, and each pair of texts is compared once, however often it comes.

The order is cut into blocks that are scanned side by side. What a block has to
know of earlier rows, it first finds out by scanning the end of the block before.
Where that differs from what the earlier block really kept, it is scanned again.
"""

from __future__ import annotations

import difflib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.stats import rank_within

BUCKETS = 64
#: Compared pairs that a task remembers.
REMEMBERED = 1 << 20


class _Likeness:
    """Which of some texts are similar to a later one."""

    def __init__(self, texts: Sequence[str], threshold: float):
        self.texts, self.threshold, self.known = texts, threshold, {}
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.counts = np.zeros((len(texts), BUCKETS), np.int32)
        for i, text in enumerate(texts):
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) % BUCKETS
            self.counts[i] = np.bincount(codes, minlength=BUCKETS)

    def any_like(self, earlier: np.ndarray, text: int) -> bool:
        total = (self.lengths[earlier] + self.lengths[text]) * self.threshold - 1e-9
        earlier = earlier[(near := 2 * np.minimum(self.lengths[earlier], self.lengths[text]) >= total)]
        common = np.minimum(self.counts[earlier], self.counts[text]).sum(axis=1)
        matcher = None
        for other in earlier[2 * common >= total[near]].tolist():
            if (other, text) not in self.known:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                if matcher is None:
                    matcher = difflib.SequenceMatcher(None, "", self.texts[text])
                matcher.set_seq1(self.texts[other])
                self.known[other, text] = matcher.ratio() >= self.threshold
            if self.known[other, text]:
                return True
        return False


def _scan(threshold: float, window: int, block: int) -> Callable:
    """Scans one block after the rows before it, or after those known to be kept there (``prior``)."""
    def scan(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_pos")
        codes, texts = pd.factorize(rows["_t"])
        like, start = _Likeness(texts, threshold), key[0] * block
        positions, prior = rows["_pos"].to_numpy(), rows["_prior"].iloc[0]
        given = None if prior is None else set(prior)
        # the kept text at each of the last positions, -1 where none is
        held, dropped, began = np.full(window, -1), [], []
        for pos, text in zip(positions.tolist(), codes.tolist()):
            held[pos % window] = -1
            if pos < start and given is not None:
                keep = pos in given
            else:
                keep = not like.any_like(held[held >= 0], text)
            if keep:
                held[pos % window] = text
            if pos < start:
                if keep and pos > start - window:
                    began.append(pos)
            elif not keep:
                dropped.append(pos)
        end = start + block
        tail = positions[(positions > end - window) & (positions >= start - window)]
        ended = [p for p in tail.tolist() if held[p % window] >= 0]
        return pd.DataFrame({"_blk": [key[0]], "dropped": [dropped], "began": [began], "ended": [ended]})
    return scan


def fuzzy_keep(df: DataFrame, column: str, order_by: Sequence[str], threshold: float = 0.85,
               window: int = 500, block: int = 50_000) -> DataFrame:
    """The rows a greedy fuzzy deduplication keeps (rows with a null value are
    always kept)."""
    block = max(block, window)
    numbered = rank_within(df.where(F.col(column).isNotNull()), [], list(order_by)) \
        .withColumnRenamed("_rank", "_pos")
    # the last rows of a block also go to the next one
    own = F.floor(F.col("_pos") / block)
    lead = F.floor((F.col("_pos") + min(4 * window, block)) / block)
    texts = numbered.select("_pos", F.lower(F.trim(F.col(column))).alias("_t"),
                            F.explode(F.array_distinct(F.array(own, lead))).alias("_blk"))
    scan, schema = _scan(threshold, window, block), "_blk long, dropped array<long>, began array<long>, ended array<long>"
    # a block of leading rows alone follows the last one
    found = texts.withColumn("_prior", F.lit(None).cast("array<long>")).groupBy("_blk").applyInPandas(scan, schema).checkpoint()
    while True:
        ends = found.select((F.col("_blk") + 1).alias("_blk"), F.col("ended").alias("_prior"))
        wrong = found.join(ends, "_blk").where(F.col("began") != F.col("_prior")).select("_blk", "_prior").checkpoint()
        if wrong.isEmpty():
            break
        again = texts.join(wrong, "_blk").groupBy("_blk").applyInPandas(scan, schema)
        found = found.join(wrong, "_blk", "left_anti").unionByName(again).checkpoint()
    dropped = found.select(F.explode("dropped").alias("_pos"))
    # a block's list becomes many rows, more than its size tells
    kept = numbered.join(dropped.hint("merge"), "_pos", "left_anti")
    return kept.drop("_pos").unionByName(df.where(F.col(column).isNull()))
