"""Removal of word sequences that the corpus already holds further up.

Windows of ``length`` consecutive words are found by doubling: only where a
window of half the length repeats can one of full length repeat. Of the half
windows inside a full one, the one with the smallest hash stands for it, so that
equal windows are always stood for by equal halves and a sixth of all positions
is enough to count. Full windows are hashed and counted only around repeated
halves. A window whose words also start earlier (smaller id, or the same text
further up) is a repeat, and every word that a repeat covers is removed. Windows
are judged on the texts as they come, not on what is left of them. In an exact
copy of an earlier text every window is a repeat, so copies are not counted.

Defined cases: null texts count as empty; shorter texts have no window; rows
without an id keep their words; rows that share an id are each compared with
other ids and with themselves, not with each other. What is known of an id is
therefore told by the hashes of its windows, which each row looks up in its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import texts, window_hashes, word_hashes

LENGTH = 20
_LOW = np.uint64((1 << 20) - 1)


def stand_ins(half: np.ndarray, length: int) -> np.ndarray:
    """For each full window, the position of its half window of smallest hash."""
    inside = length - length // 2 + 1
    size = len(half) - inside + 1
    if size <= 0:
        return np.zeros(0, np.int64)
    least = (half & ~_LOW) | (np.arange(len(half), dtype=np.uint64) & _LOW)
    reach = 1
    while 2 * reach <= inside:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < inside:
        least = np.minimum(least[:size], least[inside - reach : inside - reach + size])
    starts = np.arange(size, dtype=np.uint64)
    return (starts + ((least[:size] - starts) & _LOW)).astype(np.int64)


def _firsts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position of each distinct value, and for every position how often its value stands here."""
    _, first, back, times = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    return first, times[back]


def _among(hashes: np.ndarray, listed: pa.ListScalar) -> np.ndarray:
    """Which hashes are in the list; a null list is empty."""
    if listed.values is None:
        return np.zeros(len(hashes), bool)
    return np.isin(hashes.view(np.int64), listed.values.to_numpy())


class _Windows:
    """One text's words with the windows that may repeat."""

    def __init__(self, text: bytes | None, length: int):
        self.length = length
        self.hashes = word_hashes(text or b"")
        self.half = window_hashes(self.hashes if len(self.hashes) >= length else self.hashes[:0], length // 2)
        self.by = stand_ins(self.half, length)
        self.places = self.by[np.append(True, self.by[1:] != self.by[:-1])] if len(self.by) else self.by
        if len(self.places):
            self.first, self.times = _firsts(self.half[self.places])

    def candidates(self, lone: pa.ListScalar) -> np.ndarray:
        """Starts of full windows whose half's hash is not in ``lone``, the ones that stand nowhere else."""
        if not len(self.places):
            return self.places
        repeated = np.zeros(len(self.half), bool)
        repeated[self.places] = True
        repeated[self.places[(self.times == 1) & _among(self.half[self.places], lone)]] = False
        return np.flatnonzero(repeated[self.by])

    def full(self, starts: np.ndarray, salt: int = 0) -> np.ndarray:
        """Hash of the full window at each start."""
        return window_hashes(self.hashes, self.length, salt)[starts]


def _half_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids, values = [], []
                for i, text, copy in zip(part.column(0).to_pylist(), texts(part.column(1)), part.column(2).to_pylist()):
                    if copy or i is None:
                        continue
                    w = _Windows(text, length)
                    if len(w.places):
                        ids.append(np.full(len(w.first), i, np.int64))
                        values.append(w.half[w.places[w.first]].view(np.int64))
                if ids:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (values, ids)], ["h", "id"])
    return rows


def _full_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                out: list[list[np.ndarray]] = [[], [], []]
                for i, text, copy, lone in zip(
                        part.column(0).to_pylist(), texts(part.column(1)), part.column(2).to_pylist(), part.column(3)):
                    if copy or i is None:
                        continue
                    w = _Windows(text, length)
                    starts = w.candidates(lone)
                    if len(starts):
                        h, first = np.unique(w.full(starts), return_index=True)
                        g = w.full(starts[first], 1)
                        for x, y in zip(out, (h.view(np.int64), g.view(np.int64), np.full(len(first), i, np.int64))):
                            x.append(y)
                if out[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["h", "g", "id"])
    return rows


def _kept(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                words, removed, kept = [], [], []
                for i, text, copy, lone, new in zip(
                        part.column(0).to_pylist(), texts(part.column(1)), part.column(2).to_pylist(),
                        part.column(3), part.column(4)):
                    if copy:
                        own = (text or b"").split()
                        gone = len(own) if len(own) >= length else 0
                        words.append(len(own))
                        removed.append(gone)
                        kept.append(b"" if gone else b" ".join(own))
                        continue
                    w = _Windows(text, length)
                    own, stays = (text or b"").split(), np.ones(len(w.hashes), bool)
                    starts = w.candidates(lone) if i is not None else w.places[:0]
                    if len(starts):
                        repeat = np.zeros(len(own) + 1, np.int64)
                        repeat[starts] = 1
                        h, first = np.unique(w.full(starts), return_index=True)
                        repeat[starts[first[_among(h, new)]]] = 0
                        edges = repeat.copy()
                        edges[length:] -= repeat[:-length]
                        stays = np.cumsum(edges)[:-1] == 0
                    words.append(len(stays))
                    removed.append(int(len(stays) - stays.sum()))
                    kept.append(b" ".join(own if not removed[-1] else [own[k] for k in np.flatnonzero(stays)]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])
    return rows


def remove_repeated_windows(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
) -> DataFrame:
    """(id, n_words, n_removed, kept): every text without its repeats, words joined by one space.

    One plan: halves are counted, those that stand in one text alone go back to
    its id, the other ones' full windows are counted, and each goes back to the
    smallest id that has it. Texts are shuffled once by id, and both steps read that shuffle.
    """
    if length < 2:
        raise ValueError("a window has two words at least")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    marks = source.where("id is not null").select(
        "id", F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), "text").alias("g"))
    copies = marks.join(
        marks.groupBy("h", "g").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1"),
        ["h", "g"]).where("id > first").groupBy("id").agg(F.collect_set("h").alias("copies"))
    known = source.join(copies.hint("merge"), "id", "left").select(
        "id", "text", F.when(F.col("copies").isNotNull(), F.array_contains("copies", F.xxhash64("text"))).alias("copy"))
    lone = (
        known.mapInArrow(_half_rows(length), "h long, id long")
        .groupBy("h").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
        .where("n = 1").groupBy("id").agg(F.collect_list("h").alias("lone"))
    )
    known = known.join(lone.hint("merge"), "id", "left").select("id", "text", "copy", "lone")
    new = (
        known.mapInArrow(_full_rows(length), "h long, g long, id long")
        .groupBy("h", "g").agg(F.min("id").alias("id"))
        .groupBy("id").agg(F.collect_list("h").alias("new"))
    )
    return known.join(new.hint("merge"), "id", "left").select("id", "text", "copy", "lone", "new").mapInArrow(
        _kept(length), "id long, n_words long, n_removed long, kept string")


def digests(kept: DataFrame) -> DataFrame:
    """(id, n_words, n_removed, kept_sha256) of removal's result."""
    return kept.select("id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
