"""Finding benchmark items in texts, up to a few edits.

An item of m characters within e edits of a place in a text shares at least
m - q + 1 - q e of its runs of q characters with it, all of them near one
diagonal. Shared runs are counted in overlapping diagonal bands; bands that
reach the count are aligned within the band, which decides. Both sides are
compared in lower case with tabs and line ends read as spaces.

Defined cases: null texts hold nothing; items under ``SHORT`` characters count only
as whole words, and the shortest of them only unchanged; items without text or
shorter than ``Q`` characters are not looked for; an item that occurs twice in a text
gives two rows; repeated items and rows each give their own, rows without an id too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
#: Edits allowed for each character of an item.
EDITS = 0.08
#: Characters below which an item must begin and end with a word.
SHORT = 40
#: Characters of items searched in one pass; more items take more passes.
PASS_CHARS = 4_000_000
_BITS = 20


def normal(text: str) -> np.ndarray:
    """A text's characters as compared here."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    chars[(chars - np.uint32(9)) < 5] = 32
    return chars


def run_hashes(chars: np.ndarray) -> np.ndarray:
    """32-bit hash of every run of ``Q`` = 8 characters, by three doublings."""
    h = chars * np.uint32(0x9E3779B1)
    for step, odd in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (4, 0x27D4EB2F)):
        if len(h) <= step:
            return h[:0]
        left = h[:-step] ^ (h[:-step] >> np.uint32(15))
        left *= np.uint32(odd)
        left += h[step:]
        h = left
    return h * np.uint32(0x9E3779B1)


class Items:
    """Benchmark items with an index of their character runs."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.chars = [normal(t) for _, t in items]
        self.size = np.array([len(c) for c in self.chars])
        # no more edits than leave one run of characters whole
        self.edits = np.minimum((self.size * EDITS).astype(np.int64), (self.size - Q) // Q)
        self.least = self.size - Q + 1 - Q * self.edits
        runs = [run_hashes(c) for c in self.chars]
        hashes = np.concatenate(runs)
        item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        place = np.concatenate([np.arange(len(r)) for r in runs])
        order = np.argsort(hashes, kind="stable")
        self.item, self.place = item[order], place[order]
        self.runs, self.starts, self.counts = np.unique(hashes[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << _BITS, bool)
        self.known[self.runs >> np.uint32(32 - _BITS)] = True
        #: An item's bands start at multiples of its ``step`` and are two steps wide, so that any e + 1 diagonals lie in
        #: one, and two places of the item that don't overlap never do.
        self.step = self.edits + 1

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of every item in a text, best place of each overlap."""
        chars = normal(text)
        hashes = run_hashes(chars)
        at = np.flatnonzero(self.known[hashes >> np.uint32(32 - _BITS)])
        if not len(at):
            return []
        slot = np.minimum(np.searchsorted(self.runs, hashes[at]), len(self.runs) - 1)
        same = self.runs[slot] == hashes[at]
        at, slot = at[same], slot[same]
        if len(at) < self.least.min():
            return []
        times = self.counts[slot]
        entry = np.repeat(self.starts[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, shift = self.item[entry], int(self.size.max())
        band = (np.repeat(at, times) - self.place[entry] + shift) // self.step[item]
        width = len(chars) + shift + 2
        key, shared = np.unique(np.concatenate([item * width + band, item * width + band - 1]), return_counts=True)
        full = shared >= self.least[key // width]
        found: dict[int, list[tuple[int, int, int]]] = {}
        for k in key[full]:
            i = int(k // width)
            step = int(self.step[i])
            low = int(k % width) * step - shift
            hit = align(self.chars[i], chars, low, low + 2 * step, int(self.edits[i]))
            if hit and (self.size[i] >= SHORT or _apart(chars, *hit[:2])):
                found.setdefault(i, []).append(hit)
        out = []
        for i, hits in found.items():
            taken: list[tuple[int, int, int]] = []
            for hit in sorted(hits, key=lambda h: (h[2], h[0])):
                if all(hit[1] <= t[0] or hit[0] >= t[1] for t in taken):
                    taken.append(hit)
            out += [(self.ids[i], *hit) for hit in taken]
        return out


def _apart(chars: np.ndarray, start: int, end: int) -> bool:
    """Whether no letter or digit stands right before or after a place."""
    return not any(chr(c).isalnum() for c in (*chars[max(start - 1, 0) : start].tolist(), *chars[end : end + 1].tolist()))


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the whole item in the text on diagonals low to high - 1, or None.

    An unchanged item is found at once. Else row after row of the edit-distance
    table is filled, held to the band; a cell also carries where its alignment started.
    """
    width, far = high - low, most + 1
    diagonal = np.arange(low, high)
    padded = np.full(len(item) + width + 1, 0xFFFFFFFF, np.uint32)
    begin, end = max(low, 0), min(len(text), high + len(item))
    if begin >= end:
        return None
    whole = text[begin:end].tobytes().find(item.tobytes())
    if whole >= 0 and whole % 4 == 0:
        return begin + whole // 4, begin + whole // 4 + len(item), 0
    padded[begin - low : end - low] = text[begin:end]
    cost = np.where((diagonal >= 0) & (diagonal <= len(text)), 0, far)
    start, along = diagonal.copy(), np.arange(width)
    for row, char in enumerate(item):
        keep = cost + (padded[row : row + width] != char)
        up, up_start = np.append(cost[1:], far) + 1, np.append(start[1:], 0)
        start = np.where(up < keep, up_start, start)
        cost = np.minimum(keep, up)
        run = np.minimum.accumulate((cost - along) * width + along)
        source = run % width
        cost, start = run // width + along, start[source]
        if cost.min() > most:
            return None
    last = int(cost.argmin())
    stop = low + last + len(item)
    return (int(start[last]), min(stop, len(text)), int(cost[last])) if cost[last] <= most else None


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(id, item_id, start, end, edits): every place where a text holds an item.

    Items are sent to the tasks in passes of about ``PASS_CHARS`` characters, so
    no task holds more than that however large the benchmark is.
    """
    schema = "id long, item_id long, start int, end int, edits int"
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    found = docs.sparkSession.createDataFrame([], schema)
    for part in _passes(benchmark, item_col, item_text_col):
        found = found.unionAll(source.mapInArrow(_searched(part), schema))
    return found


def _passes(benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text") -> Iterator[Broadcast]:
    """The items in parts of about ``PASS_CHARS`` characters, each sent to all tasks."""
    items = benchmark.select(F.col(item_col).cast("long").alias("i"), F.col(item_text_col).alias("t")).where(F.length("t") >= Q)
    passes = 1 + (items.agg(F.sum(F.length("t"))).first()[0] or 0) // PASS_CHARS
    for k in range(passes):
        part = [(r.i, r.t) for r in items.where(F.pmod(F.xxhash64("t", "i"), F.lit(passes)) == k).collect()]
        if part:
            yield benchmark.sparkSession.sparkContext.broadcast(part)


def _searched(sent: Broadcast):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(sent.value)
        for batch in batches:
            out = [
                (i, *hit) for i, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for hit in items.find(text.as_py())]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)], ["id", "item_id", "start", "end", "edits"])
    return rows


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that hold a benchmark item. Each row is judged by itself, whatever its id."""
    place = docs.columns.index(text_col)
    for part in _passes(benchmark):
        docs = docs.mapInArrow(_clean(part, place), docs.schema)
    return docs


def _clean(sent: Broadcast, place: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(sent.value)
        for batch in batches:
            texts = (text.as_py() for text in batch.column(place))
            yield batch.filter(pa.array([not (text and items.find(text)) for text in texts], pa.bool_()))
    return rows
