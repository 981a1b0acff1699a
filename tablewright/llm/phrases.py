"""Phrases of two and three words that stand together more often than their parts suggest.

A phrase's score compares its count with the counts of its parts, for the cut that
explains it best. Counting every phrase of a large corpus would cost far more than
the best ones are worth, so counts grow from the front, best first:

1. One pass sums the counts of hashed words and word pairs. A hash counts at least
   as often as each phrase behind it, so what stays below the least count is out.
2. One pass counts the remaining words and pairs exactly, by their text.
3. A triple scores no more than its first pair's share of its first word, and no
   more than its last pair's share of its last word. In each language a frontier
   score is set; one pass counts the triples whose bounds reach it, and those
   that could displace a pair that reaches it. If too few phrases survive above the
   frontier, it is lowered and the pass repeated.

What a task must know of earlier counts travels as bitmaps of fixed size; a bit set
by chance costs time, never a wrong count.

Defined cases: a null text is empty, a null language is ``und``; capital letters
other than A to Z are kept; phrases do not cross a piece's end; repeated rows count
each time; an empty table gives no phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.store import stored
from tablewright.llm.words import texts, window_hashes, word_hashes

#: Bits of a bitmap, of which Spark builds 32768 at a time.
BITS = 1 << 26
#: Bytes of text that a task works on at a time; a longer document is one part.
PART = 1 << 21
#: Phrases of each language above the first frontier, for each one asked for, and the growth of that number.
WIDTH, GROWTH = 2, 4
#: Ranges in which the best phrases of one language are first picked.
SALTS = 64

_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Part:
    """Lower-case texts of one language, a line break at each piece's end, and where their words are."""

    def __init__(self, lang: str, some: list[bytes]):
        self.lang = lang
        self.text = b"\n".join(some).lower().translate(_BREAKS)
        chars = np.frombuffer(self.text, np.uint8)
        space = np.ones(len(chars) + 2, bool)
        space[1:-1] = _SPACES[chars]
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(chars == 10), self.starts)
        self.words = word_hashes(self.text) ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))

    def hashes(self, n: int) -> np.ndarray:
        """One hash for every run of ``n`` words, across pieces too."""
        return window_hashes(self.words, n)

    def whole(self, n: int) -> np.ndarray:
        """Which runs of ``n`` words lie within one piece."""
        return self.piece[n - 1 :] == self.piece[: max(len(self.piece) - n + 1, 0)]

    def counts(self, n: int, wanted: np.ndarray) -> Counter:
        """How often each phrase of ``n`` words starts at the ``wanted`` places; white space as written."""
        at = np.flatnonzero(wanted)
        return Counter([self.text[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at + n - 1].tolist())])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            if text:
                held.setdefault(lang, []).append(text)
                sizes[lang] += len(text)
                if sizes[lang] >= PART:
                    yield Part(lang, held.pop(lang))
                    del sizes[lang]
        for lang, some in held.items():
            yield Part(lang, some)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        h, n = np.unique(np.concatenate([part.hashes(1), part.hashes(2)[part.whole(2)]]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n.astype(np.int64))], ["h", "n"])


def _rows(part: Part, counts: dict[int, Counter]) -> pa.RecordBatch:
    """(lang, words, phrase, n) with one space between words; a count of 0 words is that of all words."""
    found = [(n, b" ".join(raw.split()), f) for n, some in counts.items() for raw, f in some.items()]
    found.append((0, b"", len(part.starts)))
    n, phrase, f = zip(*found)
    return pa.RecordBatch.from_arrays(
        [pa.array([part.lang] * len(n)), pa.array(n, pa.int32()), pa.array(phrase, pa.binary()).cast(pa.string()),
         pa.array(f, pa.int64())], ["lang", "words", "phrase", "n"])


def _pair_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every pair of words of a table (lang, phrase)."""
    for part in _parts(batches):
        yield pa.RecordBatch.from_arrays([pa.array(part.hashes(2)[part.whole(2)].view(np.int64))], ["h"])


def has(bits: bytes, h: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    slot = (h & np.uint64(BITS - 1)).astype(np.int64)
    return (np.frombuffer(bits, np.uint8)[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _bitmap(hashes: DataFrame) -> Broadcast:
    """The bits of a column ``h`` of hashes, ``BITS`` / 8 bytes whatever its length."""
    slot = F.col("h").bitwiseAND(F.lit(BITS - 1))
    rows = hashes.groupBy(F.shiftright(slot, 15).alias("at")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits")).collect()
    bits = bytearray(max(BITS // 8, 4096))
    for row in rows:
        bits[row.at * 4096 : (row.at + 1) * 4096] = row.bits
    return hashes.sparkSession.sparkContext.broadcast(bytes(bits))


def _short_phrases(frequent: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield _rows(part, {1: part.counts(1, has(frequent.value, part.hashes(1))),
                               2: part.counts(2, has(frequent.value, part.hashes(2)) & part.whole(2))})
    return run


def _triples(begin: Broadcast, end: Broadcast, check: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            pairs = part.hashes(2)
            checked = has(check.value, pairs)
            wanted = has(begin.value, pairs[:-1]) & has(end.value, pairs[1:]) | checked[:-1] | checked[1:]
            yield _rows(part, {3: part.counts(3, wanted & part.whole(3))})
    return run


def _score(left: str, right: str) -> str:
    """SQL of floor(1000000 * a * a / (left * right)), exact for counts below 10^15."""
    a, left, right = (f"cast({c} as decimal(16, 0))" for c in ("a", left, right))
    return f"(1000000 * {a} * {a}) div ({left} * {right})"


def _top(phrases: DataFrame, k: int) -> DataFrame:
    """The ``k`` best phrases of each language with their rank, picked from ``SALTS`` ranges first."""
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    salted = phrases.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    some = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= k).drop("salt")


def _scored_pairs(short: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score, begin, end): pairs with their words' counts and the bounds of longer phrases."""
    def words(side: str, count: str) -> DataFrame:
        return short.where("words = 1").select("lang", F.col("phrase").alias(side), F.col("n").alias(count))

    return short.where("words = 2").select(
        "lang", "phrase", F.col("n").alias("a"), F.substring_index("phrase", " ", 1).alias("first"),
        F.substring_index("phrase", " ", -1).alias("last"),
    ).join(words("first", "l"), ["lang", "first"]).join(words("last", "r"), ["lang", "last"]).select(
        "lang", "phrase", "a", "l", "r", F.expr(_score("l", "r")).alias("score"),
        F.expr("1000000 * a div l").alias("begin"), F.expr("1000000 * a div r").alias("end"))


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) by the cut that scores lowest."""
    first = pairs.select("lang", F.col("phrase").alias("first"), F.col("a").alias("first_pair"), F.col("l").alias("first_word"))
    last = pairs.select("lang", F.col("phrase").alias("last"), F.col("a").alias("last_pair"), F.col("r").alias("last_word"))
    both = triples.join(first, ["lang", "first"]).join(last, ["lang", "last"]).withColumns({
        "one": F.expr(_score("first_word", "last_pair")), "two": F.expr(_score("first_pair", "last_word"))})
    early = F.col("one") <= F.col("two")
    return both.select(
        "lang", "phrase", "a", F.when(early, F.col("first_word")).otherwise(F.col("first_pair")).alias("l"),
        F.when(early, F.col("last_pair")).otherwise(F.col("last_word")).alias("r"), F.least("one", "two").alias("score"))


def collocations(
    docs: DataFrame, kept: int = 2000, least: int = 10, cover: int = 50, text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``kept`` best phrases of two and three words.

    ``a`` is the phrase's count, at least ``least``; ``l`` and ``r`` are those of its
    two parts and ``n`` that of all words. A pair is left out if a triple that holds
    it has ``cover`` percent of its count or more. Ties go to the higher count, then
    to the smaller phrase.
    """
    table = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    schema = "lang string, words int, phrase string, n long"
    enough = F.col("n") >= least
    frequent = _bitmap(table.mapInArrow(_hashed, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).where(enough))
    short = stored(
        table.mapInArrow(_short_phrases(frequent), schema).groupBy("lang", "words", "phrase").agg(
            F.sum("n").alias("n")).where(enough | (F.col("words") == 0)), "short-phrases")
    pairs = stored(_scored_pairs(short), "word-pairs")
    width = WIDTH * kept
    while True:
        edges = stored(_top(pairs, width).groupBy("lang").agg(
            F.when(F.count(F.lit(1)) == width, F.min("score")).otherwise(0).alias("edge")), "frontier")
        near = pairs.join(edges, "lang")
        begin, end, check = (
            _bitmap(near.where(F.col(c) >= F.col("edge")).select("lang", "phrase").mapInArrow(_pair_hashes, "h long"))
            for c in ("begin", "end", "score"))
        triples = stored(
            table.mapInArrow(_triples(begin, end, check), schema).where("words = 3").groupBy("lang", "phrase").agg(
                F.sum("n").alias("a")).where(F.col("a") >= least).select(
                "*", F.substring_index("phrase", " ", 2).alias("first"), F.substring_index("phrase", " ", -2).alias("last")),
            "word-triples")
        longer = triples.select("lang", F.explode(F.array("first", "last")).alias("phrase"), "a").groupBy("lang", "phrase").agg(
            F.max("a").alias("longer"))
        free = near.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < cover * F.col("a"), F.lit(True)))
        names = ["lang", "phrase", "a", "l", "r", "score", "edge"]
        settled = stored(free.select(*names).unionByName(
            _scored_triples(triples, pairs).join(edges, "lang").select(*names)).where(F.col("score") >= F.col("edge")), "settled-phrases")
        counts = settled.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        if edges.where("edge > 0").join(counts, "lang", "left").where(F.coalesce("found", F.lit(0)) < kept).isEmpty():
            break
        width *= GROWTH
    totals = short.where("words = 0").select("lang", "n")
    return _top(settled, kept).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
