"""Packing token sequences into windows of fixed length with little padding.

Texts longer than a window are cut into full windows and a rest. What remains is
known by how many pieces there are of each length, at most one number for each
length up to the window's. For one window after another the longest piece left
is taken and a subset-sum table over the other lengths, kept as the bits of an
integer, tells which pieces fill the rest closest. The same choice is used as
often as the pieces allow, so the plan stays small however many windows it fills.

Defined cases: null texts count as empty, and an empty text is its end token
alone; rows without an id are packed too; repeated rows are packed as often as
they come.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.store import stored
from tablewright.llm.words import texts

WINDOW = 4096
END = 2
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"
_PLAIN = re.compile(f"([{LETTERS}]*)([{re.escape(PUNCTUATION)}]*)")
_PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokens:
    """Token ids of words, for tokenizers that cut at white space and drop it.

    Each distinct word is encoded once and then remembered as the bytes of its
    32-bit ids. Where the tokenizer takes a run of ``LETTERS`` as it stands and
    apart from the ``PUNCTUATION`` after it, such words go straight to its merges.
    Other new words are encoded many at a time, with a special token in between to
    tell them apart.
    """

    def __init__(self, content: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.model = self.tokenizer.model
        special = self.tokenizer.get_added_tokens_decoder()
        self.mark = max(special) if special else None
        self.between = special[self.mark].content if special else ""
        normalizer = self.tokenizer.normalizer
        small = "abcdefghijklmnopqrstuvwxyz"
        self.folds = normalizer is not None and normalizer.normalize_str(small.upper()) == small
        self.spelling = self.spelt(LETTERS + PUNCTUATION)
        self.marks = [token.content.encode() for token in special.values()]
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.limit = limit

    def spelt(self, characters: str) -> dict[int, str] | None:
        """How the merges write each character; none if plain words are changed or cut otherwise."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        specials = self.tokenizer.get_added_tokens_decoder().values()
        if (normalizer is None or cutter is None or normalizer.normalize_str(characters) != characters
                or any(_PLAIN.fullmatch(token.content) for token in specials)):
            return None
        spelling = {ord(c): "".join(piece for piece, _ in cutter.pre_tokenize_str(c)) for c in characters}
        whole = [part.translate(spelling) for part in _PLAIN.fullmatch(characters).groups()]
        return spelling if [piece for piece, _ in cutter.pre_tokenize_str(characters)] == whole else None

    def words(self, text: bytes | None) -> list[bytes]:
        """A text's words, letters A to Z in lower case if the tokenizer reads them so anyway."""
        text = text or b""
        low = text.lower() if self.folds else text
        return (text if any(mark in low for mark in self.marks) else low).split()

    def encode(self, words: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def merged(self, piece: str) -> bytes:
        """The ids of letters or of punctuation that the tokenizer doesn't cut."""
        return array("I", [x.id for x in self.model.tokenize(piece.translate(self.spelling))]).tobytes()

    def learn(self, words: set[bytes]) -> None:
        """Make sure that all of ``words`` are known."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            self.parts = {"": b""}
            new = words
        # the same letters come with and without punctuation
        decoded, known, parts = [], self.known, self.parts
        for word in new:
            text = word.decode()
            if self.spelling and (found := _PLAIN.fullmatch(text)):
                letters, marks = found.groups()
                if letters not in parts:
                    parts[letters] = self.merged(letters)
                if marks not in parts:
                    parts[marks] = self.merged(marks)
                known[word] = parts[letters] + parts[marks]
            else:
                decoded.append((word, text))
        plain = [x for x in decoded if self.between and self.between not in x[1]]
        for word, ids in zip(rest := [x for x in decoded if not self.between or self.between in x[1]],
                             self.encode([x[1] for x in rest])):
            self.known[word[0]] = ids.tobytes()
        groups = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        for group, ids in zip(groups, self.encode([f" {self.between} ".join(x[1] for x in g) for g in groups])):
            raw, begin = ids.tobytes(), 0
            for (word, _), end in zip(group, [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]):
                self.known[word] = raw[4 * begin : 4 * end]
                begin = end + 1

    def ids(self, words: list[bytes]) -> bytes:
        """The ids of known words, one after the other."""
        return b"".join(itemgetter(*words)(self.known)) if len(words) > 1 else b"".join(self.known[w] for w in words)


@lru_cache(maxsize=1)
def word_tokens(content: str) -> WordTokens:
    """One memory of words for all tasks that a Python worker runs in turn."""
    return WordTokens(content)


def _pieces(sent, window: int, end: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens, last = word_tokens(sent.value), np.array([end], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                words = [tokens.words(text) for text in texts(part.column(1))]
                tokens.learn(set().union(*words))
                out = []
                for i, own in zip(part.column(0).to_pylist(), words):
                    ids = tokens.ids(own) + last
                    total = len(ids) // 4
                    out += [
                        (i, start, min(window, total - start), zlib.crc32(ids[4 * start : 4 * (start + window)]), total)
                        for start in range(0, total, window)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), pa.int64()) for c in zip(*out)],
                    ["id", "start", "length", "ids_crc32", "doc_tokens"])
    return rows


def fullest(counts: dict[int, int], window: int) -> dict[int, int]:
    """Pieces of each length for one window: the longest, and those that leave least room beside it."""
    longest = max(counts)
    room, reach, steps = window - longest, 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        part = 1
        while left > 0 and not reach >> room & 1:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= reach << length * part & mask
            left -= part
            part *= 2
        if reach >> room & 1:
            break
    chosen, total = {longest: 1}, reach.bit_length() - 1
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + part
            total -= length * part
    return chosen


def window_plan(counts: dict[int, int], window: int) -> np.ndarray:
    """Rows (length, first rank, pieces per window, first window, offset) in that order.

    Pieces of one length are told apart by their rank, and a row holds for the
    ranks from its own up to the next row's.
    """
    left, used, rows, at = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        chosen = fullest(left, window)
        times, offset = min(left[x] // n for x, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], n, at, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        at += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placed(sent):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = sent.value
        key = (plan[:, 0] << 45) + plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = plan[np.searchsorted(key, (length << 45) + rank, side="right") - 1]
            turn = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 3] + turn // row[:, 2]),
                 pa.array(row[:, 4] + turn % row[:, 2] * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])
    return rows


def packed_sequences(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    window: int = WINDOW, end: int = END,
) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens, sequence_id, offset): where each piece lies.

    ``tokenizer`` is the path of a tokenizer file on the machine that runs the
    Spark driver; its content is broadcast. Ranks within a length are counted in
    as many parts as there are shuffle partitions, so that a frequent length is
    not ranked by one task.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(source.mapInArrow(_pieces(content, window, end), _PIECES), "pieces").withColumn(
        "part", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = sizes.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    ranked = pieces.withColumn("row", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("id", "start"))).join(before, ["length", "part"])
    plan = spark.sparkContext.broadcast(window_plan(counts, window))
    return ranked.select(
        "id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("row") - 1).alias("rank"),
    ).mapInArrow(_placed(plan), f"{_PIECES}, sequence_id long, offset long")
