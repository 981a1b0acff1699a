"""Groups of near-duplicate texts by bottom-k sketches.

A text's set holds the hashes of its runs of five words, letters A to Z in lower
case. One hash function serves everything: the k smallest values of a set are
its sketch. Texts that retain a common value are listed together; the sketch of
two sets' union estimates their similarity and drops the clearly unlike pairs;
the full sets of the others decide exactly. Texts are linked from a Jaccard
similarity of 0.75, and linked texts form a group with its smallest id.

Large groups: equal sets are one class from the start. Lists of up to
``SHORT_LIST`` classes give all their pairs. In longer ones every member meets a
leader, the one with most of the frequent values; only members that the leader's
group does not take in are compared further, in blocks of bounded size that
return one link for each group they touch. Lists of ids grow with the corpus, so
they are merged with the texts at every size and never broadcast. Texts of which few retained values
are frequent share rarer ones with any near copy and need no long list.

Defined cases: null texts and texts without words have an empty set and stand
alone; fewer than five words are one run; rows without an id stand alone; of a
repeated id each row is judged by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import components
from tablewright.llm.store import stored
from tablewright.llm.words import array_column, texts, window_hashes, word_hashes

RUN = 5
#: Values in a sketch, and how many of them have inverted lists.
SKETCH, LISTED = 64, 32
#: Of the sketch of a union at 0.75 about 48 values are common; fewer than this has odds below 1e-8.
LEAST_COMMON = 27
#: Of 32 listed values near copies share about 24; fewer than this has odds below 1e-8.
LEAST_LISTED = 9
SHORT_LIST = 16
#: Column that numbers rows where ids repeat.
ROW = "row_number_"
#: Shingles of all texts in one side of a block.
BLOCK = 1_000_000


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of five words."""
    words = word_hashes((text or b"").lower())
    if 0 < len(words) < RUN:
        return window_hashes(words, len(words)).view(np.int64)
    return np.unique(window_hashes(words, RUN).view(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, kept = [], [], []
        for text in texts(batch.column(1)):
            found = shingles(text)
            sizes.append(len(found))
            names.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            kept.append(found[:SKETCH].copy())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
             array_column(np.concatenate([*kept, np.zeros(0, np.int64)]), [len(x) for x in kept], pa.int64())],
            ["id", "n", "name", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([shingles(t).tobytes() for t in texts(part.column(1))], pa.binary())],
                ["id", "items"])


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both full sets, those that are similar enough."""
    for batch in batches:
        left, right = (texts_of for texts_of in (batch.column(2), batch.column(3)))
        keep = [
            similar(np.frombuffer(x.as_py(), np.int64), np.frombuffer(y.as_py(), np.int64))
            for x, y in zip(left, right)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).filter(pa.array(keep, pa.bool_())), batch.column(1).filter(pa.array(keep, pa.bool_()))],
            ["a", "b"])


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets have a Jaccard similarity of 0.75 or more."""
    if 4 * min(len(x), len(y)) < 3 * max(len(x), len(y)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= 75 * (len(x) + len(y) - common)


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links from the texts left over to the others of a block, one for each group."""
    sets = [np.frombuffer(x, np.int64) for x in rows["items"]]
    sizes = np.array([len(x) for x in sets])
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(place, kind="stable")
    holders, ends = owner[order], np.concatenate(([0], np.cumsum(np.bincount(place))))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    ids, groups, out = rows["id"].to_numpy(), rows["component"].to_numpy(), []
    asks, member = rows["asks"].to_numpy(), ~rows["asks"].to_numpy()
    for i in np.flatnonzero(asks):
        own = place[starts[i] : starts[i + 1]]
        common = np.bincount(
            np.concatenate([holders[ends[p] : ends[p + 1]] for p in own]), minlength=len(sets))
        near = np.flatnonzero(
            (100 * common >= 75 * (sizes[i] + sizes - common)) & member & (groups != groups[i]))
        for j in near[np.unique(groups[near], return_index=True)[1]]:
            out.append((ids[i], ids[j]))
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _likely(pairs: DataFrame, reps: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sizes and union sketch allow enough similarity."""
    side = {x: reps.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("sketch").alias(f"s{x}")) for x in "ab"}
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sa", "sb"), union))
    return (
        pairs.join(side["a"], "a").join(side["b"], "b")
        .where("4 * least(na, nb) >= 3 * greatest(na, nb)")
        .where(common * SKETCH >= F.lit(LEAST_COMMON) * F.size(union))
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept): the group of every row of ``docs``.

    ``kept`` marks the one text of each group that stays, that with the smallest id.
    """
    if _ids_repeat(docs, id_col):
        return _groups_by_row(_numbered(docs), id_col, text_col).drop(ROW)
    return _groups(docs, id_col, text_col)


def _ids_repeat(docs: DataFrame, id_col: str) -> bool:
    return not docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").isEmpty()


def _numbered(docs: DataFrame) -> DataFrame:
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-texts")


def _groups_by_row(numbered: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The groups where several rows share an id: rows are grouped by their number, and then named by their ids."""
    ids = numbered.where(F.col(id_col).isNotNull())
    found = _groups(ids.select(ROW, text_col), ROW, text_col).select(
        F.col("id").alias(ROW), "n_shingles", F.col("component_id").alias("group"))
    named = stored(found.join(ids.select(ROW, F.col(id_col).cast("long").alias("id")), ROW), "named-groups")
    heads = named.groupBy("group").agg(F.min(F.struct("id", ROW)).alias("head"))
    with_id = named.join(heads, "group").select(
        ROW, "id", "n_shingles", F.col("head.id").alias("component_id"), (F.col(ROW) == F.col("head")[ROW]).alias("kept"))
    without = _groups(numbered.where(F.col(id_col).isNull()), id_col, text_col)
    return with_id.unionByName(without.withColumn(ROW, F.lit(None).cast("long")))


def _groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(source.mapInArrow(_sketches, "id long, n long, name binary, sketch array<long>"), "sketches")
    reps = rows.where("n > 0 and id is not null").groupBy("name").agg(
        F.min("id").alias("id"), F.min("n").alias("n"), F.first("sketch").alias("sketch"))
    reps = stored(reps.drop("name"), "classes")

    values = reps.select("id", "n", F.explode(F.slice("sketch", 1, LISTED)).alias("v"))
    often = values.groupBy("v").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    lists = stored(values.join(often, "v"), "lists")
    short = lists.where(F.col("often") <= SHORT_LIST)
    pairs = short.select("v", F.col("id").alias("a"), F.col("n").alias("na")).join(
        short.select("v", F.col("id").alias("b"), F.col("n").alias("nb")), "v").where(
        "a < b and 4 * least(na, nb) >= 3 * greatest(na, nb)").select("a", "b")

    long = lists.where(F.col("often") > SHORT_LIST)
    frequent = long.groupBy("id").agg(F.count(F.lit(1)).alias("hot"), F.min("n").alias("n")).where(
        F.col("hot") * LISTED >= F.least("n", F.lit(LISTED)) * LEAST_LISTED).drop("n")
    long = long.join(frequent, "id").select("v", "id", "hot")
    leaders = long.groupBy("v").agg(F.max("hot").alias("most"), F.min_by("id", F.struct(-F.col("hot"), "id")).alias("leader"))
    led = stored(long.join(leaders, "v").select("leader", "id").distinct(), "leaders")
    stars = led.where("leader <> id").select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b"))
    likely = stored(_likely(pairs.unionAll(stars).distinct(), reps), "pairs")

    needed = likely.select(F.col("a").alias("id")).unionAll(likely.select(F.col("b").alias("id"))).unionAll(
        led.select("id")).distinct()
    sets = stored(source.join(needed.hint("merge"), "id").mapInArrow(_sets, "id long, items binary"), "sets")
    links = stored(
        likely.join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b")
        .select("a", "b", "x", "y").mapInArrow(_exact, "a long, b long"), "links")
    groups = components(links)
    more = _left_over_links(led, groups, sets)
    if not more.isEmpty():
        groups = components(links.unionAll(more))

    member = reps.select("id").join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
    classes = rows.where("n > 0 and id is not null").groupBy("name").agg(F.min("id").alias("id"))
    classes = classes.join(member, "id").select("name", F.coalesce("component", "id").alias("component"))
    return rows.select("id", "n", "name").join(classes, "name", "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def _left_over_links(led: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of members of long lists that are not in their leader's group."""
    group = groups.select(F.col("node").alias("id"), "component")
    members = led.join(group, "id", "left").withColumn("component", F.coalesce("component", "id"))
    heads = members.where("leader = id").select("leader", F.col("component").alias("head"))
    members = members.join(heads, "leader").withColumn("asks", F.col("component") != F.col("head"))
    full = members.join(sets, "id")
    blocks = full.groupBy("leader").agg(
        F.ceil(F.sum(F.length("items") / 8) / BLOCK).cast("int").alias("columns"),
        F.ceil(F.sum(F.when(F.col("asks"), F.length("items") / 8)) / BLOCK).cast("int").alias("rows"),
    ).where("rows > 0")
    full = full.join(blocks, "leader")
    own_row, own_column = F.pmod(F.xxhash64("id"), "rows").cast("int"), F.pmod(F.xxhash64("id"), "columns").cast("int")
    asking = full.where("asks").select(
        "leader", own_row.alias("i"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"),
        "id", "component", "items", F.lit(True).alias("asks"))
    asked = full.select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"), own_column.alias("j"),
        "id", "component", "items", F.lit(False).alias("asks"))
    return stored(
        asking.unionAll(asked).groupBy("leader", "i", "j").applyInPandas(_block_links, "a long, b long"), "links")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the texts whose group keeps another one."""
    if _ids_repeat(docs, id_col):
        numbered = _numbered(docs)
        gone = _groups_by_row(numbered, id_col, text_col).where("not kept").select(ROW)
        return numbered.join(gone.hint("merge"), ROW, "left_anti").select(*docs.columns)
    gone = _groups(docs, id_col, text_col).where("not kept").select("id").distinct()
    return docs.join(gone.hint("merge"), docs[id_col] == gone["id"], "left_anti")
