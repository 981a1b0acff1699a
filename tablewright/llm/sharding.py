"""Shards of near-equal size by sampled splitters.

Records are ordered by a hash of their text and then by id, so equal texts lie
side by side. A sample in which larger records are likelier gives the quantiles
of that order by size; they cut it into ranges, many for each shard. Ranges that
turn out overfull, as one frequent text can make them, are sampled again by
themselves and subdivided. Running sizes over the ranges then tell each record's
place in the whole order, and so its shard. Equal texts stay in one shard unless
they fill a hundredth of it.

Defined cases: a null text counts as empty, with checksum 0; every record counts
one byte beside its text; null ids come first; repeated rows each get a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.store import stored

#: Ranges for each shard, and sampled records for each range.
RANGES, DRAWS = 32, 24
#: Times the mean size from which a range is subdivided.
OVERFULL = 3


def range_of(splitters: list[tuple[int, int]], low: int = 0, high: int | None = None) -> Column:
    """Number of splitters at or below (key, id), by binary search as one expression."""
    high = len(splitters) if high is None else high
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    key, own = splitters[middle]
    above = (F.col("key") > key) | ((F.col("key") == key) & (F.coalesce("id", F.lit(-(2**63))) >= own))
    return F.when(above, range_of(splitters, middle + 1, high)).otherwise(range_of(splitters, low, middle))


def draw_splitters(records: DataFrame, step: float) -> list[tuple[int, int]]:
    """(key, id) about every ``step`` bytes of the order.

    A record is drawn with odds of its size over a small part of ``step``, and
    counts for as many draws as it is parts long; so the sample is about
    ``DRAWS`` for each splitter, whatever the number of records.
    """
    part = step / DRAWS
    chance = F.pmod(F.xxhash64("key", "id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    drawn = records.withColumn("draws", F.floor(F.col("size") / part + chance)).where("draws > 0").select(
        "key", F.coalesce("id", F.lit(-(2**63))).alias("id"), "draws").orderBy("key", "id").collect()
    splitters, total = [], 0
    for row in drawn:
        if (total + row.draws) // DRAWS > total // DRAWS:
            splitters.append((row.key, row.id))
        total += row.draws
    return splitters


def whole_keys(splitters: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Splitters moved to the start of their key, except within keys that hold several."""
    several = {a[0] for a, b in zip(splitters, splitters[1:]) if a[0] == b[0]}
    return sorted({(k, i if k in several else -(2**63)) for k, i in splitters} | {(k, -(2**63)) for k in several})


def equal_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot): shards of near-equal bytes, slots gapless from 0 in each.

    The Spark driver holds the splitters and the sizes of ranges, about
    ``RANGES`` of each for a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = stored(docs.select(
        F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("key")), "records")
    total = records.agg(F.sum("size")).first()[0] or 0
    step = max(total / (shards * RANGES), 1)
    splitters = whole_keys(draw_splitters(records, step))
    while True:
        ranged = records.withColumn("range", range_of(splitters))
        sizes = ranged.groupBy("range").agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.max("size").alias("largest"),
        ).orderBy("range").collect()
        overfull = [r.range for r in sizes if r.size > OVERFULL * max(step, r.largest)]
        more = draw_splitters(ranged.where(F.col("range").isin(overfull)), step / 2) if overfull else []
        finer = whole_keys(sorted({*splitters, *more}))
        if finer == splitters:
            break
        splitters = finer
    before, bytes_before, rows_before = {}, 0, 0
    for r in sizes:
        before[r.range] = (bytes_before, rows_before)
        bytes_before, rows_before = bytes_before + r.size, rows_before + r.n
    starts = docs.sparkSession.createDataFrame(
        [(k, *v) for k, v in before.items()], "range int, bytes_before long, rows_before long")
    order = Window.partitionBy("range").orderBy("key", "id")
    group = Window.partitionBy("range", "key")
    placed = ranged.join(F.broadcast(starts), "range").withColumns({
        "at": F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
        "row": F.col("rows_before") + F.row_number().over(order) - 1,
    }).withColumns({"group_at": F.min("at").over(group), "group_size": F.sum("size").over(group)})
    together = F.col("group_size") * 100 * shards <= total
    middle = F.when(together, F.col("group_at") + F.col("group_size") / 2).otherwise(F.col("at") + F.col("size") / 2)
    shard = F.floor(middle * shards / max(total, 1))
    rows = stored(placed.select("id", "size", "text_crc32", "row", F.least(shard, F.lit(shards - 1)).cast("int").alias("shard")), "places")
    firsts = rows.groupBy("shard").agg(F.min("row").alias("first"))
    return rows.join(F.broadcast(firsts), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
