"""Mixing sources to target weights.

Every source gets a share of all words by its weight, up to a few times its own
size; what such sources cannot take goes to the others by their weights. Within a
source, documents stand in the order of a hash. Running totals of their words,
added up over ranges of that order, give the place where the source's budget is
spent. A budget above the source's size takes all of it once or more, and then
the start of the order again. The document at the cut gives its first words.

Defined cases: a null text has size 0; a null source is a source of its own, after
all others; documents without words are taken for nothing. Rows equal in id and
text share what is taken of them evenly, to whole words. The outcome depends on the
rows alone, not on their order or files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.store import stored
from tablewright.operators.stats import rank_within

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Times that a source may be repeated.
REPEATS = 3


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """(id, source, key, size): the key puts a source's documents in random order."""
    text = F.col(text_col)
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(F.lit(seed), id_col, text).alias("key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row a source.

    Sources in order take the weights in turn. Each step lets the sources that
    their limit holds keep it, and shares the rest; the share grows from step to
    step until it holds no further source.
    """
    turn = F.array(*[F.lit(w) for w in weights])
    table = stored(rank_within(
        sizes.withColumn("last", F.col("source").isNull()), [], ["last", "source"]).select(
        "source", "source_size", F.element_at(turn, (F.col("_rank") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * repeats).alias("most")), "sources")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    share, held = 0.0, -1
    while True:
        above = F.col("most") <= share * F.col("weight")
        row = table.agg(F.count_if(above), F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight")))).first()
        if row[0] == held or not row[2]:
            break
        held, share = row[0], (total - (row[1] or 0)) / row[2]
    target = F.least(F.col("most").cast("double"), share * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"))


def _cuts(records: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the whole ``rounds`` of each source and the ``cut`` key at which the last one ends.

    ``part`` is what each copy at the cut gives in that last round.
    """
    budget = F.floor(F.col("target") + 1e-6)
    plan = targets.withColumns({
        "rounds": F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0),
        "rest": F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0)})
    keys = records.where("size > 0").groupBy("source", "key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
    ranges = stored(keys.repartitionByRange("source", "key").withColumn("range", F.spark_partition_id()), "mix-ranges")
    order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("source", "range").agg(F.sum("words").alias("in_range")).withColumn(
        "start", F.coalesce(F.sum("in_range").over(order), F.lit(0)))
    # only the range in which a source's budget ends is sorted
    last = starts.join(plan, starts["source"].eqNullSafe(plan["source"])).where(
        (F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("in_range"))).select(
        starts["source"].alias("s"), F.col("range").alias("r"), "start", "rest")
    upto = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("words").over(upto), F.lit(0))
    cut = ranges.join(last, ranges["source"].eqNullSafe(last["s"]) & (ranges["range"] == last["r"])).withColumn(
        "before", before).where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))).select(
        "s", F.col("key").alias("cut"), F.floor((F.col("rest") - F.col("before")) / F.col("n")).alias("part"))
    return plan.join(cut, plan["source"].eqNullSafe(cut["s"]), "left").select(
        F.col("source").alias("s"), "source_size", "target", "rounds", "cut", "part")


def _taken() -> Column:
    """Words taken of a document that stands beside its source's cut."""
    last = F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), F.least("size", "part"))
    return F.col("rounds") * F.col("size") + F.coalesce(last, F.lit(0))


def mixed_sizes(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """(id, source, key, size, source_size, target, taken): what the mix takes of every document, in words.

    ``taken`` counts repeats: two rounds and a part are twice the size and that part.
    """
    records = stored(_measured(docs, id_col, text_col, source_col, seed), "mix-records")
    sizes = records.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(_cuts(records, source_targets(sizes, weights, repeats)), "mix-plan")
    return records.join(plan, records["source"].eqNullSafe(plan["s"])).select(
        "id", "source", "key", "size", "source_size", "target", _taken().alias("taken"))


def mixed_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", seed: int = 0, **options) -> DataFrame:
    """(id, round, text): the mix itself, a row for each time that a document is taken.

    Rows are in no order. The last row of a document at its source's cut holds its
    first words only, one space between them.
    """
    taken = mixed_sizes(docs, text_col=text_col, id_col=id_col, seed=seed, **options).where("taken > 0").select(
        "key", "size", "taken").dropDuplicates(["key"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.lit(seed), id_col, text_col).alias("key"))
    rounds = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    left = F.col("taken") - (F.col("round") - 1) * F.col("size")
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, left.cast("int")), " ")
    return texts.join(taken, "key").withColumn("round", F.explode(rounds)).select(
        "id", "round", F.when(left >= F.col("size"), F.col("text")).otherwise(first).alias("text"))
