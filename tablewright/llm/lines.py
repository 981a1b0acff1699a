"""Line deduplication by overlapping windows of three lines.

Every three consecutive lines of a document form a window. A window whose lines
also start earlier in the corpus (smaller id, or the same document further up)
is a repeat. The lines that repeats cover are merged into spans and cut out, so
a repeated passage goes as a whole while a line that merely recurs stays.

Defined cases: null, empty and shorter texts have no window and stay as they
are, as do rows without an id; windows of blank lines alone do not count; of rows
that share an id each keeps or loses its own lines, and rows that share the text
too count as one; other columns are untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _row(id_col: Column, text: Column) -> Column:
    """What tells rows apart: the id, then the text's hash. Null without an id."""
    return F.when(id_col.isNotNull(), F.struct(id_col.alias("id"), F.xxhash64(text).alias("text")))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with repeats: ``id`` as of ``_row``, ``spans`` [(first, last)] of line numbers from 1."""
    lines = docs.where(F.col(id_col).isNotNull()).select(
        _row(F.col(id_col), F.col(text_col)).alias("id"), _lines(F.col(text_col)).alias("lines"))
    windows = (
        lines.where(F.size("lines") >= WINDOW)
        .select("id", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.size("lines") - (WINDOW - 1)),
            lambda i: F.slice("lines", i, WINDOW))).alias("at", "part"))
        .where(F.trim(F.array_join("part", "")) != "")
        .select("id", (F.col("at") + 1).alias("pos"), F.xxhash64("part").alias("h"), F.xxhash64(F.lit(1), "part").alias("g"))
    )
    first = (
        windows.groupBy("h", "g")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "pos")).alias("first"))
        .where("n > 1").drop("n")
    )
    later = (
        windows.join(first, ["h", "g"])
        .where(F.struct("id", "pos") > F.col("first"))
        .select("id", "pos")
    )
    by_id = Window.partitionBy("id").orderBy("pos")
    starts = later.withColumn(
        "new", (F.col("pos") > F.coalesce(F.lag("pos").over(by_id), F.lit(-WINDOW)) + WINDOW).cast("int"))
    return (
        starts.withColumn("span", F.sum("new").over(by_id))
        .groupBy("id", "span").agg(F.min("pos").alias("first"), (F.max("pos") + WINDOW - 1).alias("last"))
        .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str = "lines_removed",
) -> DataFrame:
    """``docs`` with later occurrences of repeated line windows cut out of the text.

    Adds ``count_col``, replacing a column of that name. The other columns keep
    their order and types.
    """
    rows = docs.drop(count_col).select(F.struct("*").alias("row"))
    spans = repeated_spans(docs, id_col, text_col).hint("merge")
    text = F.col("row")[text_col]
    both = rows.join(spans, _row(F.col("row")[id_col], text) == F.col("id"), "left")
    lines = _lines(text)
    ends = F.concat(F.transform("spans", lambda s: s["first"] - 1), F.array(F.size(lines)))
    begins = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["last"]))
    kept = F.flatten(F.transform(
        F.arrays_zip(begins.alias("b"), ends.alias("e")), lambda g: F.slice(lines, g["b"] + 1, g["e"] - g["b"])))
    removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    new = F.when(F.col("spans").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return both.select(
        *[(new if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != count_col],
        F.coalesce(removed, F.lit(0)).alias(count_col))
