"""Fused column statistics: moments and exact quantiles for many columns at once.

Moments for every column come from one aggregation pass (partial aggregates
are combined map-side, so the shuffle carries one row per task and column).

Exact quantiles count each distinct value first, so a value that most rows share
is one row from then on, then add up the counts in value order across the
cluster and pick the values that cover the needed ranks. Nothing unbounded is
held by one task or the Spark driver.

They use linear interpolation at position p·(n−1), as pandas and DuckDB do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_IDX_MASK = (1 << 33) - 1


def to_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
            keep_nulls: bool = False) -> DataFrame:
    """Unpivot ``columns`` into (by..., column_name, value DOUBLE)."""
    parts = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns
    ])
    out = df.select(*by, F.inline(parts))
    return out if keep_nulls else out.where(F.col("value").isNotNull())


def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per column (and group): n, mean, std_samp, std_pop, min, max, population
    skewness and excess kurtosis, count of zeros, approximate distinct count,
    sum of squares about the mean, and the column's position in ``columns``."""
    x, names = F.col("_x"), F.array(*[F.lit(c) for c in columns])
    # a row for each value is faster than one aggregate of all columns side by side
    long = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("_x")) for i, c in enumerate(columns)])))
    found = long.groupBy(*by, "position").agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std_samp"),
        F.stddev_pop(x).alias("std_pop"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.skewness(x).alias("skew_pop"),
        F.kurtosis(x).alias("kurt_pop"),
        F.sum(F.when(x == 0, 1).otherwise(0)).alias("zeros"),
        F.approx_count_distinct(x).alias("approx_distinct"),
    )
    if not by:  # a table without rows has its columns too
        found = df.sparkSession.range(len(columns)).select(F.col("id").cast("int").alias("position")).join(
            F.broadcast(found), "position", "left").fillna(0, ["n", "approx_distinct"])
    return found.select(*by, F.get(names, F.col("position")).alias("column_name"), "position", "n", "mean", "std_samp",
                        "std_pop", "min", "max", "skew_pop", "kurt_pop", "zeros", "approx_distinct")


def corrected_skew(n: F.Column, g1: F.Column) -> F.Column:
    """Bias-corrected sample skewness G1 from population g1; 0 when undefined."""
    return F.when(n >= 3, F.coalesce(g1 * F.sqrt(n * (n - 1)) / (n - 2), F.lit(0.0))).otherwise(0.0)


def corrected_kurt(n: F.Column, g2: F.Column) -> F.Column:
    """Bias-corrected excess kurtosis G2 from population excess g2; 0 when undefined."""
    return F.when(
        n >= 4,
        F.coalesce(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)), F.lit(0.0)),
    ).otherwise(0.0)


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles per column (and group).

    Returns (by..., column_name, q ARRAY<DOUBLE>) with ``q[i]`` the value at
    ``probs[i]``; columns without a non-null value are absent.
    """
    keys = [*by, "column_name"]
    # a struct key also matches groups whose name is null
    counts = to_long(df, list(columns), by).groupBy(F.struct(*keys).alias("_k"), "value").agg(
        F.count(F.lit(1)).alias("n"))
    placed = running_totals(counts, ["_k"], "value", ["n"])
    sizes = placed.groupBy("_k").agg(F.max(F.col("n_before") + F.col("n")).alias("_n"))
    before, upto = F.col("n_before"), F.col("n_before") + F.col("n")

    def at(rank):
        return F.max(F.when((before <= rank) & (rank < upto), F.col("value")))

    aggs, found = [], []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        low = F.floor(h)
        aggs += [at(low).alias(f"_lo{i}"), at(F.least(low + 1, F.col("_n") - 1)).alias(f"_hi{i}"),
                 F.first(h - low).alias(f"_part{i}")]
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        found.append(F.when(lo == hi, lo).otherwise(lo + F.col(f"_part{i}") * (hi - lo)))
    return placed.join(sizes, "_k").groupBy("_k").agg(*aggs).select("_k.*", F.array(*found).alias("q"))


def running_totals(df: DataFrame, keys: Sequence[str], order_col: str,
                   weights: Sequence[str]) -> DataFrame:
    """Per row, the sums of ``weights`` over the rows with the same ``keys`` and a
    smaller ``order_col`` (exclusive running totals), as ``{w}_before``.

    ``df`` holds one row per distinct (keys, order_col). Rows are
    range-partitioned on (keys, order_col) so each task sorts one slice;
    partial sums per (partition, key) become offsets that are broadcast back
    (their count is bounded by partitions × key groups).
    """
    spark = df.sparkSession
    keys = list(keys)
    from tablewright.session import shared_dir
    shared_dir(spark)
    ranged = (df.repartitionByRange(*keys, order_col)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    w = Window.partitionBy("_pid", *keys).orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_l_{c}") for c in weights])
    totals = ranged.groupBy("_pid", *keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in weights])
    wo = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, *[F.coalesce(F.sum(f"_t_{c}").over(wo), F.lit(0))
                                             .alias(f"_o_{c}") for c in weights])
    out = local.join(F.broadcast(offsets), ["_pid", *keys])
    return out.select(*df.columns, *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"{c}_before")
                                     for c in weights])


def rank_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row within its ``keys`` group
    in ``order_by`` order (which must be a total order).

    Rows are range-partitioned on (keys, order_by) and sorted per partition;
    each partition's count per group gives the offsets, broadcast back (their
    number is bounded by partitions × groups). A group holding a large share of
    the rows is spread over many partitions instead of one task.
    """
    spark = df.sparkSession
    keys, order_by = list(keys), list(order_by)
    from tablewright.session import shared_dir
    shared_dir(spark)
    ordered = (df.repartitionByRange(*keys, *order_by)
               .sortWithinPartitions(*keys, *order_by)
               .withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_pid", F.shiftright("_mid", 33))
               .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_IDX_MASK)))
               .drop("_mid")
               .checkpoint(eager=True))
    parts = ordered.groupBy("_pid", *keys).agg(F.min("_idx").alias("_first"), F.count("*").alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", *keys, "_first", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    placed = ordered.join(F.broadcast(offsets), ["_pid", *keys])
    return placed.select(*df.columns, (F.col("_off") + F.col("_idx") - F.col("_first")).alias("_rank"))


def content_order(df: DataFrame, seed: int) -> list[F.Column]:
    """A seeded random order of rows by their content, so that it doesn't depend on how the table is split."""
    return [F.xxhash64(F.lit(seed + i), *df.columns) for i in range(2)]
