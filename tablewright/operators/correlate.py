"""Pairwise correlation: Pearson from fused moment sums, Spearman from
average ranks computed with distributed running totals.

Pearson needs one aggregate over the table: for every pair the count, sums,
sums of squares and cross products over pair-complete rows. The division is
guarded, so constant columns give NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.stats import running_totals


def _pairs(columns: Sequence[str]) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(len(columns)), 2))


def _corr_from_sums(n, sa, sb, saa, sbb, sab):
    cov = sab - sa * sb / n
    va = saa - sa * sa / n
    vb = sbb - sb * sb / n
    r = cov / F.sqrt(va * vb)
    ok = (n >= 2) & (va > 1e-12 * F.greatest(saa, F.lit(1e-300))) & (vb > 1e-12 * F.greatest(sbb, F.lit(1e-300)))
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def pearson_matrix(df: DataFrame, columns: Sequence[str], digits: int = 4) -> DataFrame:
    """(col_a, col_b, n_pairs, r) for every ordered pair, diagonal included.

    Uses Spark's streaming (numerically stable) co-moment aggregates over the
    pair-complete values of each pair, all in one pass."""
    aggs = []
    for k, (i, j) in enumerate(_pairs(columns)):
        a, b = F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")
        both = a.isNotNull() & b.isNotNull()
        am, bm = F.when(both, a), F.when(both, b)
        aggs += [F.count_if(both).alias(f"n{k}"), F.covar_pop(am, bm).alias(f"c{k}"),
                 F.var_pop(am).alias(f"va{k}"), F.var_pop(bm).alias(f"vb{k}")]
    wide = df.agg(*aggs)
    rows = []
    for k, (i, j) in enumerate(_pairs(columns)):
        va, vb = F.col(f"va{k}"), F.col(f"vb{k}")
        ok = (F.col(f"n{k}") >= 2) & (va > 0) & (vb > 0)
        r = F.round(F.when(ok, F.least(F.lit(1.0), F.greatest(
            F.lit(-1.0), F.col(f"c{k}") / F.sqrt(va * vb)))), digits)
        for x, y in {(i, j), (j, i)}:
            rows.append(F.struct(F.lit(columns[x]).alias("col_a"), F.lit(columns[y]).alias("col_b"),
                                 F.col(f"n{k}").cast("long").alias("n_pairs"), r.alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def spearman_matrix(df: DataFrame, columns: Sequence[str], digits: int = 4) -> DataFrame:
    """(col_a, col_b, n_pairs, rho): Pearson correlation of average ranks over
    pair-complete rows, for every ordered pair."""
    pairs = _pairs(columns)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col(columns[i]).cast("double").alias("a"),
                 F.col(columns[j]).cast("double").alias("b"))
        for k, (i, j) in enumerate(pairs)
    ]))).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    grouped = long.groupBy("pair", "a", "b").agg(F.count("*").alias("w")).cache()

    def ranks(side: str) -> DataFrame:
        counts = grouped.groupBy("pair", side).agg(F.sum("w").alias("w"))
        rt = running_totals(counts, ["pair"], side, ["w"])
        return rt.select("pair", side, (F.col("w_before") + (F.col("w") + 1) / 2.0).alias(f"r{side}"))

    ranked = grouped.join(ranks("a"), ["pair", "a"]).join(ranks("b"), ["pair", "b"])
    w = F.col("w").cast("double")
    sums = ranked.groupBy("pair").agg(
        F.sum(w).alias("n"), F.sum(w * F.col("ra")).alias("sa"), F.sum(w * F.col("rb")).alias("sb"),
        F.sum(w * F.col("ra") * F.col("ra")).alias("saa"), F.sum(w * F.col("rb") * F.col("rb")).alias("sbb"),
        F.sum(w * F.col("ra") * F.col("rb")).alias("sab"))
    names = df.sparkSession.createDataFrame(
        [(k, columns[i], columns[j]) for k, (i, j) in enumerate(pairs)], "pair int, ci string, cj string")
    j = names.join(sums, "pair", "left")
    rho = F.round(_corr_from_sums(F.col("n"), F.col("sa"), F.col("sb"), F.col("saa"), F.col("sbb"),
                                  F.col("sab")), digits)
    n_pairs = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    both = j.select(F.inline(F.array(
        F.struct(F.col("ci").alias("col_a"), F.col("cj").alias("col_b"), n_pairs.alias("n_pairs"),
                 rho.alias("rho")),
        F.struct(F.col("cj").alias("col_a"), F.col("ci").alias("col_b"), n_pairs.alias("n_pairs"),
                 rho.alias("rho")))))
    return both.distinct()


def strong_correlations(pearson: DataFrame, columns: Sequence[str], threshold: float = 0.6,
                        strong: float = 0.8) -> DataFrame:
    """Unordered pairs with |r| ≥ threshold, graded, ranked by |r| then list order."""
    order = {c: i for i, c in enumerate(columns)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    p = pearson.where(F.col("r").isNotNull() & (pos[F.col("col_a")] < pos[F.col("col_b")])
                      & (F.abs("r") >= threshold))
    from pyspark.sql import Window
    w = Window.orderBy(F.abs("r").desc(), pos[F.col("col_a")], pos[F.col("col_b")])
    return p.select(F.row_number().over(w).cast("int").alias("rank"), "col_a", "col_b", "r",
                    F.when(F.abs("r") >= strong, "strong").otherwise("moderate").alias("strength"))
