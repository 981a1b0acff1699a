"""Distribution analysis: histograms, box statistics, normality and drift
tests, principal-component variance.

Test statistics are closed-form column expressions over fused moments, so a
test over many columns is one aggregate plus arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.stats import moments, quantiles, running_totals


def histogram(df: DataFrame, column: str, max_bins: int = 50, min_bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max] (±0.5 when constant), count from √n;
    empty bins included; the last bin is closed."""
    st = df.agg(F.count(column).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    n, lo, hi = st["n"], st["lo"], st["hi"]
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, midpoint double, count long"
    if not n:
        return spark.createDataFrame([], schema)
    bins = min(max_bins, max(min_bins, int(math.isqrt(int(n)))))
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col(column).cast("double")
    idx = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count("*").alias("count"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = edges.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.round(F.lit(lo) + (F.col("bin") + 0.5) * F.lit(width), 4).alias("midpoint"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return out.orderBy("bin")


def box_stats(df: DataFrame, column: str, by: str, k: float = 1.5) -> DataFrame:
    """Per group: count, min, max, mean, quartiles, iqr, fences and whiskers
    (the extreme values inside the fences)."""
    x = F.col(column).cast("double")
    base = df.where(F.col(by).isNotNull() & x.isNotNull()).select(by, x.alias(column))
    q = quantiles(base, [column], [0.25, 0.5, 0.75], by=[by])
    fences = q.select(by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))
    fences = fences.select("*", (F.col("q3") - F.col("q1")).alias("iqr")).select(
        "*", (F.col("q1") - k * F.col("iqr")).alias("lower_fence"),
        (F.col("q3") + k * F.col("iqr")).alias("upper_fence"))
    joined = base.join(F.broadcast(fences), by)
    v = F.col(column)
    agg = joined.groupBy(by).agg(
        F.count("*").alias("count"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"),
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("whisker_high"))
    return agg.join(fences, by).select(by, "count", "min", "max", "mean", "q1", "median", "q3", "iqr",
                                       "lower_fence", "upper_fence", "whisker_low", "whisker_high")


def _skew_z(n: Column, g1: Column) -> Column:
    """D'Agostino's skewness test statistic from population skewness."""
    y = g1 * F.sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    y = F.when(y == 0, F.lit(1.0)).otherwise(y)
    return delta * F.log(y / alpha + F.sqrt((y / alpha) * (y / alpha) + 1))


def _kurt_z(n: Column, b2: Column) -> Column:
    """Anscombe-Glynn kurtosis test statistic from population kurtosis m4/m2²."""
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1.0) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sqrtbeta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * \
        F.sqrt((6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + F.sqrt(1 + 4.0 / (sqrtbeta1 * sqrtbeta1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    term2 = F.signum(denom) * F.when(denom != 0, F.pow((1 - 2.0 / a) / F.abs(denom), 1 / 3.0))
    return (term1 - term2) / F.sqrt(2 / (9.0 * a))


def normality_test(df: DataFrame, columns: Sequence[str], min_n: int = 8, alpha: float = 0.05) -> DataFrame:
    """D'Agostino-Pearson K² per column with at least ``min_n`` values;
    p = exp(−K²/2) (χ² with 2 degrees of freedom)."""
    m = moments(df, columns).where(F.col("n") >= min_n)
    n = F.col("n").cast("double")
    k2 = F.pow(_skew_z(n, F.col("skew_pop")), 2) + F.pow(_kurt_z(n, F.col("kurt_pop") + 3.0), 2)
    out = m.select("position", "column_name", F.col("n").cast("long").alias("n"), k2.alias("statistic"))
    return out.select("position", "column_name", "n", "statistic",
                      F.exp(-F.col("statistic") / 2).alias("p_value")) \
        .select("column_name", "n", "statistic", "p_value",
                (F.col("p_value") > alpha).alias("is_normal"), "position").orderBy("position").drop("position")


def kolmogorov_p(lam: Column, terms: int = 100) -> Column:
    """Asymptotic Kolmogorov survival function Q(λ) = 2 Σ (−1)^(k−1) e^(−2k²λ²), in [0, 1]."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, 1.0).otherwise(-1.0) * F.exp(-2.0 * k * k * lam * lam))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2 * series)))


def ks_drift(reference: DataFrame, current: DataFrame, columns: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test per column between two tables.

    Per (column, value) the two counts are aggregated, then exclusive running
    totals give both empirical distribution functions at every value."""
    def long(df, side):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
        ]))).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.count("*").alias(side))

    counts = long(reference, "c1").join(long(current, "c2"), ["column_name", "value"], "full") \
        .select("column_name", "value", F.coalesce("c1", F.lit(0)).alias("c1"),
                F.coalesce("c2", F.lit(0)).alias("c2"))
    rt = running_totals(counts, ["column_name"], "value", ["c1", "c2"])
    sizes = counts.groupBy("column_name").agg(F.sum("c1").alias("n1"), F.sum("c2").alias("n2"))
    cdf = rt.join(F.broadcast(sizes), "column_name").select(
        "column_name", "n1", "n2",
        F.abs((F.col("c1_before") + F.col("c1")) / F.col("n1")
              - (F.col("c2_before") + F.col("c2")) / F.col("n2")).alias("gap"))
    d = cdf.where((F.col("n1") > 0) & (F.col("n2") > 0)).groupBy("column_name", "n1", "n2") \
        .agg(F.max("gap").alias("statistic"))
    lam = F.col("statistic") * F.sqrt(F.col("n1") * F.col("n2") / (F.col("n1") + F.col("n2")))
    p = kolmogorov_p(lam)
    order = {c: i for i, c in enumerate(columns)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return d.select("column_name", F.col("n1").cast("long").alias("n_reference"),
                    F.col("n2").cast("long").alias("n_current"), "statistic", p.alias("p_value")) \
        .select("*", (F.col("p_value") < alpha).alias("drift"),
                F.when(F.col("p_value") < 0.01, "High").when(F.col("p_value") < 0.05, "Medium")
                .otherwise("Low").alias("severity")).orderBy(pos[F.col("column_name")])


def pca_explained_variance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explained variance ratios of the principal components of the
    standardised complete rows.

    The p×p correlation matrix comes from one aggregate of co-moments (p is
    the number of columns, not rows); its eigenvalues are taken on the Spark
    driver."""
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    p = len(columns)
    aggs = [F.var_pop(c).alias(f"v{i}") for i, c in enumerate(columns)]
    aggs += [F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i + 1, p)]
    row = complete.agg(*aggs).first()
    var = np.array([row[f"v{i}"] or 0.0 for i in range(p)])
    sd = np.sqrt(var)
    corr = np.eye(p)
    for i in range(p):
        for j in range(i + 1, p):
            c = row[f"c{i}_{j}"]
            r = c / (sd[i] * sd[j]) if c is not None and sd[i] > 0 and sd[j] > 0 else 0.0
            corr[i, j] = corr[j, i] = r
    for i in range(p):
        if sd[i] == 0:
            corr[i, i] = 0.0
    eig = np.sort(np.linalg.eigvalsh(corr))[::-1]
    eig = np.clip(eig, 0.0, None)
    total = eig.sum()
    ratios = eig / total if total > 0 else eig
    cum = np.cumsum(ratios)
    return df.sparkSession.createDataFrame(
        [(i + 1, float(r), float(c)) for i, (r, c) in enumerate(zip(ratios, cum))],
        "component int, explained_ratio double, cumulative_ratio double")
