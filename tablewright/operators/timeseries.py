"""Time-series analysis per series key.

A series is one value per (key, date): the reading with the latest ingest
(then the greater id) wins, missing values are dropped, and positions
t = 0..n−1 follow the date. Work is partitioned by series key; a series
holds at most one row per calendar day, so no task holds more than a series.

Windows whose width depends on the series (decomposition period, change
point window) use prefix sums joined at shifted positions instead of
variable frames, so they remain equi-joins on (key, position).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import adf as adf_math

KEY = "series_key"
DATE = "reading_date"


def latest_per_day(readings: DataFrame, key: str = KEY, date: str = DATE,
                   order: Sequence[str] = ("ingested_at", "reading_id")) -> DataFrame:
    """One reading per (key, date): the greatest by ``order``; an aggregate, so
    repeated corrections of a hot key are combined map-side."""
    cols = readings.columns
    return (readings.groupBy(key, date)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_r"))
            .select("_r.*"))


def series(readings: DataFrame, value: str = "value", key: str = KEY, date: str = DATE) -> DataFrame:
    """(key, date, y, t, n): the cleaned series with positions and lengths."""
    daily = latest_per_day(readings, key, date).where(F.col(value).isNotNull())
    w = Window.partitionBy(key).orderBy(date)
    return daily.select(key, date, F.col(value).cast("double").alias("y"),
                        (F.row_number().over(w) - 1).cast("int").alias("t"),
                        F.count("*").over(Window.partitionBy(key)).alias("n"))


def last_points(readings: DataFrame, k: int = 300, key: str = KEY) -> DataFrame:
    """The latest k non-null readings per series, numbered oldest first."""
    w = Window.partitionBy(key).orderBy(F.col(DATE).desc(), F.col("ingested_at").desc(),
                                        F.col("reading_id").desc())
    top = readings.where(F.col("value").isNotNull()).withColumn("_r", F.row_number().over(w)) \
        .where(F.col("_r") <= k)
    kept = F.count("*").over(Window.partitionBy(key))
    return top.select(key, (kept - F.col("_r") + 1).cast("int").alias("pos"), DATE, "value")


def acf(s: DataFrame, max_lags: int = 100, min_lags: int = 10, key: str = KEY) -> DataFrame:
    """(key, lag, acf) for lags 0..min(n//2, max_lags); none when that is < min_lags."""
    w = Window.partitionBy(key).orderBy("t")
    centered = s.select(key, "t", "n", "y", (F.col("y") - F.avg("y").over(Window.partitionBy(key))).alias("c"))
    prods = centered.select(key, "n", "y", *[(F.col("c") * F.lead("c", k).over(w)).alias(f"p{k}")
                                        for k in range(max_lags + 1)])
    sums = prods.groupBy(key).agg(F.first("n").alias("n"), (F.min("y") < F.max("y")).alias("_varies"), *[F.sum(f"p{k}").alias(f"s{k}")
                                                             for k in range(max_lags + 1)])
    nlags = F.least(F.floor(F.col("n") / 2), F.lit(max_lags)).cast("int")
    long = sums.select(key, nlags.alias("nlags"), F.when(F.col("_varies"), F.col("s0")).alias("_den"), F.posexplode(
        F.array(*[F.col(f"s{k}") for k in range(max_lags + 1)])).alias("lag", "_num"))
    return long.where((F.col("nlags") >= min_lags) & (F.col("lag") <= F.col("nlags"))).select(
        key, F.col("lag").cast("int").alias("lag"),
        F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).alias("acf"), "nlags")


def period_from_acf(ac: DataFrame, s: DataFrame, height: float = 0.1, key: str = KEY) -> DataFrame:
    """(key, n, period): the smallest acf peak lag with height ≥ ``height``, else 1.

    A peak is an interior lag (or the middle of a flat run of equal values)
    whose neighbours on both sides are lower. Runs of equal values and their
    neighbours come from one window pass over the (≤ 101) acf rows per series."""
    w = Window.partitionBy(key).orderBy("lag")
    marked = ac.select(key, "lag", "acf", "nlags",
                       F.lag("acf").over(w).alias("_prev"), F.lead("acf").over(w).alias("_next"),
                       F.when(F.lag("acf").over(w).eqNullSafe(F.col("acf")), 0).otherwise(1).alias("_new"))
    runs = marked.select("*", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    bounds = runs.groupBy(key, "_run").agg(
        F.min("lag").alias("s"), F.max("lag").alias("e"), F.first("acf").alias("v"),
        F.first("nlags").alias("nlags"), F.min_by("_prev", "lag").alias("lv"), F.max_by("_next", "lag").alias("rv"))
    peaks = bounds.where((F.col("lv") < F.col("v")) & (F.col("rv") < F.col("v")) & (F.col("v") >= height)
                         & (F.col("s") > 0) & (F.col("e") < F.col("nlags")))
    first = peaks.groupBy(key).agg(F.min(F.floor((F.col("s") + F.col("e")) / 2)).cast("int").alias("peak"))
    lengths = s.groupBy(key).agg(F.first("n").alias("n"))
    return lengths.join(first, key, "left").select(
        key, F.col("n").cast("long").alias("n"), F.coalesce(F.col("peak"), F.lit(1)).cast("int").alias("period"))


def _prefix(s: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return s.select(key, "t", "y", F.sum("y").over(w).alias("S"))


def _at(pref: DataFrame, key: str, t_name: str, name: str, col: str) -> DataFrame:
    """The prefix table keyed by (key, ``t_name``) carrying ``col`` as ``name``."""
    return pref.select(key, F.col("t").alias(t_name), F.col(col).alias(name))


def decompose(s: DataFrame, periods: DataFrame, key: str = KEY, date: str = DATE,
              max_half: int = 50) -> DataFrame:
    """Additive decomposition at each series' period: centred moving-average
    trend (2×MA for even periods), phase-mean seasonal re-centred to 0, residual.

    The moving average reads a fixed ±``max_half`` window of neighbours and
    sums the slice its period needs, so periods up to 2·max_half+1 share one
    window pass."""
    base = s.join(F.broadcast(periods.select(key, "period")), key).where(
        (F.col("period") > 1) & (F.col("n") >= 2 * F.col("period"))
        & (F.col("period") <= 2 * max_half + 1))
    w = Window.partitionBy(key).orderBy("t").rowsBetween(-max_half, max_half)
    h = F.floor(F.col("period") / 2).cast("int")
    b = base.select(key, date, "t", "y", "n", "period", h.alias("h"),
                    F.collect_list("y").over(w).alias("_win"))
    b = b.where((F.col("t") >= F.col("h")) & (F.col("t") < F.col("n") - F.col("h")))
    centre = F.least(F.col("t"), F.lit(max_half))  # 0-based index of y_t in the window list
    odd = F.col("period") % 2 == 1

    def total(start, length):
        return F.aggregate(F.slice("_win", start + 1, length), F.lit(0.0), lambda acc, x: acc + x)

    odd_trend = total(centre - F.col("h"), F.col("period")) / F.col("period")
    even_trend = (total(centre - F.col("h") + 1, F.col("period") - 1)
                  + 0.5 * F.element_at("_win", centre - F.col("h") + 1)
                  + 0.5 * F.element_at("_win", centre + F.col("h") + 1)) / F.col("period")
    j = b.select(key, date, "t", "y", "period", F.when(odd, odd_trend).otherwise(even_trend).alias("trend"))
    phase = j.select("*", (F.col("t") % F.col("period")).alias("phase"))
    means = phase.groupBy(key, "phase").agg(F.avg(F.col("y") - F.col("trend")).alias("s_j"))
    centred = means.select(key, "phase", (F.col("s_j") - F.avg("s_j").over(Window.partitionBy(key)))
                           .alias("seasonal"))
    out = phase.join(centred, [key, "phase"])
    return out.select(key, date, F.col("y").alias("value"), "period", "trend", "seasonal",
                      (F.col("y") - F.col("trend") - F.col("seasonal")).alias("resid"))


def rolling(s: DataFrame, window: int = 7, k: float = 3.0, key: str = KEY, date: str = DATE) -> DataFrame:
    """Rolling mean and sample std over the reading and the window−1 before it;
    flagged when |y − mean| > k·std. The first window−1 readings carry nulls."""
    w = Window.partitionBy(key).orderBy("t").rowsBetween(-(window - 1), 0)
    full = F.col("t") >= window - 1
    mean = F.when(full, F.avg("y").over(w))
    std = F.when(full, F.stddev_samp("y").over(w))
    out = s.select(key, date, F.col("y").alias("value"), mean.alias("rolling_mean"), std.alias("rolling_std"))
    flag = F.coalesce(F.abs(F.col("value") - F.col("rolling_mean")) > k * F.col("rolling_std"), F.lit(False))
    return out.withColumn("anomaly", flag)


def _fit(s: DataFrame, key: str) -> DataFrame:
    """Per series: n, mean, population std, OLS slope and r² of y on t."""
    return s.groupBy(key).agg(
        F.count("*").alias("n"), F.avg("y").alias("mean"), F.stddev_pop("y").alias("std"),
        F.covar_pop("t", "y").alias("cov"), F.var_pop("t").alias("vt"), F.var_pop("y").alias("vy"),
        F.min_by("y", "t").alias("first"), F.max_by("y", "t").alias("last"))


def _slope_r2(fit: DataFrame) -> tuple[Column, Column]:
    slope = F.when((F.col("vt") > 0) & (F.col("vy") > 0), F.col("cov") / F.col("vt")).otherwise(0.0)
    r2 = F.when((F.col("vt") > 0) & (F.col("vy") > 0),
                F.least(F.lit(1.0), F.greatest(F.lit(0.0),
                        F.col("cov") * F.col("cov") / (F.col("vt") * F.col("vy"))))).otherwise(0.0)
    return slope, r2


def trends(s: DataFrame, min_n: int = 5, key: str = KEY) -> DataFrame:
    """Slope, fit, start-to-end change and direction label per series."""
    fit = _fit(s, key).where(F.col("n") >= min_n)
    w_edge = F.greatest(F.lit(1), F.floor(F.col("n") / 10)).cast("int")
    edges = s.join(fit.select(key, w_edge.alias("w")), key).groupBy(key).agg(
        F.avg(F.when(F.col("t") < F.col("w"), F.col("y"))).alias("start"),
        F.avg(F.when(F.col("t") >= F.col("n") - F.col("w"), F.col("y"))).alias("end"))
    slope, r2 = _slope_r2(fit)
    j = fit.select(key, "n", "mean", "std", slope.alias("slope"), r2.alias("r2")).join(edges, key)
    pct = F.when(F.col("start") == 0, 0.0).otherwise(100.0 * (F.col("end") - F.col("start")) / F.abs("start"))
    rel = F.when(F.col("mean") == 0, F.col("slope")).otherwise(F.col("slope") * F.col("n") / F.abs("mean"))
    j = j.select("*", pct.alias("pct_change"), rel.alias("_rel"))
    direction = (F.when((F.col("_rel") > 0.05) & (F.col("pct_change") > 3), "upward")
                 .when((F.col("_rel") < -0.05) & (F.col("pct_change") < -3), "downward")
                 .when(F.col("std") / (F.abs("mean") + 1e-6) > 0.5, "volatile").otherwise("stable"))
    return j.select(key, F.col("n").cast("long").alias("n"), "slope", "r2", "mean", "std", "pct_change",
                    direction.alias("direction"))


def quick_trends(s: DataFrame, top: int = 5, min_r2: float = 0.1, min_n: int = 5, key: str = KEY) -> DataFrame:
    """Series with a meaningful fit ranked by |slope|, top ``top``."""
    fit = _fit(s, key).where(F.col("n") >= min_n)
    slope, r2 = _slope_r2(fit)
    j = fit.select(key, slope.alias("slope"), r2.alias("r2"), "first", "last").where(F.col("r2") >= min_r2)
    w = Window.orderBy(F.abs("slope").desc(), F.col(key).asc())
    direction = F.when(F.col("slope") > 0.001, "up").when(F.col("slope") < -0.001, "down").otherwise("flat")
    return j.select(F.row_number().over(w).cast("int").alias("rank"), key, "slope", "r2",
                    direction.alias("direction"), "first", "last").where(F.col("rank") <= top)


def change_points(s: DataFrame, min_n: int = 20, sigmas: float = 1.8, keep: int = 5,
                  key: str = KEY, date: str = DATE) -> DataFrame:
    """Positions where the w-point rolling mean moved more than mean + 1.8·std
    of all such moves (w = max(5, n//8)); the first ``keep`` per series."""
    base = s.where(F.col("n") >= min_n)
    base = base.select("*", F.greatest(F.lit(5), F.floor(F.col("n") / 8)).cast("int").alias("w"))
    # sums of distances from the first value, so that a constant series sums to exact zeros
    first = F.first("y").over(Window.partitionBy(key).orderBy("t"))
    pref = _prefix(base.select(key, "t", (F.col("y") - first).alias("y")), key)
    # m_t = (S_t − S_{t−w}) / w ; d_t = |m_t − m_{t−w}| for t ≥ 2w−1
    b = base.where(F.col("t") >= 2 * F.col("w") - 1).select(
        key, date, "t", "w", (F.col("t") - F.col("w")).alias("t1"), (F.col("t") - 2 * F.col("w")).alias("t2"))
    j = (b.join(pref.select(key, "t", F.col("S").alias("S0")), [key, "t"])
         .join(_at(pref, key, "t1", "S1", "S"), [key, "t1"])
         .join(_at(pref, key, "t2", "S2", "S"), [key, "t2"], "left"))
    m_now = (F.col("S0") - F.col("S1")) / F.col("w")
    m_before = (F.col("S1") - F.coalesce(F.col("S2"), F.lit(0.0))) / F.col("w")
    d = j.select(key, date, "t", F.abs(m_now - m_before).alias("shift"))
    stats = d.groupBy(key).agg(F.avg("shift").alias("_m"), F.stddev_samp("shift").alias("_s"))
    sd = F.when(F.col("_s").isNull() | (F.col("_s") == 0), F.lit(1.0)).otherwise(F.col("_s"))
    flagged = d.join(stats, key).where(F.col("shift") > F.col("_m") + sigmas * sd)
    w = Window.partitionBy(key).orderBy("t")
    ranked = flagged.select(key, F.row_number().over(w).cast("int").alias("rank"),
                            F.col("t").cast("int").alias("pos"), date, "shift")
    return ranked.where(F.col("rank") <= keep)


ADF_SCHEMA = ("series_key string, n long, lag int, n_used long, statistic double, p_value double, "
              "crit_1 double, crit_5 double, crit_10 double, stationary boolean")


def adf(s: DataFrame, min_n: int = 20, key: str = KEY) -> DataFrame:
    """Augmented Dickey-Fuller test (constant, AIC lag choice) per series.

    Each series (at most one value per day) is solved in one task with numpy
    least squares; series are spread over the cluster by key."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y = pdf["y"].to_numpy(dtype=float)
        res = adf_math.adfuller(y)
        return pd.DataFrame([{KEY: pdf[key].iloc[0], "n": len(y), **res}])

    eligible = s.where(F.col("n") >= min_n).select(F.col(key).alias(KEY), "t", "y")
    return eligible.groupBy(KEY).applyInPandas(run, ADF_SCHEMA)


FORECAST_SCHEMA = "series_key string, ds timestamp_ntz, yhat double, yhat_lower double, yhat_upper double"


def _fit_seasons(ds: pd.Series, y: np.ndarray, weekly_order: int = 3, yearly_order: int = 6,
                 ridge: float = 1.0):
    """(forecast function of dates, residual standard deviation): linear trend plus
    weekly and yearly Fourier terms fitted by ridge least squares. Weekly terms
    need two weeks of history and yearly terms two years."""
    def days_of(dates) -> np.ndarray:
        return ((pd.Series(dates) - pd.Timestamp("1970-01-01")) / pd.Timedelta(days=1)).to_numpy(dtype=float)

    days = days_of(ds)
    t0, span = days[0], max(days[-1] - days[0], 1.0)

    def features(at: np.ndarray) -> np.ndarray:
        cols = [np.ones_like(at), (at - t0) / span]
        for order, per, least in ((weekly_order, 7.0, 14), (yearly_order, 365.25, 730)):
            for k in range(1, order + 1 if span >= least else 1):
                cols += [np.sin(2 * np.pi * k * at / per), np.cos(2 * np.pi * k * at / per)]
        return np.column_stack(cols)

    x = features(days)
    reg = ridge * np.eye(x.shape[1])
    reg[0, 0] = 0.0
    beta = np.linalg.solve(x.T @ x + reg, x.T @ y)
    return lambda dates: features(days_of(dates)) @ beta, float(np.sqrt(np.mean((y - x @ beta) ** 2)))


def forecast(s: DataFrame, periods: int = 30, key: str = KEY, date: str = DATE,
             weekly_order: int = 3, yearly_order: int = 6, ridge: float = 1.0) -> DataFrame:
    """Daily forecast of each series for ``periods`` days; bounds are ±1.96 residual
    standard deviations. One series is fitted per task."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        ds = pd.to_datetime(pdf["ds"])
        predict, sigma = _fit_seasons(ds, pdf["y"].to_numpy(dtype=float), weekly_order, yearly_order, ridge)
        future = pd.date_range(ds.iloc[-1].normalize() + pd.Timedelta(days=1), periods=periods, freq="D")
        yhat = predict(future)
        return pd.DataFrame({KEY: pdf[key].iloc[0], "ds": future, "yhat": yhat,
                             "yhat_lower": yhat - 1.96 * sigma, "yhat_upper": yhat + 1.96 * sigma})

    eligible = s.where(F.col("n") >= 3).select(F.col(key).alias(KEY), F.col(date).alias("ds"), "y")
    return eligible.groupBy(KEY).applyInPandas(run, FORECAST_SCHEMA)


def forecast_backtest(s: DataFrame, days: int = 30, key: str = KEY, date: str = DATE) -> DataFrame:
    """(series_key, n_train, n_test, train_end, mae, coverage): the forecast of each
    series' last ``days`` days, made from the earlier readings alone, against what
    was read. Fewer than three earlier readings give no forecast."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        ds = pd.to_datetime(pdf["ds"])
        late = ds > ds.iloc[-1] - pd.Timedelta(days=days)
        train, test = pdf[~late], pdf[late]
        mae = coverage = None
        if len(train) >= 3:
            predict, sigma = _fit_seasons(ds[~late], train["y"].to_numpy(dtype=float))
            miss = np.abs(test["y"].to_numpy(dtype=float) - predict(ds[late]))
            mae, coverage = float(miss.mean()), float((miss <= 1.96 * sigma).mean())
        return pd.DataFrame({KEY: [pdf[key].iloc[0]], "n_train": [len(train)], "n_test": [len(test)],
                             "train_end": pd.Series([ds[~late].max()], dtype="datetime64[ns]"),
                             "mae": pd.Series([mae], dtype="float64"),
                             "coverage": pd.Series([coverage], dtype="float64")})

    return s.select(F.col(key).alias(KEY), F.col(date).alias("ds"), "y").groupBy(KEY).applyInPandas(
        run, "series_key string, n_train long, n_test long, train_end timestamp_ntz, mae double, coverage double")
