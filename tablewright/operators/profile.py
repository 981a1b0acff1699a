"""Column profiling: numeric, categorical, datetime statistics, frequencies,
missing values and whole-table summaries.

Every operator reads the table once for its fused aggregate; categorical work
unpivots to (column, value) pairs so counting is a distributed group-by that
combines map-side, never a per-column driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import as_text, is_floating, is_missing, type_label
from tablewright.operators.stats import corrected_kurt, corrected_skew, moments, quantiles


def describe_numeric(df: DataFrame, columns: Sequence[str], digits: int = 4) -> DataFrame:
    """count, mean, std (n−1; 0 for one value), min, max, median, q1, q3, iqr,
    bias-corrected skew and excess kurtosis, share of zeros — one row per column."""
    mom = moments(df, columns)
    mom = mom.cache()
    qs = quantiles(df, columns, [0.5, 0.25, 0.75])
    joined = mom.join(qs, "column_name", "left")
    n = F.col("n")

    def r(c):
        return F.round(c, digits)

    out = joined.select(
        "position",
        "column_name",
        n.alias("count"),
        r(F.col("mean")).alias("mean"),
        r(F.when(n == 1, 0.0).otherwise(F.col("std_samp"))).alias("std"),
        r(F.col("min")).alias("min"),
        r(F.col("max")).alias("max"),
        r(F.col("q")[0]).alias("median"),
        r(F.col("q")[1]).alias("q1"),
        r(F.col("q")[2]).alias("q3"),
        r(F.col("q")[2] - F.col("q")[1]).alias("iqr"),
        r(F.when(F.col("std_pop") > 0, corrected_skew(n, F.col("skew_pop"))).otherwise(0.0)).alias("skew"),
        r(F.when(F.col("std_pop") > 0, corrected_kurt(n, F.col("kurt_pop"))).otherwise(0.0)).alias("kurt"),
        r(F.when(n > 0, 100.0 * F.col("zeros") / n)).alias("zero_pct"),
    )
    return out.orderBy("position").drop("position")


def _text(df: DataFrame, c: str):
    if is_floating(df.schema[c].dataType):
        # -0.0 and 0.0 are one value
        x = F.col(c)
        return F.when(x == 0, F.lit(0.0)).otherwise(x).cast("string")
    return as_text(df, c)


def text_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot columns into (by..., column_name, value STRING), non-null values only."""
    parts = F.array(*[
        F.struct(F.lit(c).alias("column_name"), _text(df, c).alias("value")) for c in columns
    ])
    return df.select(*by, F.inline(parts)).where(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, count) over non-null values, compared exactly as text."""
    return text_long(df, columns).groupBy("column_name", "value").agg(F.count("*").alias("count"))


def top_values(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent values per column: count descending, value ascending.

    The rank filter lets Spark cut each column to k rows per partition before
    the shuffle, so hot columns never gather all their values in one task.
    """
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def categorical_summary(df: DataFrame, text_columns: Sequence[str],
                        bool_columns: Sequence[str] = (), high_cardinality: int = 20) -> DataFrame:
    """count, distinct, most frequent value (ties to the smallest), its share and a
    cardinality label per text/boolean column."""
    columns = list(text_columns) + list(bool_columns)
    counts = value_counts(df, columns)
    per_col = counts.groupBy("column_name").agg(
        F.sum("count").alias("count"),
        F.count("*").alias("unique"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("top"),
    )
    names = df.sparkSession.createDataFrame(
        [(c, i, c in set(bool_columns)) for i, c in enumerate(columns)],
        "column_name string, position int, is_bool boolean",
    )
    j = names.join(per_col, "column_name", "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    top_freq = F.coalesce(-F.col("top.neg"), F.lit(0)).cast("long")
    return j.select(
        "position", "column_name", count.alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        F.col("top.value").alias("top_value"),
        top_freq.alias("top_frequency"),
        F.when(count > 0, F.round(100.0 * top_freq / count, 2)).otherwise(0.0).alias("top_pct"),
        F.when(~F.col("is_bool") & (F.coalesce(F.col("unique"), F.lit(0)) > high_cardinality), "high")
        .otherwise("low").alias("cardinality"),
    ).orderBy("position").drop("position")


def frequency_table(df: DataFrame, columns: Sequence[str], k: int = 20) -> DataFrame:
    """Top-k value frequencies per column with share of the column's non-null values."""
    counts = value_counts(df, columns)
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    top = top_values(counts, k)
    return top.join(F.broadcast(totals), "column_name").select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "count",
        F.round(100.0 * F.col("count") / F.col("_total"), 2).alias("pct"),
    )


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, position, missing, type_label, rows): NaN/±Infinity count as missing."""
    columns = list(columns or df.columns)
    aggs = [F.count("*").alias("_rows")] + [
        F.sum(F.when(is_missing(df, c), 1).otherwise(0)).alias(f"_m{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                 F.coalesce(F.col(f"_m{i}"), F.lit(0)).cast("long").alias("missing"),
                 F.lit(type_label(df.schema[c].dataType)).alias("type_label"))
        for i, c in enumerate(columns)
    ])
    return wide.select(F.col("_rows").alias("rows"), F.inline(rows))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with missing values, largest first, with whole-table totals."""
    m = missing_counts(df)
    n_cols = len(df.columns)
    w_all = Window.partitionBy()
    total = F.sum("missing").over(w_all)
    ranked = m.select(
        "column_name", "missing", "type_label", "rows",
        total.alias("total_missing"),
    ).where(F.col("missing") > 0)
    rank = F.row_number().over(Window.orderBy(F.col("missing").desc(), F.col("column_name").asc()))
    return ranked.select(
        "column_name", rank.cast("int").alias("rank"), "missing",
        F.round(100.0 * F.col("missing") / F.col("rows"), 2).alias("missing_pct"),
        "type_label", "total_missing",
        F.round(100.0 * F.col("total_missing") / (F.col("rows") * n_cols), 2).alias("total_pct"),
    )


def distinct_rows(df: DataFrame, subset: Sequence[str] | None = None) -> int:
    """Exact count of distinct rows (nulls equal to nulls, NaN to NaN)."""
    return (df.select(*(subset or df.columns)).distinct()).count()


def duplicate_counts(df: DataFrame, subsets: dict[str, Sequence[str] | None]) -> DataFrame:
    """rows − distinct combinations for each named subset of columns."""
    spark = df.sparkSession
    rows = df.count()
    out = []
    for name, cols in subsets.items():
        dup = rows - distinct_rows(df, cols)
        out.append((name, rows, dup, round(100.0 * dup / rows, 2) if rows else 0.0))
    return spark.createDataFrame(out, "subset string, rows long, duplicates long, pct double")


def dataset_summary(df: DataFrame) -> DataFrame:
    """One-row overview: size, missing cells, duplicate rows, columns by type."""
    m = missing_counts(df).agg(F.first("rows").alias("rows"), F.sum("missing").alias("missing")).first()
    n_rows = int(m["rows"] or 0)
    missing = int(m["missing"] or 0)
    dup = n_rows - distinct_rows(df)
    labels = [type_label(f.dataType) for f in df.schema.fields]
    n_cols = len(df.columns)
    cells = n_rows * n_cols
    row = (
        n_rows, n_cols, cells, missing,
        round(100.0 * missing / cells, 2) if cells else 0.0,
        dup, round(100.0 * dup / n_rows, 2) if n_rows else 0.0,
        labels.count("numeric"), labels.count("categorical"),
        labels.count("datetime"), labels.count("boolean"),
    )
    return df.sparkSession.createDataFrame([row], (
        "n_rows long, n_columns int, n_cells long, missing_cells long, missing_pct double, "
        "duplicate_rows long, duplicate_pct double, n_numeric int, n_categorical int, "
        "n_datetime int, n_boolean int"))


def datetime_summary(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """count, min, max, whole days between them and missing count per timestamp column."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"),
                 F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"_m{i}")]
    wide = df.agg(*aggs)
    micros_per_day = 86_400_000_000

    def days(i):
        span = (F.unix_micros(F.col(f"_hi{i}").cast("timestamp"))
                - F.unix_micros(F.col(f"_lo{i}").cast("timestamp")))
        return F.floor(span / micros_per_day).cast("long")

    rows = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(f"_n{i}").alias("count"),
                 F.col(f"_lo{i}").cast("timestamp_ntz").alias("min"),
                 F.col(f"_hi{i}").cast("timestamp_ntz").alias("max"),
                 days(i).alias("range_days"),
                 F.coalesce(F.col(f"_m{i}"), F.lit(0)).cast("long").alias("missing"))
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(rows))


def profile_columns(df: DataFrame, top_k: int = 5, digits: int = 4) -> DataFrame:
    """One row per column: position, type, missing, distinct count, numeric
    summary (min, max, mean, median, std) and the top values of text columns."""
    cols = df.columns
    labels = {f.name: type_label(f.dataType) for f in df.schema.fields}
    numeric = [c for c in cols if labels[c] == "numeric"]
    text_like = [c for c in cols if labels[c] in ("categorical", "boolean")]
    miss = missing_counts(df)
    distinct = text_long(df, cols).distinct().groupBy("column_name").agg(
        F.count("*").alias("unique_count"))
    out = miss.join(distinct, "column_name", "left")
    if numeric:
        mom = moments(df, numeric).cache()
        med = quantiles(df, numeric, [0.5])
        num = mom.join(med, "column_name", "left").select(
            "column_name",
            F.round("min", digits).alias("min"), F.round("max", digits).alias("max"),
            F.round("mean", digits).alias("mean"), F.round(F.col("q")[0], digits).alias("median"),
            F.round(F.when(F.col("n") == 1, 0.0).otherwise(F.col("std_samp")), digits).alias("std"),
        )
        out = out.join(num, "column_name", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(c)
                                for c in ("min", "max", "mean", "median", "std")])
    if text_like:
        tops = top_values(value_counts(df, text_like), top_k).groupBy("column_name").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))),
                        lambda s: s["value"]).alias("top_values"))
        out = out.join(tops, "column_name", "left")
        is_text = F.col("type_label").isin("categorical", "boolean")
        top_col = F.when(is_text, F.coalesce(F.col("top_values"), F.array().cast("array<string>")))
    else:
        top_col = F.lit(None).cast("array<string>")
    return out.select(
        "column_name", (F.col("position") + 1).cast("int").alias("position"), "type_label",
        "missing", F.round(100.0 * F.col("missing") / F.col("rows"), 2).alias("missing_pct"),
        F.coalesce(F.col("unique_count"), F.lit(0)).cast("long").alias("unique_count"),
        "min", "max", "mean", "median", "std", top_col.alias("top_values"),
    ).orderBy("position")
