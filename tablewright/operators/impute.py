"""Missing-value handling: null-share drops, statistic fills, group fills,
forward and backward fills, and a fill that follows a choice for each column.

All column statistics of one fill come from a single fused aggregate; only
those few values are read back to build the fill expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import columns_of, is_missing, type_label
from tablewright.operators.joins import attach
from tablewright.operators.profile import missing_counts, text_long, value_counts
from tablewright.operators.stats import moments, quantiles
from tablewright.session import shared_dir

CONSTANT_NUMBER = 0.0
CONSTANT_TEXT = "Missing"
FILLS = {"median", "mean", "mode", "most_frequent", "constant"}
CARRIES = {"ffill": "forward", "forward": "forward", "bfill": "backward", "backward": "backward"}
GROUP_FILLS = {"group_mean", "group_median", "group_mode"}


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    if not columns:
        return {}
    q = {r["column_name"]: r["q"][0] for r in quantiles(df, columns, [0.5]).collect()}
    return {c: q.get(c) for c in columns}


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    if not columns:
        return {}
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value as text per column, ties to the smallest,
    by size for numbers."""
    if not columns:
        return {}
    numbers = [c for c in columns if type_label(df.schema[c].dataType) == "numeric"]
    size = F.when(F.col("column_name").isin(numbers), F.col("value").try_cast("double"))
    top = value_counts(df, columns).groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("count"), size, "value")).alias("value")).collect()
    found = {r["column_name"]: r["value"] for r in top}
    return {c: found.get(c) for c in columns}


def _typed(df: DataFrame, c: str, text_value: str | None):
    dtype = df.schema[c].dataType
    if text_value is None:
        return None
    if isinstance(dtype, T.BooleanType):
        return F.lit(text_value == "true")
    return F.lit(text_value).cast(dtype)


def fill_defaults(df: DataFrame, numeric: str = "median", other: str = "mode",
                  strategies: dict[str, str] | None = None,
                  constant_value: str = CONSTANT_TEXT, skip: Sequence[str] = ()) -> DataFrame:
    """Fill nulls per column. Numeric columns take ``numeric`` (median, mean,
    mode, constant) and become DOUBLE; text and boolean columns take ``other``
    (mode, constant); ``strategies`` overrides per column; timestamps are left."""
    strategies = dict(strategies or {})
    plan: dict[str, str] = {}
    for f in df.schema.fields:
        label = type_label(f.dataType)
        if f.name in skip:
            continue
        if label == "numeric":
            plan[f.name] = strategies.get(f.name, numeric)
        elif label in ("categorical", "boolean"):
            plan[f.name] = strategies.get(f.name, other)
    unknown = set(plan.values()) - FILLS
    if unknown:
        raise ValueError(f"unknown fill strategies {sorted(unknown)}")
    numeric_cols = [c for c, s in plan.items() if type_label(df.schema[c].dataType) == "numeric"]
    # integer columns without nulls keep their type; those with nulls become DOUBLE
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in numeric_cols]).first() \
        if numeric_cols else {}
    medians = column_medians(df, [c for c in numeric_cols if plan[c] == "median"])
    means = column_means(df, [c for c in numeric_cols if plan[c] == "mean"])
    modes = column_modes(df, [c for c, s in plan.items() if s in ("mode", "most_frequent")])
    out = []
    for f in df.schema.fields:
        c, strategy = f.name, plan.get(f.name)
        col = F.col(c)
        if strategy is None:
            out.append(col)
            continue
        if type_label(f.dataType) == "numeric":
            if not nulls[c]:
                out.append(col)
                continue
            x = col.cast("double")
            if strategy == "median":
                fill = F.lit(medians.get(c)).cast("double")
            elif strategy == "mean":
                fill = F.lit(means.get(c)).cast("double")
            elif strategy in ("mode", "most_frequent"):
                fill = F.lit(modes.get(c)).cast("double")
            elif strategy == "constant":
                fill = F.lit(CONSTANT_NUMBER)
            else:
                fill = F.lit(None).cast("double")
            out.append(F.coalesce(x, fill).alias(c))
        else:
            if strategy in ("mode", "most_frequent"):
                mode = modes.get(c)
                fill = _typed(df, c, mode) if mode is not None else (
                    F.lit(constant_value) if isinstance(f.dataType, T.StringType) else None)
            elif strategy == "constant":
                fill = F.lit(constant_value) if isinstance(f.dataType, T.StringType) else None
            else:
                fill = None
            out.append(F.coalesce(col, fill).alias(c) if fill is not None else col)
    return df.select(*out)


def fill_changes(df: DataFrame, id_columns: Sequence[str], columns: Sequence[str],
                 strategy: str = "median") -> DataFrame:
    """Every cell a fill would change: (ids..., column_name, before, after)."""
    stats = column_medians(df, columns) if strategy == "median" else column_means(df, columns)
    parts = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("before"),
                 F.lit(stats.get(c)).cast("double").alias("after"))
        for c in columns
    ])
    return (df.select(*id_columns, F.inline(parts))
            .where(F.col("before").isNull() & F.col("after").isNotNull()))


def group_median_fill(df: DataFrame, column: str, group: str) -> DataFrame:
    """Nulls take their group's median, then the median of the group-filled column.
    Rows with a null group key belong to no group."""
    med = quantiles(df.where(F.col(group).isNotNull()), [column], [0.5], by=[group]) \
        .select(group, F.col("q")[0].alias("_gmed"))
    filled = attach(df, med, [group], null_safe=False)
    filled = filled.withColumn(column, F.coalesce(F.col(column), F.col("_gmed"))).drop("_gmed")
    filled = filled.cache()
    overall = column_medians(filled, [column])[column]
    return filled.withColumn(column, F.coalesce(F.col(column), F.lit(overall).cast("double")))


def group_fill(df: DataFrame, group: str, numeric: Sequence[str], text: Sequence[str],
               constant: str = CONSTANT_TEXT) -> DataFrame:
    """Nulls take their group's mean (numbers, which become DOUBLE) or most frequent
    value (text; ``constant`` when the group has none), ties to the smallest. What
    is left takes the mean or most frequent value of the column as filled so far.
    Rows with a null group key belong to no group."""
    known = df.where(F.col(group).isNotNull())
    filled = df
    if numeric:
        means = known.groupBy(group).agg(*[F.avg(c).alias(f"_fill_{c}") for c in numeric])
        filled = attach(filled, means, [group], null_safe=False)
    if text:
        counts = text_long(known, text, [group]).groupBy(group, "column_name", "value").agg(F.count("*").alias("n"))
        modes = counts.groupBy(group).agg(*[
            F.min_by("value", F.when(F.col("column_name") == c, F.struct(-F.col("n"), "value"))).alias(f"_fill_{c}")
            for c in text])
        filled = attach(filled, modes, [group], null_safe=False)
    of_group = {c: F.when(F.col(group).isNotNull(), F.coalesce(F.col(f"_fill_{c}"), F.lit(constant))) for c in text}
    filled = filled.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.col(f"_fill_{c}")) for c in numeric}
        | {c: F.coalesce(F.col(c), of_group[c]) for c in text}).select(*df.columns)
    mean, mode = column_means(filled, numeric), column_modes(filled, text)
    return filled.withColumns(
        {c: F.coalesce(F.col(c), F.lit(mean[c]).cast("double")) for c in numeric}
        | {c: F.coalesce(F.col(c), F.lit(mode[c] if mode[c] is not None else constant)) for c in text})


def drop_sparse(df: DataFrame, col_threshold: float = 0.5, row_threshold: float = 0.2) -> DataFrame:
    """Drop columns whose null share exceeds ``col_threshold``, then rows whose
    null share over the remaining columns exceeds ``row_threshold``."""
    m = missing_counts(df).collect()
    keep = [r["column_name"] for r in sorted(m, key=lambda r: r["position"])
            if r["rows"] == 0 or r["missing"] / r["rows"] <= col_threshold]
    kept = df.select(*keep)
    nulls = sum(F.when(is_missing(kept, c), 1).otherwise(0) for c in keep)
    return kept.where(nulls / F.lit(len(keep)) <= row_threshold) if keep else kept


def forward_fill(df: DataFrame, column: str, partition_by: Sequence[str],
                 order_by: Sequence[str]) -> DataFrame:
    """Nulls take the last earlier non-null value in the partition; leading
    nulls take the first later one."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    before = F.last(column, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(column, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return df.withColumn(column, F.coalesce(F.col(column), before, after))


def carry_fill(df: DataFrame, directions: dict[str, str], order_by: Sequence[str]) -> DataFrame:
    """Nulls take a neighbouring value of the whole table in the order of ``order_by``.

    ``forward`` takes the last value before the gap, lacking one the first after it;
    ``backward`` the other way round. The order is dealt to tasks in ranges; each range
    hands on its first and last value of every column, one row a range, so a gap may
    span any number of ranges. Rows equal in ``order_by`` stand in no fixed order.
    """
    shared_dir(df.sparkSession)
    columns = list(directions)
    placed = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn(
        "_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33)).checkpoint()
    known = {c: F.when(F.col(c).isNotNull(), F.col("_at")) for c in columns}
    ends = placed.groupBy("_range").agg(*[F.max_by(c, known[c]).alias(f"_last_{c}") for c in columns],
                                        *[F.min_by(c, known[c]).alias(f"_first_{c}") for c in columns])

    def nearest(order: F.Column, last: int, name: str, *keys: str) -> list[F.Column]:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, last)
        return [F.last(name.format(c), ignorenulls=True).over(before) for c in columns]

    handed = ends.select("_range", *[
        x.alias(f"{side}{c}") for side, order, name in (
            ("_far_before_", F.asc("_range"), "_last_{}"), ("_far_after_", F.desc("_range"), "_first_{}"))
        for c, x in zip(columns, nearest(order, -1, name))])
    near = placed.select("*", *[
        x.alias(f"{side}{c}") for side, order in (("_before_", F.asc("_at")), ("_after_", F.desc("_at")))
        for c, x in zip(columns, nearest(order, 0, "{}", "_range"))]).join(handed, "_range")
    sides = {"forward": ("before", "after"), "backward": ("after", "before")}
    return near.withColumns({
        c: F.coalesce(*[F.col(f"{far}{side}_{c}") for side in sides[d] for far in ("_", "_far_")])
        for c, d in directions.items()}).select(*df.columns)


def fill_by_choice(df: DataFrame, order_by: Sequence[str], numeric: str = "median", other: str = "mode",
                   strategies: dict[str, str] | None = None, constant_value: str = CONSTANT_TEXT,
                   group: str | None = None, neighbours: int = 5, skip: Sequence[str] = ()) -> DataFrame:
    """``fill_defaults`` with more choices for a column or as default: ``drop`` its rows,
    ``ffill`` and ``bfill`` along ``order_by``, the mean of the nearest rows (``knn``,
    numbers only), or ``group_mean``, ``group_median`` and ``group_mode`` within ``group``.

    Rows are dropped first; every fill then rests on the values present before any."""
    kinds = {f.name: type_label(f.dataType) for f in df.schema.fields if f.name not in skip}
    defaults = {"numeric": numeric, "categorical": other, "boolean": other}
    plan = {c: defaults[k] for c, k in kinds.items() if k in defaults} | {
        c: s for c, s in (strategies or {}).items() if c in kinds}
    unknown = set(plan.values()) - FILLS - GROUP_FILLS - {*CARRIES, "knn", "drop"}
    if unknown:
        raise ValueError(f"unknown fill strategies {sorted(unknown)}")
    by = {s: [c for c, chosen in plan.items() if chosen == s] for s in set(plan.values())}
    if wrong := [c for s in ("knn", "group_mean", "group_median") for c in by.get(s, []) if kinds[c] != "numeric"]:
        raise ValueError(f"not numeric: {', '.join(sorted(wrong))}")
    if wrong := [c for c in by.get("group_mode", []) if kinds[c] != "categorical"]:
        raise ValueError(f"not text: {', '.join(sorted(wrong))}")
    if (GROUP_FILLS & set(by)) and group not in df.columns:
        raise ValueError("a fill within groups needs a group column")
    out = df.dropna(subset=by["drop"]) if by.get("drop") else df
    fills = {}  # column: its filled values, all taken from the same rows
    table = out.withColumn("_row", F.monotonically_increasing_id()).checkpoint() if set(by) - FILLS - {"drop"} else out
    if by.get("knn"):
        from tablewright.operators.neighbors import knn_impute
        features = [c for c, k in kinds.items() if k == "numeric"]
        near = knn_impute(table, ["_row"], features, neighbours)
        fills |= {c: near for c in by["knn"]}
    carried = {c: CARRIES[s] for c, s in plan.items() if s in CARRIES}
    if carried:
        carry = carry_fill(table, carried, order_by)
        fills |= {c: carry for c in carried}
    for c in by.get("group_median", []):
        fills[c] = group_median_fill(table.withColumn(c, F.col(c).cast("double")), c, group)
    means = by.get("group_mean", [])
    modes = by.get("group_mode", [])
    if means or modes:
        grouped = group_fill(table, group, means, modes, constant_value)
        fills |= {c: grouped for c in [*means, *modes]}
    for source in {id(t): t for t in fills.values()}.values():
        own = [c for c, t in fills.items() if t is source]
        table = table.drop(*own).join(source.select("_row", *own), "_row")
    plain = {c: s for c, s in plan.items() if s in FILLS}
    rest = [f.name for f in df.schema.fields if f.name not in plain]
    return fill_defaults(table.select(*df.columns), strategies=plain, constant_value=constant_value, skip=rest)


def numeric_moments(df: DataFrame) -> DataFrame:
    return moments(df, columns_of(df, "numeric"))
