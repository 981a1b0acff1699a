"""Chart-ready aggregates: grouped totals and pivot cells.

Groups are computed with partial (map-side) aggregation; a null group key is
a group of its own, as charts show missing categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.stats import rank_within


def grouped_agg(df: DataFrame, x: str, y: str) -> DataFrame:
    """Per x value (null included): row count, and sum/mean/min/max of non-null y."""
    v = F.col(y).cast("double")
    return df.groupBy(x).agg(F.count("*").alias("count"), F.sum(v).alias("total"), F.avg(v).alias("mean"),
                             F.min(v).alias("min"), F.max(v).alias("max"))


def heatmap_cells(df: DataFrame, rows: str, cols: str, value: str, how: str = "mean") -> DataFrame:
    """Long-form pivot: one row per (rows, cols) pair present among complete rows."""
    complete = df.where(F.col(rows).isNotNull() & F.col(cols).isNotNull() & F.col(value).isNotNull())
    fn = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count}[how]
    return complete.groupBy(rows, cols).agg(fn(F.col(value).cast("double")).alias(f"{how}_{value}"),
                                            F.count("*").alias("n"))


def pivot_wide(df: DataFrame, rows: str, cols: str, value: str, how: str = "sum",
               values: Sequence[str] | None = None) -> DataFrame:
    """Wide pivot (one column per ``cols`` value) for heat-map grids."""
    complete = df.where(F.col(rows).isNotNull() & F.col(cols).isNotNull() & F.col(value).isNotNull())
    fn = {"mean": "avg", "sum": "sum", "min": "min", "max": "max", "count": "count"}[how]
    return complete.groupBy(rows).pivot(cols, list(values) if values else None).agg({value: fn})


POINTS = "chart string, pos long, x_number double, x_time timestamp_ntz, label string, y double"


def _points(df: DataFrame, chart: str, **columns) -> DataFrame:
    """Chart points with all columns of ``POINTS``; those not given are null."""
    named = [field.split() for field in POINTS.split(", ")]
    values = {"chart": F.lit(chart), **columns}
    return df.select(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in named])


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Every row with both values."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return _points(both, "scatter", x_number=F.col(x), y=F.col(y))


def line_points(df: DataFrame, y: str, order_by: Sequence[str]) -> DataFrame:
    """Every row with a value, numbered from 1 in the order of ``order_by``, whose
    first column is the time axis."""
    ranked = rank_within(df.where(F.col(y).isNotNull()).select(*order_by, y), [], order_by)
    return _points(ranked, "line", pos=F.col("_rank") + 1, x_time=F.col(order_by[0]), y=F.col(y))


def treemap_points(df: DataFrame, label: str, y: str, missing: str = "(Missing)") -> tuple[DataFrame, str | None]:
    """(one point per label with its total, why the chart is refused). Areas can show
    neither negative totals nor none above zero. Rows without a label are a group
    named ``missing``, with underscores in front while another label has that name."""
    totals = df.groupBy(label).agg(F.sum(F.col(y).cast("double")).alias("_total")).checkpoint()
    alike = totals.where(F.col(label).endswith(missing)).select(label).collect()
    while missing in {r[0] for r in alike}:
        missing = "_" + missing
    signs = totals.agg(F.count_if(F.col("_total") < 0).alias("below"), F.count_if(F.col("_total") > 0).alias("above")).first()
    reason = f"{signs['below']} totals are negative" if signs["below"] else None if signs["above"] else "no total is positive"
    points = _points(totals, "treemap", label=F.coalesce(F.col(label), F.lit(missing)), y=F.col("_total"))
    return points.where(F.lit(reason is None)), reason
