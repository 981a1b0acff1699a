"""Scalers and value transforms.

Scalers fill nulls with the column median first, then compute every column's
statistics in one aggregate and apply them as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.impute import column_medians
from tablewright.operators.stats import quantiles

SCALERS = ("standard", "minmax", "robust", "maxabs")


def median_filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls of ``columns`` (cast to DOUBLE) replaced by the column median; other
    columns are left untouched (and never referenced by name)."""
    med = column_medians(df, columns)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(med[c]).cast("double"))
                           for c in columns})


def scale(df: DataFrame, columns: Sequence[str], method: str = "standard",
          feature_range: tuple[float, float] = (0.0, 1.0)) -> DataFrame:
    """Scale columns after median filling; unknown methods mean standard."""
    method = method if method in SCALERS else "standard"
    filled = median_filled(df, columns)
    exprs = {}
    if method == "robust":
        q = {r["column_name"]: r["q"] for r in quantiles(filled, columns, [0.25, 0.5, 0.75]).collect()}
        for c in columns:
            q1, med, q3 = q.get(c, [None, None, None])
            iqr = (q3 - q1) if q1 is not None else None
            exprs[c] = (F.col(c) - F.lit(med)) / F.lit(iqr if iqr else 1.0)
    else:
        row = filled.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                         *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)],
                         *[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
                         *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)],
                         *[F.max(F.abs(c)).alias(f"a{i}") for i, c in enumerate(columns)]).first()
        lo_r, hi_r = feature_range
        for i, c in enumerate(columns):
            if method == "standard":
                s = row[f"s{i}"]
                exprs[c] = (F.col(c) - F.lit(row[f"m{i}"])) / F.lit(s if s else 1.0)
            elif method == "minmax":
                lo, hi = row[f"lo{i}"], row[f"hi{i}"]
                span = (hi - lo) if lo is not None else None
                if span:
                    exprs[c] = (F.col(c) - F.lit(lo)) / F.lit(span) * (hi_r - lo_r) + lo_r
                else:
                    exprs[c] = F.when(F.col(c).isNotNull(), F.lit(lo_r))
            else:
                a = row[f"a{i}"]
                exprs[c] = F.col(c) / F.lit(a if a else 1.0)
    return filled.withColumns({c: e.cast("double") for c, e in exprs.items()})


def signed_log(c: str):
    x = F.col(c).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def signed_sqrt(c: str):
    x = F.col(c).cast("double")
    return F.signum(x) * F.sqrt(F.abs(x))


def reciprocal(c: str):
    x = F.col(c).cast("double")
    return F.when(x != 0, F.lit(1.0) / x)
