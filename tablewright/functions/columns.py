"""Column-level helpers: type classes, missing-value normalisation, text parsing.

All of these build Catalyst expressions, so they stay inside whole-stage
codegen and push no work through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
DATETIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

# Text recognised as a plain decimal number: optional sign, digits, optional
# fraction or exponent. Thousands separators, suffixes, NaN and Infinity fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
DMY_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def type_label(dtype: T.DataType) -> str:
    """Label a Spark type the way the workbench groups columns."""
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, DATETIME_TYPES):
        return "datetime"
    if isinstance(dtype, T.StringType):
        return "categorical"
    return "text"


def columns_of(df: DataFrame, label: str) -> list[str]:
    return [f.name for f in df.schema.fields if type_label(f.dataType) == label]


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def finite(c: Column | str) -> Column:
    """NaN and ±Infinity become NULL; other values pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col) | (F.abs(col) == float("inf")), F.lit(None)).otherwise(col)


def nonfinite_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN and ±Infinity by NULL in every floating column (or the given ones)."""
    targets = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        if is_floating(field.dataType) and (targets is None or field.name in targets):
            exprs.append(finite(field.name).cast(field.dataType).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def is_missing(df: DataFrame, name: str) -> Column:
    """Missing cell test: NULL, plus NaN/±Infinity for floating columns."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if is_floating(dtype):
        return col.isNull() | F.isnan(col) | (F.abs(col) == float("inf"))
    return col.isNull()


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text read as a plain decimal number, else NULL."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def parse_iso_timestamp(c: Column | str) -> Column:
    """Trimmed text read as ISO date or ISO date-time (seconds), else NULL."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    return (
        F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_timestamp(col, F.lit("yyyy-MM-dd")))
        .when(
            col.rlike(ISO_DATETIME_PATTERN),
            F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        )
    )


def parse_timestamp_formats(c: Column | str) -> Column:
    """ISO date, ISO date-time, then day/month/year; the first format that fits."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(
        parse_iso_timestamp(col),
        F.when(col.rlike(DMY_DATE_PATTERN), F.try_to_timestamp(col, F.lit("dd/MM/yyyy"))),
    )


def as_text(df: DataFrame, name: str) -> Column:
    """A value rendered as text: booleans as 'true'/'false', numbers in plain form."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")


def round_half_up(c: Column, digits: int) -> Column:
    return F.round(c, digits)
