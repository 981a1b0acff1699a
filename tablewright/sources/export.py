"""Spreadsheet-safe export: text cells (and headers) that a spreadsheet would
run as a formula get a leading apostrophe."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that starts a formula after optional leading white space, or whose
# first character is a tab or carriage return.
FORMULA_START = r"^\s*[=+\-@]|^[\t\r]"


def _safe_text(value: str) -> str:
    return "'" + value if re.search(FORMULA_START, value) else value


def neutralise(df: DataFrame) -> DataFrame:
    """Prefix formula-like string cells and column names with an apostrophe."""
    out = []
    for f in df.schema.fields:
        name = _safe_text(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.col(f.name)
            out.append(F.when(c.rlike(FORMULA_START), F.concat(F.lit("'"), c)).otherwise(c).alias(name))
        else:
            out.append(F.col(f.name).alias(name))
    return df.select(*out)


def write_csv(df: DataFrame, target: str) -> None:
    """CSV with a header row, values written as they are (no trimming)."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(target))
