"""Running SQL texts that users submit, after a check that they only read.

The check goes by words, so a text that merely quotes a refused word is refused
too. Accepted texts run in a session of their own, whose views are the given
tables, and their rows are written as Parquet.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.tables import read_table

# Words that an accepted text starts with, and words that none may hold.
READING_WORDS = ("SELECT", "WITH")
CHANGING_WORDS = ("DROP", "DELETE", "INSERT", "UPDATE", "ALTER", "CREATE", "TRUNCATE", "GRANT", "REVOKE",
                  "ATTACH", "DETACH", "PRAGMA", "VACUUM", "REINDEX")


def refusal(text: str) -> str | None:
    """Why a text may not run, or None."""
    upper = text.strip().upper()
    if not upper:
        return "the text is empty"
    if not upper.startswith(READING_WORDS):
        return f"the text starts with neither {' nor '.join(READING_WORDS)}"
    found = re.search(rf"\b({'|'.join(CHANGING_WORDS)})\b", upper)
    return f"the text holds the word {found[1]}" if found else None


def run_user_sql(spark: SparkSession, data_dir: str, tables: Sequence[str], texts: Sequence[str],
                 root: str) -> DataFrame:
    """(statement_no, accepted, row_count, reason): one row per text. All texts are
    checked before any runs; result n is written to ``root``/n."""
    session = spark.newSession()
    for table in tables:
        read_table(session, data_dir, table).createOrReplaceTempView(table)
    reasons = [refusal(text) for text in texts]
    rows = []
    for i, (text, reason) in enumerate(zip(texts, reasons), start=1):
        n = None
        if reason is None:
            result = session.sql(text)
            seen = [c.lower() for c in result.columns]
            names = [c if c.lower() not in seen[:k] else f"{c}_{k}" for k, c in enumerate(result.columns)]
            path = os.path.join(root, str(i))
            result.toDF(*names).write.parquet(path)
            n = session.read.parquet(path).count()
        rows.append((i, reason is None, n, reason))
    return spark.createDataFrame(rows, "statement_no int, accepted boolean, row_count long, reason string")
