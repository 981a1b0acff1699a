"""Shared fixtures: one local Spark session, the test data folders, a DuckDB
connection with the stored tables registered as views, and a frame comparer."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from tablewright.session import build_session

TABLES = [
    "loan_applications", "kpi_readings", "api_payloads", "upload_lines", "model_scores",
    "score_requests", "check_rules", "cleaning_recipes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablewright-test-")
    session = build_session(
        master="local[8]",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "shared"),
        extra={"spark.driver.memory": "8g"},
    )
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tablewright-out-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def one(x):
        if x is None:
            return (1, "", 0)
        if isinstance(x, bool):
            return (0, "b", int(x))
        if isinstance(x, (int, float)):
            return (0, "n", float(x))
        return (0, type(x).__name__, x if not isinstance(x, tuple) else str(x))
    return tuple(one(x) for x in row)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6,
                        abs_tol: float = 1e-4, keys: list[str] | None = None):
    """Compare two result tables as multisets of rows with a float tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_rows = [tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)]
    e_rows = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)]
    if keys:
        idx = [list(actual.columns).index(k) for k in keys]

        def by_key(r):
            return _sort_key([r[i] for i in idx])
    else:
        def by_key(r):
            return _sort_key([x if not isinstance(x, float) else round(x, 3) for x in r])
    a_rows.sort(key=by_key)
    e_rows.sort(key=by_key)
    for ra, re_ in zip(a_rows, e_rows):
        for col, va, ve in zip(actual.columns, ra, re_):
            _assert_value(col, va, ve, tol, abs_tol, ra, re_)


def _assert_value(col, va, ve, tol, abs_tol, ra, re_):
    if isinstance(va, tuple) or isinstance(ve, tuple):
        va = tuple(va or ())
        ve = tuple(ve or ())
        assert len(va) == len(ve), (col, ra, re_)
        for x, y in zip(va, ve):
            _assert_value(col, x, y, tol, abs_tol, ra, re_)
        return
    if va is None or ve is None:
        assert va is None and ve is None, (col, va, ve, ra, re_)
        return
    if isinstance(va, bool) or isinstance(ve, bool):
        assert bool(va) == bool(ve), (col, va, ve, ra, re_)
        return
    if isinstance(va, (int, float)) and isinstance(ve, (int, float)):
        assert math.isclose(float(va), float(ve), rel_tol=tol, abs_tol=abs_tol), (col, va, ve, ra, re_)
        return
    assert va == ve, (col, va, ve, ra, re_)


def spark_to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([list(r) for r in rows], columns=df.columns, dtype=object) \
        if rows else pd.DataFrame(columns=df.columns)
