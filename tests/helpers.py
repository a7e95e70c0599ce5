"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("trip_records", "trip_messages", "landed_trips", "forest_nodes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _null(v) -> bool:
    return v is None or (not isinstance(v, (list, tuple)) and bool(pd.isna(v)))


def close(x, y, tol=1e-6) -> bool:
    if _null(x) or _null(y):
        return _null(x) and _null(y)
    if isinstance(x, (list, tuple)) or isinstance(y, (list, tuple)):
        x, y = list(x), list(y)
        return len(x) == len(y) and all(close(a, b, tol) for a, b in zip(x, y))
    if isinstance(x, bool) or isinstance(y, bool):
        return bool(x) == bool(y)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if hasattr(x, "to_pydatetime"):
        x = x.to_pydatetime()
    if hasattr(y, "to_pydatetime"):
        y = y.to_pydatetime()
    return x == y


def _rows(df: pd.DataFrame) -> list[tuple]:
    def norm(v):
        if hasattr(v, "tolist"):
            v = v.tolist()
        if isinstance(v, (list, tuple)):
            return tuple(v)
        return v
    rows = [tuple(norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((_null(v), str(v) if not isinstance(v, (int, float)) else v) for v in r))


def assert_same(got: pd.DataFrame, want: pd.DataFrame, tol=1e-6) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for i, (a, b) in enumerate(zip(_rows(got), _rows(want))):
        for c, x, y in zip(got.columns, a, b):
            assert close(x, y, tol), f"row {i} column {c}: {x!r} != {y!r}"


def plan_text(df) -> str:
    """The formatted physical plan, untruncated."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
