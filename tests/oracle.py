"""Compare a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "claim_events",
    "loan_traces",
    "oc_events",
    "oc_objects",
    "oc_relations",
    "net_nodes",
    "net_arcs",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if v is pd.NaT:
        return None
    return v


def normalise(df: pd.DataFrame, columns) -> list:
    rows = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray, dict)) and pd.isna(x)) else x) for x in rec))
    return sorted(rows, key=repr)


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalise(got, got.columns), normalise(want, want.columns)
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b), f"row differs:\n spark  {a}\n duckdb {b}"


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    return a == b
