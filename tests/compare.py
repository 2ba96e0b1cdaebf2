"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("telemetry_readings", "broker_messages", "run_log", "inverter_export", "labelled_readings")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _is_null(v) -> bool:
    if isinstance(v, (list, tuple, dict, np.ndarray)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _same(a, b, tol: float) -> bool:
    a_null = _is_null(a)
    b_null = _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def mismatches(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> list[str]:
    """Differences between two results matched on ``keys`` (empty when equal)."""
    problems = []
    actual, expected = _normalize(actual), _normalize(expected)
    missing = [c for c in expected.columns if c not in actual.columns]
    if missing:
        return [f"missing columns {missing}"]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    a = actual[list(expected.columns)].sort_values(keys, kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for i in range(min(len(a), len(e))):
        for c in expected.columns:
            if not _same(a.at[i, c], e.at[i, c], tol):
                problems.append(f"row {i} col {c}: {a.at[i, c]!r} != {e.at[i, c]!r} (keys {[e.at[i, k] for k in keys]})")
                if len(problems) > 10:
                    return problems
    return problems
