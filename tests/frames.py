"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import math
import numbers

import duckdb
import pandas as pd

TABLES = [
    "yellow_trips", "green_trips", "fhv_trips", "ride_events", "dispatch_events", "fhv_bases", "taxi_zones",
    "payment_types", "rate_codes", "movies",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, numbers.Real) and not isinstance(v, (bool, numbers.Integral)) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return bool(v)
    if isinstance(v, numbers.Real):
        return float(f"{float(v):.9g}")
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def sorted_rows(df: pd.DataFrame, columns):
    rows = [tuple(_norm(x) for x in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame):
    assert list(got.columns) == list(expected.columns)
    a, b = sorted_rows(got, got.columns), sorted_rows(expected, got.columns)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == w, (x, y)
