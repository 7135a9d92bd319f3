"""Shared checks: run reference SQL in DuckDB and compare frames with tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["panels", "intake_records", "search_results", "predictions", "comparison_uploads", "fitted_terms"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, float(v)))
        else:
            out.append((3, str(v)))
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9, ordered: bool = False):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = [[_norm(v) for v in r] for r in actual.itertuples(index=False, name=None)]
    e = [[_norm(v) for v in r] for r in expected.itertuples(index=False, name=None)]
    if not ordered:
        a.sort(key=_key)
        e.sort(key=_key)
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(actual.columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (col, ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_), (col, va, ve, ra, re_)
            elif isinstance(va, dict) or isinstance(ve, dict):
                assert dict(va) == dict(ve), (col, va, ve)
            else:
                assert va == ve, (col, va, ve, ra, re_)
