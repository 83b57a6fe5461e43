"""Compare a job's result with that of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("log_records", "alert_records", "policy_files")


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return out


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    rows = [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]
    return cols, rows


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def diff(spark_df, oracle: pd.DataFrame, ignore=()) -> str | None:
    """None when equal as multisets (floats to 1e-9); else a short description."""
    cols, srows = spark_rows(spark_df)
    use = [c for c in cols if c not in ignore]
    missing = [c for c in use if c not in oracle.columns]
    if missing:
        return f"oracle lacks columns {missing}"
    idx = [cols.index(c) for c in use]
    a = sorted((tuple(r[i] for i in idx) for r in srows), key=_key)
    b = sorted(rows_of(oracle, use), key=_key)
    if len(a) != len(b):
        return f"row count spark={len(a)} oracle={len(b)}"
    for x, y in zip(a, b):
        for u, v, c in zip(x, y, use):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                if abs(u - v) > 1e-9 * max(1.0, abs(v)):
                    return f"col {c}: spark {x} vs oracle {y}"
            elif u != v and not (u is None and v is None):
                if isinstance(u, int) and isinstance(v, float) and abs(u - v) < 1e-9:
                    continue
                return f"col {c}: spark {x} vs oracle {y}"
    return None
