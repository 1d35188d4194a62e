"""Comparison helpers: DuckDB reference SQL against Spark results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = ("users", "conversation", "billing_accounts", "persona")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(pdf: pd.DataFrame, key: list[str] | None) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    if key:
        idx = [list(pdf.columns).index(k) for k in key]
        out.sort(key=lambda r: tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in idx))
    return out


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None, tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    ra, re_ = rows(actual, key), rows(expected, key)
    assert len(ra) == len(re_), f"row count {len(ra)} != {len(re_)}"
    if not key:
        ra.sort(key=repr)
        re_.sort(key=repr)
    for i, (x, y) in enumerate(zip(ra, re_)):
        for c, a, b in zip(actual.columns, x, y):
            assert _same(a, b, tol), f"row {i} column {c}: {a!r} != {b!r}\n{x}\n{y}"


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()
