"""Compare a Spark result with a SQL statement evaluated by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from ledgerlens.sources.schemas import SCHEMAS


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return int(v)
    if getattr(v, "ndim", 0) == 0 and hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def _sort_key(r):
    return tuple((x is None, str(type(x)), round(x, 2) if isinstance(x, float) else (x if x is not None else 0))
                 for x in r)


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)) for g, w in zip(got, want))


def spark_rows(sdf, cols=None):
    pdf = sdf.toPandas()
    cols = cols or list(pdf.columns)
    return _rows(pdf, cols)


def assert_matches_sql(sdf, sql: str, base_dir: str, cols: list[str] | None = None,
                       max_report: int = 5, tables: dict | None = None) -> int:
    """Assert both sides hold the same multiset of rows; returns the row count."""
    con = duck(base_dir)
    for name, table in (tables or {}).items():
        con.register(name, table.toArrow())
    expected = con.execute(sql).df()
    cols = cols or list(sdf.columns)
    assert sorted(expected.columns) == sorted(cols) or set(cols) <= set(expected.columns), (
        f"columns differ: spark {cols} sql {list(expected.columns)}")
    got = spark_rows(sdf, cols)
    want = _rows(expected, cols)
    if not same_rows(got, want):
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:max_report]
        only_want = [r for r in want if r not in gs][:max_report]
        raise AssertionError(
            f"rows differ: spark {len(got)} sql {len(want)}\nonly spark: {only_got}\nonly sql: {only_want}")
    return len(got)
