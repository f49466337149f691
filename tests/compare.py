"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLES = ("readings", "panel_files", "analysis_requests", "trend_knots", "trend_bounds")


def duckdb_frame(root: str, sql: str, tables: Sequence[str] = TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime().replace(tzinfo=None)
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime().replace(tzinfo=None)
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def rows(df: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, key: Sequence[str], rel=1e-9, abs_=1e-12) -> None:
    """Same columns, same keys, and values equal up to floating tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g = {tuple(r[cols.index(k)] for k in key): r for r in rows(got, cols)}
    e = {tuple(r[cols.index(k)] for k in key): r for r in rows(expected, cols)}
    assert len(g) == len(got), "duplicate keys in result"
    assert len(e) == len(expected), "duplicate keys in expected"
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, (sorted(missing, key=str)[:5], sorted(extra, key=str)[:5])
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c, a, b in zip(cols, gr, er):
            if not _close(a, b, rel, abs_):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
