"""Comparing Spark results with DuckDB reference SQL, row multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "sensor_history",
    "sensor_feed",
    "labelled_drops",
    "metric_lines",
    "put_receipts",
    "sensor_sites",
    "model_coefficients",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], (list, np.ndarray)):
            return tuple(sorted(zip([str(k) for k in v["key"]], [_norm(x) for x in v["value"]])))
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and all(isinstance(x, tuple) for x in items):
            return tuple(sorted((str(k), _norm(x)) for k, x in items))
        return tuple(_norm(x) for x in items)
    if v is pd.NA:
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.5g}")))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rtol, atol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rtol, abs_tol=atol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same(spark_df, con, sql: str, rtol: float = 1e-6, atol: float = 1e-6, keys: list[str] | None = None):
    cols = list(spark_df.columns)
    g = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    assert cols == want_cols, (cols, want_cols)
    w = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    order = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    key = lambda r: _sort_key([r[i] for i in order] + [r[i] for i in range(len(r)) if i not in order])
    g.sort(key=key)
    w.sort(key=key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rtol, atol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
