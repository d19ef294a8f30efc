"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").isoformat() if v.tzinfo else v.isoformat()
    return v


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same(spark_df, root: str, sql: str, key, tol: float = 1e-9, text_ws: tuple = ()):
    """Rows of ``spark_df`` equal the SQL rows, matched on ``key`` columns."""
    got = spark_df.toPandas()
    want = duckdb_frame(root, sql)
    assert list(got.columns) == list(want.columns) or set(got.columns) == set(want.columns), (got.columns, want.columns)
    cols = list(got.columns)
    want = want[cols]
    for c in text_ws:
        for frame in (got, want):
            frame[c] = frame[c].map(lambda s: None if s is None else " ".join(s.split(" ")).strip())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    key = [key] if isinstance(key, str) else list(key)
    grows = [tuple(_norm(v) for v in row) for row in got.itertuples(index=False, name=None)]
    wrows = [tuple(_norm(v) for v in row) for row in want.itertuples(index=False, name=None)]
    kidx = [cols.index(k) for k in key]
    gmap = {tuple(r[i] for i in kidx): r for r in grows}
    wmap = {tuple(r[i] for i in kidx): r for r in wrows}
    assert len(gmap) == len(grows), "duplicate keys in result"
    assert gmap.keys() == wmap.keys(), f"keys differ: {list(set(gmap) ^ set(wmap))[:5]}"
    bad = []
    for k, g in gmap.items():
        w = wmap[k]
        if g == w:
            continue
        for c, a, b in zip(cols, g, w):
            if not _close(a, b, tol):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} cells differ, first: {bad[:3]}"
