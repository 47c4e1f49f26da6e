"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        except Exception:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if x is pd.NA or x is pd.NaT else x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in _sortable(row))


def _sortable(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append(round(x, 6))
        elif isinstance(x, tuple):
            out.append(str(x))
        else:
            out.append(x)
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    expected = duckdb_frame(sql, data_dir)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
