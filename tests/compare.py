"""Helpers that run reference SQL in DuckDB over the same Parquet tables and compare results with Spark's."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_query(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2:
            return tuple(sorted((k, _norm_value(x)) for k, x in items))
        return tuple(_norm_value(x) for x in items)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for row in df[columns].itertuples(index=False, name=None):
        vals = []
        for v in row:
            v = _norm_value(v)
            if hasattr(v, "isoformat") and not isinstance(v, str):
                v = pd.Timestamp(v).isoformat()
            vals.append(v)
        out.append(tuple(vals))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9):
    """Same column names, same multiset of rows (floats within tolerance), ordered by ``key`` when given."""
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns) or sorted(actual.columns) == sorted(expected.columns), (
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    )
    columns = list(expected.columns)
    a = normalise(actual, columns)
    e = normalise(expected, columns)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs duckdb {len(e)}"
    if key:
        idx = [columns.index(k) for k in key]

        def by_key(r):
            return tuple((r[i] is None, str(r[i])) for i in idx)

        a.sort(key=by_key)
        e.sort(key=by_key)
    else:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for ra, re_ in zip(a, e):
        assert _close(ra, re_, rel, abs_), f"row differs:\n spark  {ra}\n duckdb {re_}"
