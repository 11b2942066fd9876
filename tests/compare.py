"""Result comparison with DuckDB over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW = ("listing_pages", "quote_requests", "quote_bars", "ticker_sets", "compare_requests", "run_loads")


def duck(source_dir: str, extra: dict[str, pd.DataFrame] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def close(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, con, sql: str, keys: list[str] | None = None, ordered: bool = False) -> int:
    """Same columns, same row count and the same rows (floats within 1e-9)."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if not ordered:
        idx = [s_cols.index(k) for k in keys] if keys else None

        def key(r):
            return _sort_key(tuple(r[i] for i in idx)) if idx else _sort_key(r)

        s_rows = sorted(s_rows, key=key)
        d_rows = sorted(d_rows, key=key)
    for s, d in zip(s_rows, d_rows):
        assert len(s) == len(d)
        for name, a, b in zip(s_cols, s, d):
            assert close(a, b), (name, a, b, s, d)
    return len(s_rows)
