"""Comparison helpers: DataFrames against DuckDB or against plain rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, [tuple(_plain(x) for x in r) for r in cursor.fetchall()]


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if not isinstance(v, (list, tuple, bytes, bytearray)) and pd.isna(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (bytes, bytearray)):
        v = v.item()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_plain(x) for x in r) for r in df.collect()]


def _sort_key(r):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else (x if x is not None else 0)) for x in r)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both are equal as multisets (floats within ``rel``), else a reason."""
    if len(got) != len(want):
        return f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        for x, y in zip(a, b):
            if x is None or y is None:
                if x is not y:
                    return f"row {a} != {b}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"row {a} != {b}"
            elif x != y:
                return f"row {a} != {b}"
    return None


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    cols, want = duck_rows(tables_dir, sql)
    assert df.columns == cols
    problem = same_rows(spark_rows(df), want)
    assert problem is None, problem
