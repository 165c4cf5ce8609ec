"""Comparing a query's rows with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, (dt.date, dt.datetime)) else v.isoformat())
                 for v in row)


def same_value(a, b, rel: float = 1e-9, absolute: float = 1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=absolute)
    return a == b


def assert_same_rows(actual: list, expected: list, ordered: bool = False, absolute: float = 1e-6) -> None:
    got = [tuple(_norm(v) for v in r) for r in actual]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: {len(g)} columns, expected {len(w)}"
        for j, (x, y) in enumerate(zip(g, w)):
            assert same_value(x, y, absolute=absolute), f"row {i} column {j}: {x!r} != {y!r}\n{g}\n{w}"


def compare_with_sql(df, folder: str, sql: str, ordered: bool = False, absolute: float = 1e-6) -> None:
    expected = duck(folder).execute(sql)
    names = [d[0] for d in expected.description]
    rows = expected.fetchall()
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_same_rows(df.collect(), rows, ordered=ordered, absolute=absolute)
