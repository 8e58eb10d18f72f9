"""Run a DuckDB statement over the Parquet tables and compare its rows with a DataFrame's."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from claimscope.tables import TABLE_NAMES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.date):
        return a.date() == b
    return a == b


def assert_rows_match(actual: list[tuple], expected: list[tuple], *, ordered: bool = False, tol: float = 1e-9):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, tol), f"row {i} col {j}: {x!r} != {y!r}\n  actual   {ra}\n  expected {re_}"


def assert_matches_oracle(df, folder: str, sql: str, *, ordered: bool = False, tol: float = 1e-9):
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_rows_match(actual, expected, ordered=ordered, tol=tol)
