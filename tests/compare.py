"""Row-by-row comparison of a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["cricket_matches", "deliveries", "ball_feed", "match_corrections", "players", "venues"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, 0 if isinstance(v, (int, float)) else 1,
                  (round(v, 6) if isinstance(v, float) else v) if v is not None else 0) for v in row)


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def duck_result(sql: str, root: str):
    cursor = duck(root).execute(sql)
    return [d[0] for d in cursor.description], cursor.fetchall()


def assert_rows_equal(got_rows, want_rows, float_tol: float = 1e-9):
    got, want = _rows(got_rows), _rows(want_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and (
                    isinstance(a, float) or isinstance(b, float)):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)


def assert_same(df, sql: str, root: str, float_tol: float = 1e-9):
    """The Spark frame holds exactly the rows of the statement (as a multiset), same column names."""
    columns, want = duck_result(sql, root)
    assert list(df.columns) == columns, (list(df.columns), columns)
    assert_rows_equal([tuple(r) for r in df.collect()], want, float_tol)
