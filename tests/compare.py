"""Compare a Spark result with a DuckDB query, row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False,
                     rel: float = 1e-9):
    """Assert the Spark frame and the SQL result hold the same rows (same column order)."""
    rel_sql = con.sql(sql)
    expected_cols = rel_sql.columns
    got_cols = spark_df.columns
    assert list(got_cols) == list(expected_cols), f"columns differ: {got_cols} vs {expected_cols}"
    expected = [tuple(_norm(v) for v in r) for r in rel_sql.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        for name, gv, ev in zip(got_cols, g, e):
            assert _close(gv, ev, rel=rel), f"row {i} column {name}: {gv!r} != {ev!r}\n{g}\n{e}"
