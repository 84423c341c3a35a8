"""Comparison of Spark results with expected rows or with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "order_headers", "order_details", "customers", "products", "product_subcategories", "product_categories",
    "product_cost_history",
)


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the raw tables under ``location`` registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def _sort_token(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return (2, f"{f:+.6e}") if math.isfinite(f) else (2, str(f))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, (int, Decimal)) and isinstance(b, (int, Decimal)) and not isinstance(a, bool):
        return Decimal(a) == Decimal(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_match(
    columns: list[str],
    actual: list[tuple],
    expected_columns: list[str],
    expected: list[tuple],
    key: tuple[str, ...] | None = None,
    ordered: bool = False,
    rel: float = 1e-9,
) -> None:
    """Rows equal as multisets (or in order), exact for decimals and integers, ``rel`` for doubles."""
    assert list(columns) == list(expected_columns), f"columns {columns} != {expected_columns}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        idx = [columns.index(k) for k in key] if key else list(range(len(columns)))

        def sort_key(row):
            return tuple(_sort_token(row[i]) for i in idx)

        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for a_row, e_row in zip(actual, expected):
        for name, a, e in zip(columns, a_row, e_row):
            assert _same(a, e, rel), f"column {name}: {a!r} != {e!r}\n  row {a_row}\n  expected {e_row}"


def assert_matches_sql(df: DataFrame, location: str, sql: str, key=None, ordered=False, rel=1e-9) -> None:
    """``df`` returns the same rows as ``sql`` run by DuckDB over the tables in ``location``."""
    expected_columns, expected = duckdb_rows(location, sql)
    rows = [tuple(r) for r in df.collect()]
    assert_rows_match(df.columns, rows, expected_columns, expected, key, ordered, rel)
