"""Run an SQL statement of a job's result in DuckDB, as an independent check.

The statements live beside the jobs they describe. Tables are registered as
DuckDB views under their own names, straight over the Parquet files, so the
statement and the Spark job read the same bytes.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

TABLES = ["countries", "genders", "book_types", "libraries", "users", "authors", "books",
          "authorship", "book_instances", "book_loans", "borrow_requests", "loan_returns",
          "library_closures", "author_details", "catalogue_additions"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Execute ``sql`` over the tables under ``root``; returns (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = os.path.join(root, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def normalise(value):
    """Comparable form of a cell: floats to 6 places, decimals to text, lists to tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def bag_difference(left, right, limit: int = 5) -> str:
    """Describe how two row multisets differ (empty text when equal)."""
    a, b = as_bag(left), as_bag(right)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"{sum((a - b).values())} rows only in first, {sum((b - a).values())} only in "
            f"second; e.g. {only_a} vs {only_b}")
