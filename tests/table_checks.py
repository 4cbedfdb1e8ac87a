"""Compare a DataFrame with what DuckDB returns for SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


TABLES = ["access_log", "log_servers", "host_labels", "prose_lines", "documents"]


def duck_rows(sql: str, root: str, names: list[str] = TABLES) -> tuple[list[str], Counter]:
    """Column names and rows of ``sql`` run by DuckDB over the tables of ``root``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        path = os.path.join(root, name + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def assert_same_rows(df, sql: str, root: str) -> None:
    """The DataFrame has the SQL's columns and exactly its rows, as a multiset."""
    columns, want = duck_rows(sql, root)
    got = rows_of(df)
    assert df.columns == columns
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
