"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = (
    "users", "profiles", "messages", "media", "likes", "friend_requests", "catalogs",
    "products", "storehouses_products", "shop_orders", "games", "moves",
    "forums", "forum_messages", "cities", "flights", "events",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, float(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (1, float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, dt.datetime(v.year, v.month, v.day).isoformat())
    return (2, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_matches(df, data_dir: str, sql: str, columns: list[str] | None = None):
    """The Spark DataFrame equals the SQL result as a multiset of rows."""
    names, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == names, (df.columns, names)
    if columns is not None:
        assert df.columns == columns
    left, right = normalized(got), normalized(expected)
    if left != right:
        missing = [r for r in right if r not in left][:5]
        extra = [r for r in left if r not in right][:5]
        raise AssertionError(
            f"{len(left)} rows vs {len(right)} expected; missing {missing}; unexpected {extra}"
        )
