"""The test tables, and reference SQL run in DuckDB over the same Parquet files.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = ("customers", "sellers", "products", "order_headers", "order_items", "payments",
          "reviews", "order_updates", "category_names")


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)
