"""Comparing the rows of a DataFrame with those of a plain-SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLE_NAMES = ["card_sets", "cards", "sealed_products", "price_map", "price_history",
               "sealed_history", "graded_sales", "vendor_quotes", "card_inventory", "card_txns",
               "sealed_inventory", "sealed_txns", "events", "pages", "site_pages"]


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized_rows(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches_sql(df, con, sql: str):
    """The DataFrame holds exactly the rows of ``sql`` (as a multiset, by column name)."""
    columns = df.columns
    got = normalized_rows([r.asDict() for r in df.collect()], columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want_rows = [dict(zip(names, r)) for r in cur.fetchall()]
    assert set(columns) <= set(names), (columns, names)
    want = normalized_rows(want_rows, columns)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:3]
