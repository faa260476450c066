"""Helpers to compare a Spark result with DuckDB over the same sources."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCES = ["offer_feed_flat", "offer_feed_pages", "event_exports", "station_traffic", "offer_changes"]


def duck(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("z", None)
    return ("s", str(v))


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def as_bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, source_dir: str, sql: str, ordered_by: list | None = None):
    scols, srows = spark_rows(df)
    dcols, drows = duck(source_dir, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    sb, db = as_bag(srows), as_bag(drows)
    if sb != db:
        extra = [r for r in sb if r not in db][:5]
        missing = [r for r in db if r not in sb][:5]
        raise AssertionError(
            f"rows differ: spark {len(sb)} vs duckdb {len(db)}\n spark-only {extra}\n duck-only {missing}"
        )
    return len(sb)
