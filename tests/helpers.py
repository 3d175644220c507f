"""Comparison helpers: Spark results against DuckDB reference SQL."""

import collections
import datetime
import decimal
import math

import duckdb

FEEDS = ("bookings", "listings", "hosts", "booking_drops")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(staging_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{staging_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_matches_sql(df, staging_dir: str, sql: str):
    cols, expected = duck_rows(staging_dir, sql)
    assert list(df.columns) == cols
    got = [tuple(r) for r in df.collect()]
    assert multiset(got) == multiset(expected)
