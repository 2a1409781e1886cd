"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "trip_feed", "payment_feed", "rider_feed", "station_feed",
    "feed_manifest", "landing_lines", "landing_archives",
)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is not None, str(x) if not isinstance(x, float) else f"{x:.6f}") for x in row)


def _close(a, b, rel=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-6):
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"


def check(df, folder: str, sql: str, rel=1e-6):
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected, rel)
