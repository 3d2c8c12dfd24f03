"""Order-insensitive comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("activity", "log_lines", "segment_files", "week_students", "week_events", "week_posts",
          "summary_writes", "app_users", "campus_events", "feed_posts", "events")


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables; the base comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, label: str = ""):
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    got = spark_rows(df)
    want = sql_rows(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        only_g = [r for r in got if r not in ws][:5]
        only_w = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected\n"
                             f"only in result: {only_g}\nonly expected: {only_w}")
