"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ("chat_rows", "comment_rows", "landing_objects", "comment_base", "scheduled_runs", "source_configs", "events")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df, cols) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str) -> None:
    cols, expected = duck_rows(tables_dir, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = spark_rows(df, cols)
    e, g = Counter(expected), Counter(got)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} unexpected; e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
