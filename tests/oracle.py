"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "course_offers", "assessments", "authorized_seats", "programme_outlets", "published_files",
    "states", "localities", "providers", "state_quality", "provenance", "probe_log", "boundary_docs",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def near(a, b) -> bool:
    """Equal, with doubles equal to within a millionth (sums may be added up in another order)."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(near, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1.5e-6
    return a == b


def assert_same(spark_df, sql: str, base_dir: str, columns=None):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    con = duck(base_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows_of([dict(zip(names, row)) for row in cur.fetchall()], columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if not near(g, w)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
