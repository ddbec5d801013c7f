"""Comparing the rows of Spark frames and DuckDB queries."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "telemetry",
    "telemetry_replica",
    "deliveries",
    "profile_versions",
    "profile_replica",
    "change_log",
    "replica_state",
    "backup_log",
    "query_log",
    "quota_rules",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql: str) -> None:
    """The frame and the DuckDB query return the same multiset of rows."""
    got = normalized(df.collect())
    want = normalized(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, [x for x in zip(got, want) if x[0] != x[1]][:3]
