"""Maintenance jobs on the day-partitioned events table and the versioned profile table.

Each job stores main's events as a table in a fresh folder of the shared workspace, applies the
maintenance step to it, and returns what the table holds afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmirror.operators import maintain
from sparkmirror.plans import duckdb_sql as dq
from sparkmirror.sources import workspace
from sparkmirror.sources.catalog import read_events, read_source, with_day
from sparkmirror.sources.schemas import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    EVENT_SORT_KEY,
    PROFILE_COLUMNS,
    PROFILE_KEY,
    with_partition,
)
from sparkmirror.sources.tables import Table, with_default, write_table

UTC = dt.timezone.utc
EVENT_COLS = ", ".join(EVENT_COLUMNS)
DAY = dq.day("event_time")


def events_table(spark: SparkSession, base_dir: str, root: str, name: str = "telemetry", cluster: bool = True) -> Table:
    """Events table ``name`` of ``base_dir`` stored day-partitioned under ``root``.

    With ``cluster=False`` the rows are appended as they come, leaving the many small files per
    partition an ingest produces.
    """
    df = read_events(spark, base_dir, name)
    props = {"partition_source": ["event_time"]}
    if cluster:
        return write_table(df, f"{root}/events", "p", EVENT_SORT_KEY, properties=props)
    t = Table.create(spark, f"{root}/events", with_partition(EVENT_SCHEMA), "p", EVENT_SORT_KEY, props)
    t.append(df)
    return t


# Whole table after setting country 'CA' where user_id % 1000 = 0.
UPDATE_WHERE_SQL = f"""
SELECT app_id, event_type, user_id, event_time, session_id, device_os,
       CASE WHEN user_id % 1000 = 0 THEN 'CA' ELSE country END AS country, revenue_usd, props, ingested_at, {DAY} AS p
FROM telemetry
"""

# Rows left after deleting exact 'ad_watched' rows of users with user_id % 500 = 0.
DELETE_WHERE_SQL = f"""
SELECT {EVENT_COLS}, {DAY} AS p FROM telemetry
WHERE NOT coalesce(event_type = 'ad_watched' AND user_id % 500 = 0, false)
"""

# Rows per events partition and of the collapsed profile table.
COMPACT_TABLE_SQL = f"""
SELECT 'events' AS table_name, {DAY} AS p, count(*) AS rows FROM telemetry GROUP BY 2
UNION ALL
SELECT 'users_profile', NULL, count(*) FROM (SELECT DISTINCT app_id, user_id FROM profile_versions)
"""

# Every row with the two added columns at their defaults.
ADD_COLUMN_DEFAULT_SQL = f"SELECT {EVENT_COLS}, {DAY} AS p, '' AS promo_code, CAST(0 AS SMALLINT) AS is_test FROM telemetry"

# Row counts per partition after dropping 20240110.
DROP_DAY_PARTITION_SQL = f"SELECT {DAY} AS p, count(*) AS rows FROM telemetry WHERE {DAY} <> 20240110 GROUP BY 1"

# Rows remaining and expired per partition after a 90-day TTL at 2024-04-10 12:00 UTC.
EXPIRE_TTL_SQL = f"""
SELECT {DAY} AS p, count(*) FILTER (WHERE event_time > TIMESTAMPTZ '2024-01-11 12:00:00+00') AS rows,
       count(*) FILTER (WHERE event_time <= TIMESTAMPTZ '2024-01-11 12:00:00+00') AS rows_expired
FROM telemetry GROUP BY 1 HAVING count(*) FILTER (WHERE event_time > TIMESTAMPTZ '2024-01-11 12:00:00+00') > 0
"""

# Rows inserted without ingested_at, which takes the insertion time 2024-03-01.
INSERT_ROWS_WITH_DEFAULTS_SQL = f"""
SELECT app_id, event_type, user_id, event_time, session_id, device_os, country, revenue_usd, props,
       TIMESTAMPTZ '2024-03-01 00:00:00+00' AS ingested_at, {DAY} AS p
FROM telemetry
"""

# US purchases with the published columns.
PUBLISH_SUBSET_TABLE_SQL = f"""
SELECT app_id, event_type, user_id, event_time, country, revenue_usd, {DAY} AS p FROM telemetry
WHERE country = 'US' AND event_type = 'purchase'
"""


def update_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set country 'CA' for users with user_id % 1000 = 0, rewriting only partitions with a match."""
    t = events_table(spark, base_dir, workspace.new_folder(spark, "update_where"))
    maintain.update_where(t, {"country": F.lit("CA")}, F.col("user_id") % 1000 == 0)
    return t.read().select(*EVENT_COLUMNS, "p")


def delete_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete 'ad_watched' rows of users with user_id % 500 = 0; emptied partitions vanish."""
    t = events_table(spark, base_dir, workspace.new_folder(spark, "delete_where"))
    maintain.delete_where(t, (F.col("event_type") == "ad_watched") & (F.col("user_id") % 500 == 0))
    return t.read().select(*EVENT_COLUMNS, "p")


def compact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge each events partition into few sorted files; collapse the profile table to its newest versions."""
    from sparkmirror.operators.analytics import ROW_FILE, ROW_INDEX, with_row_order

    root = workspace.new_folder(spark, "compact_table")
    events = events_table(spark, base_dir, root, cluster=False)
    maintain.compact(events)
    profiles_src = with_row_order(read_source(spark, base_dir, "profile_versions")).withColumnsRenamed(
        {ROW_FILE: "_arrival_file", ROW_INDEX: "_arrival_row"}
    )
    profiles = write_table(profiles_src, f"{root}/users_profile", None, PROFILE_KEY)
    maintain.compact_versions(profiles, PROFILE_KEY, "version", ["_arrival_file", "_arrival_row"])
    ev = events.read().groupBy("p").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("events").alias("table_name"), "p", "rows"
    )
    pr = profiles.read().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("users_profile").alias("table_name"), F.lit(None).cast("int").alias("p"), "rows"
    )
    return ev.unionByName(pr)


def add_column_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add promo_code (default '') and is_test (default 0); old files read the defaults unchanged."""
    t = events_table(spark, base_dir, workspace.new_folder(spark, "add_column_default"))
    t.add_column("promo_code", T.StringType(), "")
    t.add_column("is_test", T.ShortType(), 0)
    return t.read().select(*EVENT_COLUMNS, "p", "promo_code", "is_test")


def drop_day_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop day 20240110 and count the rows of every remaining partition."""
    t = events_table(spark, base_dir, workspace.new_folder(spark, "drop_day_partition"))
    t.drop_partitions([20240110])
    return t.read().groupBy("p").agg(F.count(F.lit(1)).alias("rows"))


def expire_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the 90-day retention at 2024-04-10 12:00 UTC; rows kept and expired per partition."""
    t = events_table(spark, base_dir, workspace.new_folder(spark, "expire_ttl"))
    result = maintain.expire_ttl(t, dt.datetime(2024, 4, 10, 12, tzinfo=UTC), 90)
    expired = spark.createDataFrame(
        [(p, n) for p, n in result["expired"].items()], "p int, rows_expired bigint"
    )
    kept = t.read().groupBy("p").agg(F.count(F.lit(1)).alias("rows"))
    # ``expired`` has one row per expired day partition, a size bounded by the number of days.
    return kept.join(F.broadcast(expired), "p", "left").select(
        "p", "rows", F.coalesce("rows_expired", F.lit(0)).cast("bigint").alias("rows_expired")
    )


def insert_rows_with_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append rows lacking ingested_at; the column takes the insertion time 2024-03-01 00:00 UTC."""
    now = dt.datetime(2024, 3, 1, tzinfo=UTC)
    schema = with_partition(EVENT_SCHEMA)
    fields = [with_default(f, now) if f.name == "ingested_at" else f for f in schema.fields]
    root = workspace.new_folder(spark, "insert_rows_with_defaults")
    t = Table.create(spark, f"{root}/events", T.StructType(fields), "p", EVENT_SORT_KEY)
    rows = with_day(read_source(spark, base_dir, "telemetry").select(*EVENT_COLUMNS[:9]))
    maintain.insert_rows(t, rows)
    return t.read().select(*EVENT_COLUMNS, "p")


def publish_subset_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish US purchases with six columns as their own day-partitioned, sorted table."""
    cols = ["app_id", "event_type", "user_id", "event_time", "country", "revenue_usd"]
    pred = (F.col("country") == "US") & (F.col("event_type") == "purchase")
    src = read_events(spark, base_dir).filter(pred).select(*cols, "p")
    root = workspace.new_folder(spark, "publish_subset_table")
    t = write_table(src, f"{root}/us_purchases", "p", ["app_id", "event_type", "user_id", "event_time"])
    return t.read()


def file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, rows and bytes per partition of the stored events table."""
    t = events_table(spark, base_dir, workspace.new_folder(spark, "file_inventory"))
    return maintain.file_inventory(t)
