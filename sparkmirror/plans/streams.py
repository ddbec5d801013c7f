"""Streaming jobs over main's landing files: push, backfill, exactly-once ingest, upserts, live reports.

Each job streams a source table (a file stream with a checkpoint in a fresh workspace folder),
runs until the files present are processed (``availableNow``), and returns what its target holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkmirror.operators import reports
from sparkmirror.operators.analytics import with_row_order
from sparkmirror.plans import duckdb_sql as dq
from sparkmirror.plans.reports import QUOTA_AUDIT_SQL
from sparkmirror.sources import workspace
from sparkmirror.sources.catalog import read_source, stream_source
from sparkmirror.sources.schemas import (
    EVENT_COLUMNS,
    EVENT_SORT_KEY,
    PROFILE_COLUMNS,
    PROFILE_KEY,
    PROFILE_SCHEMA,
    QUERY_LOG_SCHEMA,
    TELEMETRY_SCHEMA,
    with_partition,
)
from sparkmirror.sources.tables import Table
from sparkmirror.streaming import landing, push

UTC = dt.timezone.utc
# The instant the push began: rows ingested from then on are pushed, earlier ones backfilled.
PUSH_SINCE = dt.datetime(2024, 2, 1, tzinfo=UTC)
PUSHED_COLUMNS = (*EVENT_COLUMNS, "batch_id", "row_no")
DAY = dq.day("event_time")
_PUSHED = ", ".join(PUSHED_COLUMNS)

# Rows ingested at or after the push began, each once as inserted.
PUSH_NEW_EVENTS_SQL = f"SELECT {_PUSHED}, {DAY} AS p FROM telemetry WHERE ingested_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'"

# Rows ingested before the push began.
BACKFILL_HISTORY_SQL = f"SELECT {_PUSHED}, {DAY} AS p FROM telemetry WHERE ingested_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'"

# One row per sent key; retried copies are identical.
INGEST_ONCE_SQL = "SELECT DISTINCT ON (batch_id, row_no) * FROM telemetry"

# Per day: all rows, late ones and copies included, and the latest ingestion time.
PARTITION_COUNTS_STREAM_SQL = f"SELECT {DAY} AS p, count(*) AS rows, max(ingested_at) AS last_ingested_at FROM telemetry GROUP BY 1"

# The streamed breaches equal the batch audit.
QUOTA_BREACH_STREAM_SQL = QUOTA_AUDIT_SQL

TELEMETRY_TABLE_SCHEMA = with_partition(TELEMETRY_SCHEMA)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("p", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("last_ingested_at", T.TimestampType()),
    ]
)


def _pushed_table(spark: SparkSession, location: str) -> Table:
    schema = with_partition(T.StructType([f for f in TELEMETRY_SCHEMA.fields if f.name in PUSHED_COLUMNS]))
    return Table.create(spark, location, schema, "p", EVENT_SORT_KEY)


def push_new_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream main's events and forward those ingested since the push began to ext's table."""
    root = workspace.new_folder(spark, "push_new_events")
    ext = _pushed_table(spark, f"{root}/ext_events")
    q = push.start_push(stream_source(spark, base_dir, "telemetry"), ext, f"{root}/_checkpoint", PUSH_SINCE, PUSHED_COLUMNS)
    q.awaitTermination()
    return ext.read()


def backfill_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy main's events ingested before the push began into ext's history table."""
    root = workspace.new_folder(spark, "backfill_history")
    target = _pushed_table(spark, f"{root}/ext_history")
    push.backfill(read_source(spark, base_dir, "telemetry"), target, PUSH_SINCE, PUSHED_COLUMNS)
    return target.read()


def ingest_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream producer batches into a table that holds each sent row once."""
    root = workspace.new_folder(spark, "ingest_once")
    target = Table.create(spark, f"{root}/events", TELEMETRY_TABLE_SCHEMA, "p", ("batch_id", "row_no"))
    q = landing.start_ingest_once(stream_source(spark, base_dir, "telemetry"), target, f"{root}/_checkpoint")
    q.awaitTermination()
    return target.read().drop("p")


def upsert_profiles_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream profile deliveries into ext and read the newest version of each profile."""
    root = workspace.new_folder(spark, "upsert_profiles_stream")
    table = landing.upsert_table(spark, f"{root}/profiles", PROFILE_SCHEMA)
    q = landing.start_upsert(
        with_row_order(stream_source(spark, base_dir, "profile_versions")), table, PROFILE_KEY, "version", f"{root}/_checkpoint"
    )
    q.awaitTermination()
    return landing.latest_view(table, PROFILE_KEY, "version").select(*PROFILE_COLUMNS)


def quota_breach_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch the query log as a stream and report the quota windows breached so far."""
    root = workspace.new_folder(spark, "quota_breach_stream")
    rules = read_source(spark, base_dir, "quota_rules")
    landed = Table.create(spark, f"{root}/queries", with_partition(QUERY_LOG_SCHEMA), "p", ("query_id",))
    empty = spark.createDataFrame([], QUERY_LOG_SCHEMA)
    usage_schema = with_partition(reports.quota_usage(empty, rules).schema)
    usage = Table.create(spark, f"{root}/usage", usage_schema, "p", ("user", "duration_s", "window_start"))
    q = landing.start_quota_watch(stream_source(spark, base_dir, "query_log"), rules, landed, usage, f"{root}/_checkpoint")
    q.awaitTermination()
    return landing.quota_breaches_now(usage)


def partition_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep per-day event counts current as main's events stream in."""
    root = workspace.new_folder(spark, "partition_counts_stream")
    target = Table.create(spark, f"{root}/counts", COUNTS_SCHEMA, None, ("p",))
    q = push.start_partition_counts(stream_source(spark, base_dir, "telemetry"), target, f"{root}/_checkpoint")
    q.awaitTermination()
    return target.read()
