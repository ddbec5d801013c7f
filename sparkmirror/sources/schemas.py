"""Declared schemas of the replicated tables and of the logs replication leaves.

Every read uses one of these explicitly: schemas are fixed, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of the events table, in table order.
EVENT_COLUMNS = (
    "app_id",
    "event_type",
    "user_id",
    "event_time",
    "session_id",
    "device_os",
    "country",
    "revenue_usd",
    "props",
    "ingested_at",
)

# Storage sort key of the events table.
EVENT_SORT_KEY = ("app_id", "event_type", "user_id", "event_time")

# Day partition column derived from event_time.
PARTITION_COLUMN = "p"

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("device_os", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue_usd", T.DecimalType(10, 2)),
        T.StructField("props", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Producer batches as they land on main: the events plus the batch identity of each sent row.
TELEMETRY_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [T.StructField("batch_id", T.LongType()), T.StructField("row_no", T.LongType())]
)

PROFILE_COLUMNS = (
    "user_id",
    "app_id",
    "first_seen",
    "last_seen",
    "country",
    "total_revenue_usd",
    "level",
    "version",
)
PROFILE_KEY = ("app_id", "user_id")
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("total_revenue_usd", T.DecimalType(12, 2)),
        T.StructField("level", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", EVENT_SCHEMA),
        T.StructField("column_def", T.StringType()),
    ]
)

REPLICA_STATE_SCHEMA = T.StructType(
    [
        T.StructField("replica", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("applied_seq", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

BACKUP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("backup_id", T.StringType()),
        T.StructField("base_backup_id", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("stored_in", T.StringType()),
        T.StructField("files", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

QUERY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("result_rows", T.LongType()),
        T.StructField("read_rows", T.LongType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("query_kind", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("error_code", T.IntegerType()),
    ]
)

QUOTA_RULES_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("quota", T.StringType()),
        T.StructField("duration_s", T.LongType()),
        T.StructField("max_queries", T.LongType()),
        T.StructField("max_errors", T.LongType()),
        T.StructField("max_result_rows", T.LongType()),
        T.StructField("max_read_rows", T.LongType()),
        T.StructField("max_execution_s", T.DoubleType()),
    ]
)

SOURCE_SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "telemetry_replica": EVENT_SCHEMA,
    "deliveries": DELIVERY_SCHEMA,
    "profile_versions": PROFILE_SCHEMA,
    "profile_replica": PROFILE_SCHEMA,
    "change_log": CHANGE_LOG_SCHEMA,
    "replica_state": REPLICA_STATE_SCHEMA,
    "backup_log": BACKUP_LOG_SCHEMA,
    "query_log": QUERY_LOG_SCHEMA,
    "quota_rules": QUOTA_RULES_SCHEMA,
}


def with_partition(schema: T.StructType, name: str = PARTITION_COLUMN) -> T.StructType:
    """``schema`` plus the int day partition column."""
    return T.StructType(list(schema.fields) + [T.StructField(name, T.IntegerType())])
