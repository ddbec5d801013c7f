"""Partition transfer jobs from main's events (``telemetry``) onto ext's copy (``telemetry_replica``).

Each job stores ext's copy as a live day-partitioned table in a fresh workspace folder and moves
partitions onto it from main by fetch and attach.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmirror.operators import transfer
from sparkmirror.plans import duckdb_sql as dq
from sparkmirror.plans.reconcile import VERIFY_PARTITION_CONSISTENCY_SQL, replica_table
from sparkmirror.sources import workspace
from sparkmirror.sources.catalog import read_events
from sparkmirror.sources.schemas import EVENT_COLUMNS

# Day pulled by the single-partition fetch and attach jobs.
FETCH_DAY = 20240210
DAY = dq.day("event_time")
EVENT_COLS = ", ".join(EVENT_COLUMNS)

# Staged rows equal main's rows of that day.
FETCH_PARTITION_TO_STAGING_SQL = f"SELECT {EVENT_COLS}, {DAY} AS p FROM telemetry WHERE {DAY} = {FETCH_DAY}"

# After attaching, ext's day equals main's.
ATTACH_STAGED_PARTITION_SQL = FETCH_PARTITION_TO_STAGING_SQL

# Every day that did not match is refreshed to main's count (0 when main has no rows for it).
REFRESH_PARTITIONS_SQL = f"""
WITH v AS ({VERIFY_PARTITION_CONSISTENCY_SQL})
SELECT p, rows_b AS rows_before, rows_a AS rows_after, 'refreshed' AS status FROM v WHERE status <> 'match'
"""

# After the repair every day main has matches; days only ext has stay as they were.
REPAIR_AND_VERIFY_SQL = f"""
WITH v AS ({VERIFY_PARTITION_CONSISTENCY_SQL})
SELECT p, status AS status_before, CASE WHEN status = 'only_b' THEN 'only_b' ELSE 'match' END AS status_after,
       CASE WHEN status = 'only_b' THEN rows_b ELSE rows_a END AS rows_after
FROM v
"""


def fetch_partition_to_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage main's rows of one day beside ext's copy, invisible to its readers; return them."""
    root = workspace.new_folder(spark, "fetch_partition_to_staging")
    dst = replica_table(spark, base_dir, root)
    folder = transfer.fetch_partitions(read_events(spark, base_dir), dst, [FETCH_DAY])
    return transfer.read_fetch(dst, folder).select(*EVENT_COLUMNS, "p")


def attach_staged_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch one day from main, attach it on ext's copy, and return that day as ext now holds it."""
    root = workspace.new_folder(spark, "attach_staged_partition")
    dst = replica_table(spark, base_dir, root)
    transfer.fetch_partitions(read_events(spark, base_dir), dst, [FETCH_DAY])
    transfer.attach_partitions(dst, [FETCH_DAY])
    return dst.read([FETCH_DAY]).select(*EVENT_COLUMNS, "p")


def refresh_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh every day of ext's copy that differs from main; rows before and after per day."""
    root = workspace.new_folder(spark, "refresh_partitions")
    dst = replica_table(spark, base_dir, root)
    return transfer.refresh_partitions(read_events(spark, base_dir), dst)


def repair_and_verify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly repair of ext's copy: fill gaps, replace damaged days, verify again."""
    root = workspace.new_folder(spark, "repair_and_verify")
    dst = replica_table(spark, base_dir, root)
    return transfer.repair(read_events(spark, base_dir), dst, f"{root}/delivery")


# Days to refresh by name: six weeks, a day after main's span and one that never was.
NAMED_DAYS = (
    *(int((dt.date(2024, 1, 5) + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range(42)),
    20240302,
    19990101,
)

# Named days take main's rows unless they match already; the others keep theirs.
REFRESH_PARTITIONS_EXPLICIT_SQL = f"""
WITH v AS ({VERIFY_PARTITION_CONSISTENCY_SQL}),
n AS (SELECT unnest({list(NAMED_DAYS)}) AS p)
SELECT coalesce(v.p, n.p) AS p, coalesce(rows_b, 0) AS rows_before,
       CASE WHEN n.p IS NULL THEN rows_b ELSE coalesce(rows_a, 0) END AS rows_after,
       CASE WHEN n.p IS NULL THEN 'not_listed' WHEN coalesce(status, 'match') = 'match' THEN 'unchanged' ELSE 'refreshed' END AS status
FROM v FULL JOIN n ON v.p = n.p
"""


def refresh_partitions_explicit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh named days of ext's copy from main; reports these and, as not listed, all other days."""
    dst = replica_table(spark, base_dir, workspace.new_folder(spark, "refresh_partitions_explicit"))
    src = read_events(spark, base_dir)
    refreshed = transfer.refresh_partitions(src, dst, NAMED_DAYS)
    present = src.select("p", F.lit(0).alias("n")).unionByName(dst.read().select("p", F.lit(1).alias("n")))
    others = present.filter(~F.col("p").isin(*NAMED_DAYS)).groupBy("p").agg(F.sum("n").alias("rows_before"))
    return refreshed.unionByName(others.select("p", "rows_before", F.col("rows_before").alias("rows_after"), F.lit("not_listed").alias("status")))
