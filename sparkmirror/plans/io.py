"""Loading, exporting and multi-location jobs: ingest, quarantine, CSV/TSV exports, shards, hybrid view."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmirror.functions.dates import partition_bounds
from sparkmirror.operators import ingest
from sparkmirror.operators.reconcile import partition_fingerprint
from sparkmirror.plans import duckdb_sql as dq
from sparkmirror.sources import sinks, workspace
from sparkmirror.sources.catalog import read_events, read_source, source_path
from sparkmirror.sources.federated import federated_scan, union_drifted
from sparkmirror.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA, EVENT_SORT_KEY, TELEMETRY_SCHEMA, with_partition
from sparkmirror.sources.tables import Table

_T = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
_LC = "lower(" + _T + ")"
_UC = "upper(" + _T + ")"
_REASON = f"""CASE
  WHEN {_LC.format('app_id')} NOT IN ('game1','game2','game3','game4','game5','game6','game7') THEN 'app_id'
  WHEN {_LC.format('event_type')} NOT IN ('level_up','session_start','purchase','ad_watched','level_fail') THEN 'event_type'
  WHEN {_LC.format('device_os')} NOT IN ('ios','android') THEN 'device_os'
  WHEN NOT regexp_full_match({_UC.format('country')}, '[A-Z]{{2}}') THEN 'country'
  WHEN NOT regexp_full_match({_LC.format('session_id')}, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}') THEN 'session_id'
  WHEN NOT (event_time <= ingested_at + INTERVAL 1 DAY AND event_time >= ingested_at - INTERVAL 365 DAY) THEN 'event_time'
END"""

# Invalid sent rows with the first rule they break and the raw value of that column.
TELEMETRY_QUARANTINE_SQL = f"""
WITH once AS (SELECT DISTINCT ON (batch_id, row_no) * FROM telemetry),
r AS (SELECT *, {_REASON} AS reason FROM once)
SELECT batch_id, row_no, reason,
       CASE reason WHEN 'app_id' THEN app_id WHEN 'event_type' THEN event_type WHEN 'device_os' THEN device_os
                   WHEN 'country' THEN country WHEN 'session_id' THEN session_id
                   ELSE strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') END AS raw_value
FROM r WHERE reason IS NOT NULL
"""

# Valid sent rows, once each, in canonical form with their day partition.
INGEST_TELEMETRY_BATCHES_SQL = f"""
WITH once AS (SELECT DISTINCT ON (batch_id, row_no) * FROM telemetry)
SELECT {_LC.format('app_id')} AS app_id, {_LC.format('event_type')} AS event_type, user_id, event_time,
       {_LC.format('session_id')} AS session_id, {_LC.format('device_os')} AS device_os, {_UC.format('country')} AS country,
       revenue_usd, props, ingested_at, batch_id, row_no, {dq.day('event_time')} AS p
FROM once WHERE {_REASON} IS NULL
"""

# Per partition of telemetry, in partition order, the exported line.
EXPORT_FINGERPRINTS_TSV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY p) AS INTEGER) AS line_no, p, rows, checksum FROM (
  SELECT {dq.day('event_time')} AS p, count(*) AS rows, {dq.checksum(f'sum({dq.EVENT_ROW_HASH})')} AS checksum
  FROM telemetry GROUP BY 1)
"""

# Both shard locations read as one table.
FEDERATED_UNION_READ_SQL = f"""
SELECT 1 AS shard, {dq.EVENT_COLUMN_LIST} FROM telemetry
UNION ALL SELECT 2, {dq.EVENT_COLUMN_LIST} FROM telemetry_replica
"""

# Ext's copy before 2024-02-25 plus main's pushed rows from that day on.
HYBRID_SNAPSHOT_PUSH_VIEW_SQL = f"""
SELECT {dq.EVENT_COLUMN_LIST}, {dq.day('event_time')} AS p, 'snapshot' AS source FROM telemetry_replica
WHERE {dq.day('event_time')} < 20240225
UNION ALL
SELECT {dq.EVENT_COLUMN_LIST}, {dq.day('event_time')} AS p, 'push' AS source FROM telemetry
WHERE {dq.day('event_time')} >= 20240225
"""

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_value", T.StringType()),
    ]
)


def telemetry_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sent rows that fail validation, once each, with the first failed rule and its raw value."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return ingest.quarantine_rows(ingest.classify(read_source(spark, base_dir, "telemetry"), zone))


def ingest_targets(spark: SparkSession, root: str) -> tuple[Table, Table]:
    """Empty events table (day-partitioned, sorted) and quarantine table under ``root``."""
    target = Table.create(spark, f"{root}/events", with_partition(TELEMETRY_SCHEMA), "p", EVENT_SORT_KEY)
    quarantine = Table.create(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, None, ("batch_id", "row_no"))
    return target, quarantine


def ingest_telemetry_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load producer batches: validate, canonicalise, drop retried copies, quarantine bad rows."""
    target, quarantine = ingest_targets(spark, workspace.new_folder(spark, "ingest_telemetry_batches"))
    ingest.load_batches(read_source(spark, base_dir, "telemetry"), target, quarantine, TELEMETRY_SCHEMA.fieldNames())
    return target.read()


def export_events_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export main's events to one timestamped CSV file and read its data lines back as text."""
    folder = workspace.new_folder(spark, "export_events_csv")
    path = sinks.export_csv(read_source(spark, base_dir, "telemetry").select(*EVENT_COLUMNS), folder, "events")
    return sinks.read_csv(spark, path, EVENT_COLUMNS)


def export_fingerprints_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export per-partition counts and checksums as TSV ordered by partition; read the lines back."""
    fp = partition_fingerprint(read_events(spark, base_dir))
    folder = workspace.new_folder(spark, "export_fingerprints_tsv")
    path = sinks.export_tsv(fp.select("p", "rows", "checksum"), f"{folder}/fingerprints.tsv", ["p"])
    lines = sinks.read_lines(spark, path)
    parts = F.split(F.col("value"), "\t")
    return lines.select(
        "line_no",
        parts[0].cast("int").alias("p"),
        parts[1].cast("bigint").alias("rows"),
        parts[2].alias("checksum"),
    )


def federated_union_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main's and ext's events read live as shards 1 and 2 of one table."""
    locations = {1: source_path(base_dir, "telemetry"), 2: source_path(base_dir, "telemetry_replica")}
    return federated_scan(spark, locations, EVENT_SCHEMA)


def sharded_event_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread main's events over 4 shard locations by a hash of each row; rows written per shard."""
    root = workspace.new_folder(spark, "sharded_event_write")
    locations = [f"{root}/shard_{k}" for k in range(4)]
    tables = sinks.sharded_write(read_events(spark, base_dir), locations, EVENT_COLUMNS, EVENT_SORT_KEY)
    counts = [t.read().select(F.lit(k).alias("shard")) for k, t in enumerate(tables)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("shard").agg(F.count(F.lit(1)).alias("rows")).select(F.col("shard").cast("int"), "rows")


def hybrid_view(snapshot: DataFrame, pushed: DataFrame, boundary: int, ts: str = "event_time") -> DataFrame:
    """Closed days (before ``boundary``) from the snapshot, open days from the pushed rows.

    The day cut is applied to the timestamp itself, so it reaches both scans as a pushed filter.
    """
    start, _ = partition_bounds(boundary)
    old = snapshot.filter(F.col(ts) < F.lit(start)).withColumn("source", F.lit("snapshot"))
    new = pushed.filter(F.col(ts) >= F.lit(start)).withColumn("source", F.lit("push"))
    return old.unionByName(new)


def hybrid_snapshot_push_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days before 2024-02-25 from ext's copy, later days from main's pushed events, as one table."""
    return hybrid_view(read_events(spark, base_dir, "telemetry_replica"), read_events(spark, base_dir, "telemetry"), 20240225)


# Both shards with the columns only shard 2 declares, at their defaults on shard 1.
DRIFTED_SHARD_UNION_SQL = f"""
SELECT 1 AS shard, {dq.EVENT_COLUMN_LIST}, CAST(0 AS SMALLINT) AS is_test, 'default' AS store FROM telemetry
UNION ALL
SELECT 2, {dq.EVENT_COLUMN_LIST}, CAST(0 AS SMALLINT), 'default' FROM telemetry_replica
"""


def drifted_shard_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main's events (shard 1) and ext's copy after two added columns (shard 2) read as one table."""
    root = workspace.new_folder(spark, "drifted_shard_union")
    one = Table.create(spark, f"{root}/shard_1", with_partition(EVENT_SCHEMA), "p", EVENT_SORT_KEY)
    one.append(read_events(spark, base_dir, "telemetry"), cluster=True)
    two = Table.create(spark, f"{root}/shard_2", with_partition(EVENT_SCHEMA), "p", EVENT_SORT_KEY)
    two.append(read_events(spark, base_dir, "telemetry_replica"), cluster=True)
    two.add_column("is_test", "smallint", 0)
    two.add_column("store", "string", "default")
    return union_drifted({1: one, 2: two}, exclude=("p",))


UTC = dt.timezone.utc


def add_shard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the events on two shards, add a third, and report each day's rows on every shard before and after."""
    root = workspace.new_folder(spark, "add_shard")
    events = read_events(spark, base_dir)
    shards = sinks.sharded_write(events, [f"{root}/shard-0", f"{root}/shard-1"], EVENT_COLUMNS, EVENT_SORT_KEY)

    def counts(name: str) -> DataFrame:
        rows = [shard.read().select("p", F.lit(f"{name}_{k}").alias("place")) for k, shard in enumerate(shards)]
        return reduce(DataFrame.unionByName, rows).groupBy("p", "place").agg(F.count(F.lit(1)).alias("n"))

    before = workspace.saved(counts("old"), "rows-before")
    shards.append(sinks.add_shard(shards, f"{root}/shard-2", EVENT_COLUMNS))
    together = partition_fingerprint(reduce(DataFrame.unionByName, [shard.read() for shard in shards]))
    if not together.exceptAll(partition_fingerprint(events)).isEmpty():
        raise RuntimeError(f"the shards under {root} do not hold the events they were given")
    found = before.unionByName(counts("new"))
    places = ("old_0", "old_1", "new_0", "new_1", "new_2")
    columns = [F.coalesce(F.sum(F.when(F.col("place") == x, F.col("n"))), F.lit(0)).alias(x) for x in places]
    return found.groupBy("p").agg(*columns).select("p", (F.col("old_0") + F.col("old_1")).alias("rows"), *places)
