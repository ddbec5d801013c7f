"""Reconciliation jobs over a folder of source tables (main's ``telemetry``, ext's ``telemetry_replica``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmirror.operators import reconcile
from sparkmirror.plans import duckdb_sql as dq
from sparkmirror.sources import workspace
from sparkmirror.sources.catalog import read_events, read_source, source_path, stored_columns
from sparkmirror.sources.schemas import EVENT_COLUMNS, EVENT_SORT_KEY, PROFILE_COLUMNS, PROFILE_KEY
from sparkmirror.sources.tables import Table, write_table

# Per day partition of telemetry: row count and order-free checksum.
PARTITION_FINGERPRINT_SQL = f"""
SELECT {dq.day('event_time')} AS p, count(*) AS rows, {dq.checksum(f'sum({dq.EVENT_ROW_HASH})')} AS checksum
FROM telemetry GROUP BY 1
"""

# Per day partition on either copy: counts, checksums and the comparison status.
VERIFY_PARTITION_CONSISTENCY_SQL = f"""
WITH a AS (
  SELECT {dq.day('event_time')} AS p, count(*) AS n, sum({dq.EVENT_ROW_HASH}) AS s FROM telemetry GROUP BY 1),
b AS (
  SELECT {dq.day('event_time')} AS p, count(*) AS n, sum({dq.EVENT_ROW_HASH}) AS s FROM telemetry_replica GROUP BY 1)
SELECT coalesce(a.p, b.p) AS p,
       coalesce(a.n, 0) AS rows_a, coalesce(b.n, 0) AS rows_b,
       CASE WHEN a.s IS NOT NULL THEN {dq.checksum('a.s')} END AS checksum_a,
       CASE WHEN b.s IS NOT NULL THEN {dq.checksum('b.s')} END AS checksum_b,
       CASE WHEN b.n IS NULL THEN 'only_a' WHEN a.n IS NULL THEN 'only_b'
            WHEN a.n <> b.n THEN 'count_diff'
            WHEN {dq.checksum('a.s')} <> {dq.checksum('b.s')} THEN 'content_diff'
            ELSE 'match' END AS status
FROM a FULL OUTER JOIN b ON a.p = b.p
"""

# Total row counts of both copies.
COUNT_PARITY_SQL = """
SELECT a.n AS rows_a, b.n AS rows_b, b.n - a.n AS diff, CASE WHEN a.n = b.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS n FROM telemetry) a, (SELECT count(*) AS n FROM telemetry_replica) b
"""

# Per day partition of the replica: rows, distinct rows, surplus copies and the largest copy count.
DUPLICATE_AUDIT_SQL = f"""
WITH c AS (
  SELECT {dq.day('event_time')} AS p, {dq.EVENT_ROW_HASH} AS h, count(*) AS n FROM telemetry_replica GROUP BY 1, 2)
SELECT p, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS surplus, max(n) AS max_copies
FROM c GROUP BY p
"""


def partition_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day partition of main's events: row count and order-free checksum."""
    return reconcile.partition_fingerprint(read_events(spark, base_dir, "telemetry"))


def cross_engine_checksum_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-partition checksums in the portable MD5 form, equal to what any SQL engine computes.

    Main can run :data:`PARTITION_FINGERPRINT_SQL` (or its own dialect's spelling) on its side;
    the texts then diff line by line.
    """
    return reconcile.partition_fingerprint(read_events(spark, base_dir, "telemetry"), algorithm="md5")


def verify_partition_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare main (a) and ext (b) per day partition by count and checksum.

    Raises if the files of one side lack a column of the other or hold it with another type.
    """
    sides = [stored_columns(spark, base_dir, name, EVENT_COLUMNS) for name in ("telemetry", "telemetry_replica")]
    reconcile.require_same_schema(*sides)
    a = read_events(spark, base_dir, "telemetry")
    b = read_events(spark, base_dir, "telemetry_replica")
    return reconcile.verify_consistency(a, b)


def count_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total row counts of main and ext and whether they agree."""
    return reconcile.count_parity(read_source(spark, base_dir, "telemetry"), read_source(spark, base_dir, "telemetry_replica"))


def duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus identical rows per day partition of ext's copy."""
    return reconcile.duplicate_audit(read_events(spark, base_dir, "telemetry_replica"))


def replica_table(spark: SparkSession, base_dir: str, root: str) -> Table:
    """Ext's events stored as a day-partitioned table under ``root`` (the live copy jobs repair)."""
    return write_table(read_events(spark, base_dir, "telemetry_replica"), f"{root}/ext_events", "p", EVENT_SORT_KEY)


def fill_replica_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver to ext exactly the event copies it is missing; returns the delivered rows."""
    root = workspace.new_folder(spark, "fill_replica_gaps")
    dst = replica_table(spark, base_dir, root)
    src = read_events(spark, base_dir, "telemetry")
    delivered = deliver_missing(spark, src, dst, f"{root}/delivery")
    return delivered


def deliver_missing(spark: SparkSession, src: DataFrame, dst: Table, delivery_dir: str) -> DataFrame:
    """Append to ``dst`` the rows of ``src`` it lacks in flagged partitions; returns them.

    The rows are written to ``delivery_dir`` first and appended from there, so the append reads a
    fixed set of rows and a rerun of the append can be checked against it.
    """
    _, rows = reconcile.fill_gaps(src, dst.read())
    delivery = write_table(rows.select(*EVENT_COLUMNS, "p"), delivery_dir, "p", EVENT_SORT_KEY)
    dst.append(delivery.read())
    return delivery.read()


# Per day, the distinct rows whose copy counts differ between main and ext.
REPLICA_ROW_DIFF_SQL = f"""
WITH t AS (
  SELECT {dq.day('event_time')} AS p, 1 AS s, app_id, event_type, user_id, event_time, session_id, device_os, country,
    revenue_usd, list_sort(map_entries(props)) AS pe, ingested_at FROM telemetry
  UNION ALL
  SELECT {dq.day('event_time')} AS p, -1 AS s, app_id, event_type, user_id, event_time, session_id, device_os, country,
    revenue_usd, list_sort(map_entries(props)) AS pe, ingested_at FROM telemetry_replica),
d AS (
  SELECT p, app_id, event_type, user_id, event_time, session_id, device_os, country, revenue_usd, pe, ingested_at,
    sum(s) AS d FROM t GROUP BY ALL HAVING sum(s) <> 0)
SELECT p, CASE WHEN d > 0 THEN 'main' ELSE 'ext' END AS side, abs(d)::BIGINT AS surplus,
  app_id, event_type, user_id, event_time, session_id, device_os, country, revenue_usd, map_from_entries(pe) AS props,
  ingested_at
FROM d
"""


def replica_row_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the days where ext's copy differs from main's, the rows that differ and by how many copies."""
    a = read_events(spark, base_dir, "telemetry")
    b = read_events(spark, base_dir, "telemetry_replica")
    diff = reconcile.row_diff(a, b)
    side = F.when(F.col("side") == "a", F.lit("main")).otherwise(F.lit("ext"))
    return diff.select(F.col("p").cast("int"), side.alias("side"), "surplus", *EVENT_COLUMNS)


def column_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that main's and ext's files do not share, and the days on which a shared column's values differ."""
    main, ext = (spark.read.parquet(source_path(base_dir, name)) for name in ("telemetry", "telemetry_replica"))
    return reconcile.column_drift(main, ext)


_PROFILE_COLUMNS = ", ".join(PROFILE_COLUMNS)

# Main's newest profile rows that ext lacks, unless ext is ahead.
REPAIR_PROFILE_COPY_SQL = f"""
WITH m AS (SELECT DISTINCT {_PROFILE_COLUMNS} FROM profile_versions
           QUALIFY version = max(version) OVER (PARTITION BY app_id, user_id)),
d AS (SELECT * FROM m EXCEPT SELECT {_PROFILE_COLUMNS} FROM profile_replica),
e AS (SELECT app_id, user_id, max(version) AS v FROM profile_replica GROUP BY ALL)
SELECT {", ".join("d." + c for c in PROFILE_COLUMNS)},
       CASE WHEN v IS NULL THEN 'missing' WHEN v < version THEN 'stale' ELSE 'content' END AS reason
FROM d LEFT JOIN e ON d.app_id = e.app_id AND d.user_id = e.user_id WHERE v IS NULL OR v <= version
"""


def repair_profile_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append to ext's profiles the newest rows of main that it lacks; returns them with the reason."""
    main = read_source(spark, base_dir, "profile_versions")
    root = workspace.new_folder(spark, "repair-profiles")
    ext = write_table(read_source(spark, base_dir, "profile_replica"), f"{root}/ext_profiles", None, PROFILE_KEY)
    due = workspace.saved(reconcile.newer_rows(main, ext.read(), PROFILE_KEY, "version"), "profile-delivery")
    ext.append(due.drop("reason"))
    return due
