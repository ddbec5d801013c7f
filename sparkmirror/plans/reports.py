"""Operational report jobs over delivery receipts, replication logs, backup manifests and query logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparkmirror.operators import reports
from sparkmirror.sources.catalog import read_source

# Reporting instant of the backlog: the end of the ingestion span.
AS_OF = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

# Batches whose rows were sent more than once and their surplus rows.
RETRIED_BATCH_REPORT_SQL = """
WITH c AS (SELECT batch_id, row_no, count(*) AS n, min(ingested_at) AS f FROM telemetry GROUP BY 1, 2)
SELECT batch_id, sum(n)::BIGINT AS rows_sent, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS surplus,
       min(f) AS first_ingested_at
FROM c GROUP BY 1 HAVING max(n) > 1
"""

# Gaps of more than an hour between consecutive distinct delivery times, with the catch-up burst.
DELIVERY_OUTAGE_WINDOWS_SQL = """
WITH t AS (SELECT DISTINCT delivered_at FROM deliveries),
o AS (SELECT lag(delivered_at) OVER (ORDER BY delivered_at) AS s, delivered_at AS e FROM t),
g AS (SELECT s, e FROM o WHERE epoch_us(e) - epoch_us(s) > 3600000000)
SELECT s AS gap_start, e AS gap_end, (epoch_us(e) - epoch_us(s)) / 1e6 AS gap_s,
       (SELECT count(*) FROM deliveries d WHERE epoch_us(d.delivered_at) BETWEEN epoch_us(g.e) AND epoch_us(g.e) + 600000000)
         AS deliveries_at_end
FROM g
"""

# Batches with more than one delivery receipt.
DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT batch_id, count(*) AS deliveries, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       max(rows) AS rows, max(rows) * (count(*) - 1) AS surplus_rows
FROM deliveries GROUP BY 1 HAVING count(*) > 1
"""

# Batches sent from main with no receipt, aged at 2024-03-01.
PUSH_BACKLOG_SQL = """
SELECT batch_id, min(ingested_at) AS ingested_at, count(DISTINCT row_no) AS rows,
       CAST(epoch(TIMESTAMPTZ '2024-03-01 00:00:00+00') - epoch(min(ingested_at)) AS BIGINT) AS age_s
FROM telemetry WHERE batch_id NOT IN (SELECT batch_id FROM deliveries) GROUP BY 1
"""

# Size and duration per good backup, against the shard's previous good backup.
BACKUP_TREND_SQL = """
WITH r AS (SELECT DISTINCT * FROM backup_log),
b AS (SELECT shard, backup_id, min(created_at) AS created_at, sum(bytes)::BIGINT AS bytes, sum(duration_s)::DOUBLE AS duration_s
      FROM r GROUP BY 1, 2 HAVING bool_and(status = 'ok')),
l AS (SELECT *, lag(bytes) OVER (PARTITION BY shard ORDER BY created_at, backup_id) AS prev_bytes FROM b)
SELECT shard, backup_id, created_at, bytes, duration_s, prev_bytes, bytes / prev_bytes - 1 AS growth,
       coalesce(bytes / prev_bytes - 1 > 0.5, false) AS alert
FROM l
"""

# Each backup's chain of bases followed to its full backup.
BACKUP_CHAIN_CHECK_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT * FROM backup_log),
n AS (SELECT backup_id, min(shard) AS shard, min(base_backup_id) AS base, bool_and(status = 'ok') AS ok
      FROM r GROUP BY 1),
walk(start, cur, depth, all_ok, path) AS (
  SELECT backup_id, backup_id, 0, ok, [backup_id] FROM n
  UNION ALL
  SELECT w.start, n2.backup_id, w.depth + 1, w.all_ok AND n2.ok, list_append(w.path, n2.backup_id)
  FROM walk w JOIN n n1 ON n1.backup_id = w.cur JOIN n n2 ON n2.backup_id = n1.base
  WHERE NOT list_contains(w.path, n2.backup_id)),
f AS (SELECT w.* FROM walk w JOIN n x ON x.backup_id = w.cur WHERE x.base IS NULL)
SELECT n.backup_id, n.shard, f.depth::INTEGER AS depth, f.cur AS full_backup_id, coalesce(f.all_ok, false) AS chain_ok
FROM n LEFT JOIN f ON f.start = n.backup_id
"""

# Per good events backup: partitions, changed since the previous good backup, stored, vanished.
BACKUP_CHANGE_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM backup_log WHERE table_name = 'events'),
b AS (SELECT shard, backup_id, min(created_at) AS created_at, min(base_backup_id) AS base
      FROM r GROUP BY 1, 2 HAVING bool_and(status = 'ok')),
o AS (SELECT *, lag(backup_id) OVER (PARTITION BY shard ORDER BY created_at, backup_id) AS prev_id FROM b),
c AS (SELECT o.backup_id, r.p, r.row_count, r.checksum, r.stored_in, 1 AS here FROM o JOIN r USING (backup_id)),
q AS (SELECT o.backup_id, r.p, r.row_count, r.checksum, 1 AS was FROM o JOIN r ON r.backup_id = o.prev_id),
j AS (SELECT coalesce(c.backup_id, q.backup_id) AS backup_id, c.here, q.was, c.row_count AS crc, q.row_count AS qrc,
             c.checksum AS ccs, q.checksum AS qcs, c.stored_in, c.backup_id AS cb
      FROM c FULL JOIN q ON c.backup_id = q.backup_id AND c.p IS NOT DISTINCT FROM q.p),
a AS (SELECT backup_id, count(here) AS partitions,
             count(*) FILTER (WHERE here = 1 AND (was IS NULL OR crc <> qrc OR ccs <> qcs)) AS changed,
             count(*) FILTER (WHERE stored_in = cb) AS stored,
             count(*) FILTER (WHERE here IS NULL) AS vanished
      FROM j GROUP BY 1)
SELECT o.shard, o.backup_id, o.created_at, coalesce(a.partitions, 0)::BIGINT AS partitions,
       coalesce(a.changed, 0)::BIGINT AS changed, coalesce(a.stored, 0)::BIGINT AS stored, o.base IS NULL AS full,
       coalesce(a.vanished, 0)::BIGINT AS vanished
FROM o LEFT JOIN a USING (backup_id)
"""

# Rows of each shard's latest good backup and whether the backup holding their data is good.
RESTORE_PLAN_FROM_MANIFESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM backup_log),
b AS (SELECT shard, backup_id, min(created_at) AS created_at FROM r GROUP BY 1, 2 HAVING bool_and(status = 'ok')),
l AS (SELECT shard, backup_id FROM (
        SELECT *, row_number() OVER (PARTITION BY shard ORDER BY created_at DESC, backup_id DESC) AS rn FROM b) WHERE rn = 1)
SELECT r.shard, r.backup_id, r.table_name, r.p, r.stored_in, r.row_count, r.checksum,
       EXISTS (SELECT 1 FROM b WHERE b.shard = r.shard AND b.backup_id = r.stored_in) AS available
FROM r JOIN l USING (shard, backup_id)
"""

# Per replica at its latest report: pending log entries, the oldest one's age, caught up or not.
REPLICATION_LAG_SQL = """
WITH e AS (SELECT shard, seq, min(committed_at) AS committed_at FROM change_log GROUP BY 1, 2),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY replica ORDER BY reported_at DESC, coalesce(applied_seq, -1) DESC) AS rn
                     FROM replica_state) WHERE rn = 1),
q AS (SELECT s.replica, count(e.seq) AS n, min(e.committed_at) AS oldest
      FROM s LEFT JOIN e ON e.shard = s.shard AND e.seq > coalesce(s.applied_seq, 0) GROUP BY 1)
SELECT s.replica, s.shard, coalesce(s.applied_seq, 0) AS applied_seq, s.reported_at, q.n AS queue_size,
       greatest(coalesce((epoch_us(s.reported_at) - epoch_us(q.oldest)) / 1e6, 0), 0)::DOUBLE AS delay_s, q.n = 0 AS is_done
FROM s JOIN q USING (replica)
"""

# Per shard: log entries, those written more than once and the surplus rows of a naive replay.
CHANGE_LOG_DUPLICATES_SQL = """
WITH e AS (SELECT shard, seq, min(op) AS op, count(*) AS n, count(DISTINCT pos) AS sz, bool_or(row IS NOT NULL) AS has_row
           FROM change_log GROUP BY 1, 2)
SELECT shard, count(*) AS entries, count(*) FILTER (WHERE n / sz > 1) AS repeated_entries,
       coalesce(sum(n - sz) FILTER (WHERE n / sz > 1 AND op IN ('append', 'replace_partition') AND has_row), 0)::BIGINT AS surplus_rows,
       max(seq) AS max_seq
FROM e GROUP BY 1
"""

_DEF = r"^\s*(\S+)\s+(.+?)\s+DEFAULT\s+(.*?)\s*$"

# Per shard and added column: first definition and on how many shards it is missing.
SCHEMA_DRIFT_BY_SHARD_SQL = f"""
WITH a AS (SELECT DISTINCT ON (shard, seq) shard, seq, committed_at, column_def FROM change_log WHERE op = 'add_column'),
p AS (SELECT shard, seq, committed_at, regexp_extract(column_def, '{_DEF}', 1) AS column_name,
             regexp_extract(column_def, '{_DEF}', 2) AS column_type,
             regexp_replace(regexp_extract(column_def, '{_DEF}', 3), '^''(.*)''$', '\\1') AS default_value FROM a),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shard, column_name ORDER BY seq) AS rn FROM p) WHERE rn = 1),
w AS (SELECT column_name, count(DISTINCT shard) AS k FROM p GROUP BY 1)
SELECT f.shard, f.column_name, f.column_type, f.default_value, f.seq AS first_seq, f.committed_at,
       ((SELECT count(DISTINCT shard) FROM change_log) - w.k)::BIGINT AS missing_on
FROM f JOIN w USING (column_name)
"""

# Hourly query load per user, each query id once.
QUERY_USAGE_BY_USER_HOUR_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log)
SELECT "user", to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS queries, count(*) FILTER (WHERE failed) AS failed,
       sum(read_rows)::BIGINT AS read_rows, coalesce(sum(result_rows), 0)::BIGINT AS result_rows,
       coalesce(sum(duration_s), 0)::DOUBLE AS total_duration_s, max(duration_s) AS max_duration_s
FROM q GROUP BY 1, 2
"""

# Windows in which a user broke a quota rule, with the breached measures in order.
QUOTA_AUDIT_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log),
r AS (SELECT DISTINCT ON ("user", duration_s) * FROM quota_rules),
g AS (SELECT q."user", r.duration_s, to_timestamp(floor(epoch_us(q.ts) / (r.duration_s * 1000000)) * r.duration_s) AS window_start,
             count(*) AS queries, count(*) FILTER (WHERE q.failed) AS errors,
             coalesce(sum(q.result_rows), 0)::BIGINT AS result_rows, coalesce(sum(q.read_rows), 0)::BIGINT AS read_rows,
             coalesce(sum(q.duration_s), 0)::DOUBLE AS execution_s,
             max(r.max_queries) AS mq, max(r.max_errors) AS me, max(r.max_result_rows) AS mres,
             max(r.max_read_rows) AS mread, max(r.max_execution_s) AS mexe
      FROM q JOIN r ON r."user" = q."user" GROUP BY 1, 2, 3),
b AS (SELECT *, list_filter([CASE WHEN mq > 0 AND queries > mq THEN 'queries' END,
                             CASE WHEN me > 0 AND errors > me THEN 'errors' END,
                             CASE WHEN mres > 0 AND result_rows > mres THEN 'result_rows' END,
                             CASE WHEN mread > 0 AND read_rows > mread THEN 'read_rows' END,
                             CASE WHEN mexe > 0 AND execution_s > mexe THEN 'execution_s' END], lambda x: x IS NOT NULL) AS breached
      FROM g)
SELECT "user", duration_s, window_start, queries, errors, result_rows, read_rows, execution_s, breached FROM b WHERE len(breached) > 0
"""


def retried_batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer batches sent more than once and the surplus rows they left on main."""
    return reports.retried_batches(read_source(spark, base_dir, "telemetry"))


def delivery_outage_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of over an hour when no pushed batch reached ext."""
    return reports.outage_windows(read_source(spark, base_dir, "deliveries"))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches delivered to ext more than once."""
    return reports.duplicate_deliveries(read_source(spark, base_dir, "deliveries"))


def push_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches pushed from main and not delivered yet, with their rows and age."""
    return reports.push_backlog(read_source(spark, base_dir, "telemetry"), read_source(spark, base_dir, "deliveries"), AS_OF)


def backup_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backup size and duration per shard with a growth alert."""
    return reports.backup_trend(read_source(spark, base_dir, "backup_log"))


def backup_chain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every backup's chain of bases, its depth, its full backup and whether the chain is sound."""
    return reports.backup_chains(read_source(spark, base_dir, "backup_log"))


def backup_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per good backup: partitions changed since the previous one and partitions actually stored."""
    return reports.backup_changes(read_source(spark, base_dir, "backup_log"))


def restore_plan_from_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stored backup holds each partition of every shard's latest good backup."""
    return reports.restore_plan(read_source(spark, base_dir, "backup_log"))


def replication_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each replica trails its shard's replication log."""
    return reports.replication_lag(read_source(spark, base_dir, "change_log"), read_source(spark, base_dir, "replica_state"))


def change_log_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log entries written twice per shard and the rows a naive replay would add."""
    return reports.change_log_duplicates(read_source(spark, base_dir, "change_log"))


def schema_drift_by_shard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Added columns per shard and on how many shards each is missing."""
    return reports.schema_drift(read_source(spark, base_dir, "change_log"))


def query_usage_by_user_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly query load per ext user."""
    return reports.usage_by_user_hour(read_source(spark, base_dir, "query_log"))


def quota_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who broke a per-window query quota and the measures they broke."""
    return reports.quota_audit(read_source(spark, base_dir, "query_log"), read_source(spark, base_dir, "quota_rules"))


# Changes other than appends that a replica's latest report does not cover.
PENDING_MUTATIONS_SQL = """
WITH e AS (SELECT shard, seq, min(op) AS op, min(p) AS p, min(column_def) AS column_def, min(committed_at) AS committed_at
           FROM change_log WHERE op <> 'append' GROUP BY ALL),
r AS (SELECT * FROM replica_state QUALIFY row_number() OVER (
        PARTITION BY replica ORDER BY reported_at DESC, coalesce(applied_seq, -1) DESC) = 1)
SELECT replica, e.shard, seq, op, p, column_def, committed_at,
       greatest((epoch_us(reported_at) - epoch_us(committed_at)) / 1e6, 0) AS waiting_s
FROM e JOIN r ON e.shard = r.shard AND e.seq > coalesce(r.applied_seq, 0)
"""


def pending_mutations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewritten or dropped days and added columns that each replica has yet to apply."""
    return reports.pending_mutations(read_source(spark, base_dir, "change_log"), read_source(spark, base_dir, "replica_state"))


# Age of ext's data in seconds under each way of copying it.
FRESHNESS_BY_MECHANISM_SQL = """
WITH e AS (SELECT DISTINCT shard, seq, committed_at FROM change_log),
replica AS (
  SELECT coalesce((SELECT epoch_us(r.reported_at) - epoch_us(min(committed_at)) FROM e
                   WHERE e.shard = r.shard AND e.seq > r.applied_seq AND committed_at <= r.reported_at), 0) / 1e6 AS s
  FROM (SELECT DISTINCT * FROM replica_state) r WHERE replica LIKE '%-ext-1' AND applied_seq IS NOT NULL),
push AS (
  SELECT greatest(epoch_us(d.t) - epoch_us(b.t), 0) / 1e6 AS s
  FROM (SELECT batch_id, min(ingested_at) AS t FROM telemetry GROUP BY 1) b
  JOIN (SELECT batch_id, min(delivered_at) AS t FROM deliveries GROUP BY 1) d USING (batch_id)),
good AS (SELECT backup_id, min(shard) AS shard, min(created_at) AS t FROM backup_log GROUP BY 1 HAVING bool_and(status = 'ok')),
backup AS (
  SELECT (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY shard ORDER BY t, backup_id))) / 1e6 AS s FROM good)
SELECT 'replica' AS mechanism, count(s) AS samples, avg(s) AS avg_s, max(s) AS max_s FROM replica
UNION ALL SELECT 'push', count(s), avg(s), max(s) FROM push
UNION ALL SELECT 'backup', count(s), avg(s), max(s) FROM backup
"""


def freshness_by_mechanism(spark: SparkSession, base_dir: str) -> DataFrame:
    """How old ext's data is when it comes by replica, push or backup: samples, mean and maximum seconds."""
    source = {n: read_source(spark, base_dir, n) for n in ("change_log", "replica_state", "telemetry", "deliveries", "backup_log")}
    return reports.freshness(
        {
            "replica": reports.replica_staleness(source["change_log"], source["replica_state"]),
            "push": reports.push_staleness(source["telemetry"], source["deliveries"]),
            "backup": reports.backup_staleness(source["backup_log"]),
        }
    )


# Durations by the number of other queries that run when a query starts.
LATENCY_BY_CONCURRENCY_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) query_id, epoch_us(ts) AS a, CAST(round(duration_s * 1000000) AS BIGINT) AS n, duration_s
           FROM query_log WHERE duration_s IS NOT NULL),
c AS (SELECT q.query_id, any_value(q.duration_s) AS d, count(o.query_id) AS concurrent
      FROM q LEFT JOIN q o ON o.a <= q.a AND o.a + o.n > q.a AND o.query_id <> q.query_id GROUP BY 1),
l AS (SELECT concurrent, count(*) AS queries, avg(d) AS avg_duration_s, max(d) AS max_duration_s FROM c GROUP BY 1)
SELECT *, avg_duration_s / nullif((SELECT avg_duration_s FROM l WHERE concurrent = 0), 0) AS slowdown FROM l
"""


def latency_by_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much longer queries on ext take the more others run at the same time."""
    return reports.latency_by_concurrency(read_source(spark, base_dir, "query_log"))


# The oldest time whose good backups are all kept.
KEEP_BACKUPS_FROM = dt.datetime(2024, 2, 16, tzinfo=dt.timezone.utc)

# Kept backups, and all that their rows lead to.
EXPIRE_BACKUPS_SQL = f"""
WITH RECURSIVE l AS (SELECT DISTINCT * FROM backup_log),
b AS (SELECT backup_id, min(created_at) AS created_at, bool_and(status = 'ok') AS good, min(shard) AS shard,
             CAST(coalesce(sum(bytes) FILTER (stored_in = backup_id), 0) AS BIGINT) AS stored_bytes FROM l GROUP BY 1),
latest AS (SELECT arg_max(backup_id, (created_at, backup_id)) AS backup_id FROM b WHERE good GROUP BY shard),
kept AS (SELECT backup_id FROM b WHERE good AND created_at >= TIMESTAMPTZ '{KEEP_BACKUPS_FROM}' UNION SELECT backup_id FROM latest),
used AS (SELECT backup_id FROM kept UNION
         SELECT unnest([l.base_backup_id, l.stored_in]) FROM used JOIN l ON l.backup_id = used.backup_id)
SELECT backup_id, created_at, CASE WHEN backup_id IN (SELECT backup_id FROM kept) THEN 'keep'
       WHEN backup_id IN (SELECT backup_id FROM used WHERE backup_id IS NOT NULL) THEN 'needed' ELSE 'delete' END AS status, stored_bytes
FROM b
"""


def expire_backups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old backups that can go, and those that a backup to be kept still needs."""
    return reports.expired_backups(read_source(spark, base_dir, "backup_log"), KEEP_BACKUPS_FROM)


def query_shape_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which kinds of query on ext cost the most."""
    return reports.query_shape_costs(read_source(spark, base_dir, "query_log"))
