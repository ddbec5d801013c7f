"""Jobs on the push of producer batches from main (``telemetry``) to ext, which was down for a while."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparkmirror.operators import delivery
from sparkmirror.plans import duckdb_sql as dq
from sparkmirror.sources import workspace
from sparkmirror.sources.catalog import read_source, stream_files, with_day
from sparkmirror.sources.schemas import EVENT_COLUMNS, EVENT_SORT_KEY, TELEMETRY_SCHEMA, with_partition
from sparkmirror.sources.tables import Table, write_table
from sparkmirror.streaming import push

QUEUE = delivery.PushQueue(delay_bytes=500_000, reject_bytes=2_000_000, longest_wait_s=5, bytes_per_row=21)
EXT_DOWN = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
EXT_UP = dt.datetime(2024, 2, 29, tzinfo=dt.timezone.utc)

# What the queue's limits do to each batch; once the first limit is passed, nothing joins the queue.
PUSH_QUEUE_BYTE_CAPS_SQL = f"""
WITH b AS (SELECT batch_id, min(ingested_at) AS t, count(DISTINCT row_no) AS rows, {QUEUE.bytes_per_row} * count(DISTINCT row_no) AS bytes
           FROM telemetry GROUP BY 1),
away AS (SELECT *, coalesce(sum(bytes) OVER (ORDER BY t, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
         FROM b WHERE t >= TIMESTAMPTZ '{EXT_DOWN}' AND t < TIMESTAMPTZ '{EXT_UP}'),
q AS (SELECT b.*, away.batch_id IS NOT NULL AS is_away, (epoch_us(TIMESTAMPTZ '{EXT_UP}') - epoch_us(b.t)) / 1e6 AS left_s,
             CASE WHEN before <= {QUEUE.delay_bytes} THEN before
                  WHEN before IS NOT NULL THEN (SELECT min(before) FROM away WHERE before > {QUEUE.delay_bytes}) ELSE 0 END AS pending
      FROM b LEFT JOIN away USING (batch_id))
SELECT batch_id, t AS inserted_at, rows, bytes, pending AS pending_bytes,
       CASE WHEN pending > {QUEUE.delay_bytes} AND pending <= {QUEUE.reject_bytes} THEN least(left_s, {QUEUE.longest_wait_s}) ELSE 0 END AS delay_s,
       CASE WHEN NOT is_away THEN 'sent' WHEN pending <= {QUEUE.delay_bytes} THEN 'queued'
            WHEN pending <= {QUEUE.reject_bytes} AND left_s <= {QUEUE.longest_wait_s} THEN 'delayed' ELSE 'rejected' END AS outcome
FROM q
"""

# Per day: main's rows, ext's copies by receipts, and the difference both ways.
PUSH_RECOVERY_SQL = f"""
WITH m AS (SELECT DISTINCT batch_id, row_no, {dq.day('event_time')} AS p FROM telemetry),
r AS (SELECT batch_id, count(*) AS n FROM deliveries GROUP BY 1)
SELECT p, count(*) AS rows_main, sum(coalesce(n, 0)) AS rows_ext, count(*) FILTER (n IS NULL) AS missing,
       coalesce(sum(n - 1), 0) AS surplus, count(*) AS rows_after
FROM m LEFT JOIN r USING (batch_id) GROUP BY 1
"""


def push_queue_byte_caps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Push all batches through a limited queue while ext is down, deliver what got through, report each batch."""
    events = with_day(read_source(spark, base_dir, "telemetry"))
    outcomes = workspace.saved(delivery.queue_outcomes(events, QUEUE, EXT_DOWN, EXT_UP), "push-outcomes")
    schema = events.select(*EVENT_COLUMNS, "p").schema
    ext = Table.create(spark, workspace.new_folder(spark, "push-queue-ext"), schema, "p", EVENT_SORT_KEY)
    delivery.deliver_by_outcome(events, outcomes, ext)
    return outcomes


def push_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store ext's table as the delivery receipts left it, then deliver missing rows and drop surplus copies."""
    events = with_day(read_source(spark, base_dir, "telemetry"))
    received = delivery.as_received(events, read_source(spark, base_dir, "deliveries"))
    ext = write_table(received, workspace.new_folder(spark, "push-recovery-ext"), "p", EVENT_SORT_KEY)
    return delivery.recover_pushed(events, ext)


def push_in_limited_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Push the batches that piled up on main in transfers of at most a tenth of their size; report each batch."""
    root = workspace.new_folder(spark, "push-in-limited-transfers")
    total = delivery.store_batches(read_source(spark, base_dir, "telemetry"), f"{root}/main")
    ext = Table.create(spark, f"{root}/ext", with_partition(TELEMETRY_SCHEMA), "p", EVENT_SORT_KEY)
    waiting = stream_files(spark, f"{root}/main", TELEMETRY_SCHEMA, max_bytes=-(-total // 10))
    push.start_transfers(waiting, ext, f"{root}/receipts", f"{root}/_checkpoint").awaitTermination()
    return spark.read.schema(push.RECEIPTS_SCHEMA).parquet(f"{root}/receipts/*")
