"""Forwarding main's new rows to ext, the one-off backfill of older rows, and live per-day counts.

The push is a Structured Streaming query over main's append-only landing files. Rows ingested at
or after ``since`` are appended to ext's table with :meth:`Table.append_once` keyed by the
micro-batch id. While ext is unreachable the batch fails before anything is published; the
query's checkpoint still holds the batch's offsets, so the rows stay queued in main's files and
drain when the query is started again. A restart or a retried batch never doubles a row.

The backfill copies rows ingested strictly before the same instant into a table of its own, so
the two never overlap, and reruns replace it. Ext readers see both tables as one (see
:func:`ext_view`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmirror.functions.dates import day_partition
from sparkmirror.sources.tables import Table
from sparkmirror.streaming import run_prefix


RECEIPTS_SCHEMA = "batch_id bigint, rows bigint, bytes bigint, transfer int"


class TargetUnavailable(RuntimeError):
    """Raised when the push target cannot take a batch; the batch stays queued."""


def push_batch(
    batch: DataFrame,
    ext: Table,
    batch_id: int,
    since: dt.datetime,
    columns: Sequence[str],
    available: Callable[[], bool] | None = None,
    run: str = "b",
) -> None:
    if available is not None and not available():
        raise TargetUnavailable(f"push target {ext.location} is unreachable; batch {batch_id} stays queued")
    rows = batch.filter(F.col("ingested_at") >= F.lit(since)).select(*columns)
    ext.append_once(rows.withColumn(ext.partition_col, day_partition(F.col("event_time"))), f"{run}{batch_id}")


def start_push(
    stream: DataFrame,
    ext: Table,
    checkpoint: str,
    since: dt.datetime,
    columns: Sequence[str],
    available: Callable[[], bool] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Forward rows ingested at or after ``since`` to ``ext``, exactly once, surviving outages."""
    filtered = stream.filter(F.col("ingested_at") >= F.lit(since))
    run = run_prefix(stream.sparkSession, checkpoint)
    writer = filtered.writeStream.foreachBatch(
        lambda df, bid: push_batch(df, ext, bid, since, columns, available, run)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_transfers(stream: DataFrame, ext: Table, receipts: str, checkpoint: str, available: Callable[[], bool] | None = None) -> StreamingQuery:
    """Push every waiting file of ``stream`` to ``ext`` and stop; the stream's limits set the size of a transfer.

    Each micro-batch is one transfer, numbered from 1. ``receipts`` gets a row per producer batch and
    transfer: batch_id, rows, bytes (of the files it came in) and transfer. A transfer that fails is repeated
    as a whole when the stream starts again, and replaces what it left.
    """
    run = run_prefix(stream.sparkSession, checkpoint)

    def transfer(batch: DataFrame, batch_id: int) -> None:
        push_rows = batch.drop("file", "bytes").withColumn(ext.partition_col, day_partition(F.col("event_time")))
        if available is not None and not available():
            raise TargetUnavailable(f"push target {ext.location} is unreachable; transfer {batch_id + 1} stays queued")
        ext.append_once(push_rows, f"{run}{batch_id}")
        files = batch.groupBy("batch_id", "file").agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"))
        sent = files.groupBy("batch_id").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
        sent.withColumn("transfer", F.lit(batch_id + 1)).write.mode("overwrite").parquet(f"{receipts}/transfer-{batch_id + 1}")

    files = stream.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    writer = files.writeStream.foreachBatch(transfer).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def backfill(src: DataFrame, target: Table, until: dt.datetime, columns: Sequence[str]) -> Table:
    """Make ``target`` hold exactly the rows of ``src`` ingested before ``until`` (reruns replace)."""
    rows = src.filter(F.col("ingested_at") < F.lit(until)).select(*columns)
    target.overwrite(rows.withColumn(target.partition_col, day_partition(F.col("event_time"))))
    return target


def ext_view(pushed: Table, backfilled: Table) -> DataFrame:
    """What ext consumers read: backfilled history plus pushed rows."""
    return backfilled.read().unionByName(pushed.read())


def start_partition_counts(
    stream: DataFrame, target: Table, checkpoint: str, ts: str = "event_time", available_now: bool = True
) -> StreamingQuery:
    """Keep per-day row counts and the latest ingestion time current in ``target``.

    A streaming aggregation without a watermark: its state holds one row per day, so no row is
    dropped for lateness and the state stays as small as the number of days. Each micro-batch
    emits the full result, which replaces the target's contents.
    """
    counts = stream.groupBy(day_partition(F.col(ts)).alias("p")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("ingested_at").alias("last_ingested_at")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: target.overwrite(df))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
