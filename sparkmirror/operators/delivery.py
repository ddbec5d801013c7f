"""Pushing producer batches to a copy that is sometimes down: queue limits, and repair afterwards."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmirror.functions.dates import MICROS_PER_SECOND
from sparkmirror.functions.rows import replicate, with_running_total
from sparkmirror.sources import fs
from sparkmirror.sources.tables import Table
from sparkmirror.sources.workspace import saved

#: Identifies a sent row; a retried batch repeats it.
ROW_ID = ("batch_id", "row_no")


@dataclass(frozen=True)
class PushQueue:
    """Limits of the sender's queue. Above ``delay_bytes`` queued an insert waits, above ``reject_bytes`` it fails."""

    delay_bytes: int
    reject_bytes: int
    longest_wait_s: int
    bytes_per_row: int


def queue_outcomes(events: DataFrame, queue: PushQueue, down: dt.datetime, up: dt.datetime) -> DataFrame:
    """What becomes of each batch pushed while the copy is away from ``down`` until before ``up``.

    Outside that time a batch is ``sent``. In it batches are ``queued`` until the queue exceeds its
    first limit. From then on nothing joins the queue: a batch waits and is ``delayed`` if the copy is back
    in time, else ``rejected``. ``pending_bytes`` is what the batch found queued.
    """
    batches = events.groupBy("batch_id").agg(
        F.count_distinct("row_no").alias("rows"), F.min("ingested_at").alias("inserted_at")
    )
    batches = batches.withColumn("bytes", F.col("rows") * queue.bytes_per_row)
    away = (F.col("inserted_at") >= F.lit(down)) & (F.col("inserted_at") < F.lit(up))
    offered = batches.select(
        "*", away.alias("away"), F.unix_micros("inserted_at").alias("at"), F.when(away, F.col("bytes")).otherwise(0).alias("offer")
    )
    total = saved(with_running_total(offered, "at", ["batch_id"], "offer", "total"), "push-queue")
    before = F.col("total") - F.col("offer")
    # The queue stops growing at the first total above the limit.
    full = total.filter(F.col("away") & (before > queue.delay_bytes)).agg(F.min(before))
    pending = F.when(~F.col("away"), 0).when(before <= queue.delay_bytes, before).otherwise(full.scalar()).cast("bigint")
    until_up = (F.unix_micros(F.lit(up)) - F.col("at")) / MICROS_PER_SECOND
    in_time = until_up <= queue.longest_wait_s
    judged = total.withColumn("pending_bytes", pending)
    outcome = (
        F.when(~F.col("away"), "sent")
        .when(F.col("pending_bytes") <= queue.delay_bytes, "queued")
        .when((F.col("pending_bytes") > queue.reject_bytes) | ~in_time, "rejected")
        .otherwise("delayed")
    )
    waits = F.col("away") & (F.col("pending_bytes") > queue.delay_bytes) & (F.col("pending_bytes") <= queue.reject_bytes)
    delay = F.when(waits, F.least(until_up, F.lit(float(queue.longest_wait_s)))).otherwise(0.0)
    return judged.select(
        "batch_id", "inserted_at", "rows", "bytes", "pending_bytes", delay.alias("delay_s"), outcome.alias("outcome")
    )


def store_batches(events: DataFrame, folder: str) -> int:
    """Store each batch of ``events`` as one file in ``folder``, each sent row once; returns their total size.

    Files are dated in the order of the batches' earliest ``ingested_at`` (then by batch_id), since a file
    stream takes the oldest first.
    """
    spark = events.sparkSession
    rows = events.dropDuplicates(ROW_ID).withColumn("stored", F.col("batch_id"))
    written = f"{folder}/_written"
    rows.repartition("stored").sortWithinPartitions("stored", "row_no").write.partitionBy("stored").parquet(written)
    stored = spark.read.schema(events.schema).parquet(f"{written}/*")
    file = stored.groupBy("batch_id", "_metadata.file_path", "_metadata.file_size").agg(F.min("ingested_at").alias("first"))
    files = file.orderBy("first", "batch_id").collect()  # one row per file, as the stream lists them
    now = int(dt.datetime.now().timestamp() * 1000)
    for i, row in enumerate(files):
        # All in one folder, which a stream lists at once; a folder per batch would take a task each.
        path = f"{folder}/{i:08d}.parquet"
        fs.rename(spark, row.file_path, path)
        fs.set_modified(spark, path, now + 10 * (i - len(files)))
    fs.delete(spark, written)
    return sum(row.file_size for row in files)


def deliver_by_outcome(events: DataFrame, outcomes: DataFrame, ext: Table) -> None:
    """Append to ``ext`` each row of the sent batches, then, as the copy returns, of those queued or delayed."""
    fate = outcomes.select(F.col("batch_id").alias("of_batch"), "outcome")
    rows = events.dropDuplicates(ROW_ID).join(fate, F.col("batch_id") == F.col("of_batch"))
    for arriving in (["sent"], ["queued", "delayed"]):
        ext.append(rows.filter(F.col("outcome").isin(arriving)), cluster=True)


def as_received(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The rows a copy holds that took in a batch once per receipt: all its distinct rows each time."""
    receipts = deliveries.groupBy(F.col("batch_id").alias("of_batch")).agg(F.count(F.lit(1)).alias("receipts"))
    received = events.dropDuplicates(ROW_ID).join(receipts, F.col("batch_id") == F.col("of_batch")).drop("of_batch")
    return replicate(received, "receipts")


def recover_pushed(events: DataFrame, ext: Table) -> DataFrame:
    """Make ``ext`` hold each sent row of ``events`` (with day ``p``) exactly once.

    Rows that never arrived are appended; days with surplus copies are rewritten without them. Only
    row ids are compared. Returns per day the rows on main, on ext before, missing, surplus and on ext
    afterwards. A second run finds nothing to do.
    """
    row = [ext.partition_col, *ROW_ID]
    main = events.dropDuplicates(ROW_ID)
    held = ext.read().groupBy(*row).agg(F.count(F.lit(1)).alias("copies"))
    state = saved(main.select(*row).join(held, row, "left"), "push-state")
    missing = state.filter("copies is null")
    # Whole batches went missing or came twice, so the others' rows need no comparison by id.
    lost = events.join(missing.select("batch_id").distinct(), "batch_id", "left_semi")
    ext.append(lost.dropDuplicates(ROW_ID).join(missing, row, "left_semi"), cluster=True)
    doubled = [r[0] for r in state.filter("copies > 1").select(ext.partition_col).distinct().collect()]
    if doubled:
        twice = state.filter("copies > 1").select("batch_id").distinct()
        stored = ext.read(doubled)
        single = stored.join(twice, "batch_id", "left_anti")
        ext.replace_partitions(single.unionByName(stored.join(twice, "batch_id", "left_semi").dropDuplicates(row)), doubled)
    found = state.groupBy(ext.partition_col).agg(
        F.count(F.lit(1)).alias("rows_main"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_ext"),
        F.count(F.when(F.col("copies").isNull(), 1)).alias("missing"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("surplus"),
    )
    after = ext.read().groupBy(ext.partition_col).agg(F.count(F.lit(1)).alias("rows_after"))
    return found.join(after, ext.partition_col, "left")
