"""Exactly-once landing of streamed rows, and the jobs built on it.

Every job here is a Structured Streaming query whose micro-batches are applied with
``foreachBatch``. The micro-batch writes through :meth:`Table.append_once` keyed by the batch id,
so a batch that Spark retries after a failure, or replays after a restart, lands nothing twice;
the query's checkpoint keeps the source offsets. Jobs keep their state in tables, not in the
state store, so it survives executor loss and grows only as the tables do.

* :func:`start_ingest_once` lands producer rows once per ``(batch_id, row_no)``.
* :func:`start_upsert` lands versioned deliveries; readers see the newest version per key, and
  the table is collapsed to that view every few batches.
* :func:`start_quota_watch` lands query-log rows once per ``query_id`` and adds each batch's
  usage per window, so late rows update their window without re-reading the day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmirror.functions.dates import day_partition
from sparkmirror.operators import analytics, reports
from sparkmirror.operators.ingest import new_keys_only
from sparkmirror.sources import fs
from sparkmirror.sources.tables import Table
from sparkmirror.streaming import run_prefix

ARRIVAL_BATCH = "_arrival_batch"
ARRIVAL_INDEX = "_arrival_index"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``handler(batch, batch_id, run)`` per micro-batch; ``run`` names this stream's batches."""
    run = run_prefix(stream.sparkSession, checkpoint)
    writer = stream.writeStream.foreachBatch(lambda df, bid: handler(df, bid, run)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def land_new(batch: DataFrame, target: Table, key: Sequence[str], batch_id: int, run: str = "b") -> list[int]:
    """Append the rows of ``batch`` whose ``key`` ``target`` does not hold; returns partitions touched.

    Copies of a key carry the same partition value, so only the partitions the batch touches are
    scanned for existing keys, and only their key columns are read.
    """
    once = batch.dropDuplicates(list(key))
    fresh = new_keys_only(once, target, key)
    target.append_once(fresh, f"{run}{batch_id}")
    if target.partition_col is None:
        return []
    return sorted(int(r[0]) for r in batch.select(target.partition_col).distinct().collect())


LANDED_FOLD_FILES = 32


def compact_crowded(table: Table, days: Sequence[int], max_files: int | None = None) -> list[int]:
    """Rewrite the given days that hold more than ``max_files`` files into few sorted files.

    Each batch appends its own files, and every later batch reads a touched day's keys, so a
    busy day is folded before its file count makes those reads slow. Contents are unchanged.
    """
    limit = LANDED_FOLD_FILES if max_files is None else max_files
    crowded = [p for p in days if len(fs.list_files(table.spark, table.partition_path(p), ".parquet")) > limit]
    if crowded:
        table.replace_partitions(table.read(crowded), crowded)
    return crowded


# ----------------------------------------------------------------------------- ingest once
def ingest_once_batch(batch: DataFrame, target: Table, batch_id: int, ts: str = "event_time", run: str = "b") -> None:
    days = land_new(batch.withColumn(target.partition_col, day_partition(F.col(ts))), target, ("batch_id", "row_no"), batch_id, run)
    compact_crowded(target, days)


def start_ingest_once(stream: DataFrame, target: Table, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land producer rows in ``target`` exactly once per ``(batch_id, row_no)``."""
    return _start(stream, lambda df, bid, run: ingest_once_batch(df, target, bid, run=run), checkpoint, available_now)


# ----------------------------------------------------------------------------- versioned upserts
def upsert_batch(
    batch: DataFrame, table: Table, key: Sequence[str], version: str, batch_id: int, compact_every: int, run: str = "b"
) -> None:
    """Append a batch of deliveries with their arrival order; collapse the table every few batches.

    Rows that carry their place in storage (:func:`analytics.with_row_order`) arrive in the order of
    file paths and rows, whatever order the files are scanned in.
    """
    if analytics.ROW_FILE in batch.columns:
        paths = sorted(r[0] for r in batch.select(analytics.ROW_FILE).distinct().collect())  # the batch's files
        files = batch.sparkSession.createDataFrame(list(zip(paths, range(len(paths)))), "path string, file_no bigint")
        arrival = F.shiftleft("file_no", 40) + F.col(analytics.ROW_INDEX)
        batch = batch.join(F.broadcast(files), F.col(analytics.ROW_FILE) == F.col("path")).withColumn(ARRIVAL_INDEX, arrival)
        batch = batch.drop("path", "file_no", analytics.ROW_FILE, analytics.ROW_INDEX)
    else:
        batch = batch.withColumn(ARRIVAL_INDEX, F.monotonically_increasing_id())
    ordered = batch.withColumn(ARRIVAL_BATCH, F.lit(int(batch_id)).cast("bigint"))
    buckets = int(table.properties.get("buckets", BUCKETS))
    bucketed = ordered.withColumn(table.partition_col, F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int"))
    table.append_once(bucketed, f"{run}{batch_id}")
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_versions(table, key, version)


BUCKETS = 64


def latest_view(table: Table, key: Sequence[str], version: str) -> DataFrame:
    """Newest row per key; equal versions resolve to the later arrival."""
    return analytics.latest_version(table.read(), key, version, [ARRIVAL_BATCH, ARRIVAL_INDEX])


def _appended_buckets(table: Table) -> list[int]:
    """Buckets holding files appended by a batch since their last rewrite (listing only).

    Batch appends name their files after the batch token; a rewrite publishes files under
    Spark's own ``part-`` names, so a bucket left untouched since its last compaction has no other.
    """
    out = []
    for b in table.partitions():
        names = [f.rsplit("/", 1)[1] for f in fs.list_files(table.spark, table.partition_path(b), ".parquet")]
        if any(not n.startswith("part-") for n in names):
            out.append(b)
    return out


def compact_versions(table: Table, key: Sequence[str], version: str) -> None:
    """Collapse the buckets that received deliveries since their last rewrite to each key's newest row.

    A key always falls in the same bucket, so collapsing bucket by bucket gives the same view as
    collapsing the whole table; buckets without new deliveries keep their files.
    """
    buckets = _appended_buckets(table)
    if buckets:
        latest = analytics.latest_version(table.read(buckets), key, version, [ARRIVAL_BATCH, ARRIVAL_INDEX])
        table.replace_partitions(latest, buckets)


def start_upsert(
    stream: DataFrame,
    table: Table,
    key: Sequence[str],
    version: str,
    checkpoint: str,
    compact_every: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    return _start(
        stream, lambda df, bid, run: upsert_batch(df, table, key, version, bid, compact_every, run), checkpoint, available_now
    )


def upsert_table(spark: SparkSession, location: str, schema, buckets: int = BUCKETS) -> Table:
    """Delivery table for :func:`start_upsert`: ``schema`` plus arrival order, bucketed by key hash.

    A bucket is the unit compaction rewrites, so size ``buckets`` with the table (a few GB each).
    The count is stored in the table's definition and fixed for its life.
    """
    from pyspark.sql import types as T

    fields = list(schema.fields) + [
        T.StructField(ARRIVAL_BATCH, T.LongType()),
        T.StructField(ARRIVAL_INDEX, T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
    return Table.create(spark, location, T.StructType(fields), "bucket", (), {"buckets": int(buckets)})


# ----------------------------------------------------------------------------- quota watch
USAGE_FOLD_FILES = 32


def _landed_by(table: Table, days: Sequence[int], token: str) -> list[str]:
    """Files that the batch ``token`` appended to ``days`` of ``table`` (listing only)."""
    out = []
    for p in days:
        for f in fs.list_files(table.spark, table.partition_path(p), ".parquet"):
            if f.rsplit("/", 1)[1].startswith(f"{token}-"):
                out.append(f)
    return out


def combine_usage(deltas: DataFrame) -> DataFrame:
    """Usage deltas summed per user, window length and window (limits are the rule's own)."""
    measures = {m for m, _ in reports.QUOTA_MEASURES}
    limits = {lim for _, lim in reports.QUOTA_MEASURES}
    keys = [c for c in deltas.columns if c not in measures | limits]
    types = {f.name: f.dataType for f in deltas.schema.fields}
    aggs = [F.sum(m).cast(types[m]).alias(m) for m in deltas.columns if m in measures]
    aggs += [F.max(lim).alias(lim) for lim in deltas.columns if lim in limits]
    return deltas.groupBy(*keys).agg(*aggs).select(*deltas.columns)


def quota_batch(batch: DataFrame, rules: DataFrame, landed: Table, usage: Table, batch_id: int, run: str = "b") -> None:
    """Land new query ids, then add the usage of exactly the queries this batch landed.

    The landed files carry the batch token, so a retried batch finds the same rows and its usage
    delta (appended once under the same token) is never counted twice. Usage per window is the sum
    of its deltas; a day's deltas are folded into one file once there are many.
    """
    token = f"{run}{batch_id}"
    days = land_new(batch.withColumn("p", day_partition(F.col("ts"))), landed, ("query_id",), batch_id, run)
    files = _landed_by(landed, days, token)
    if files:
        rows = landed.spark.read.schema(landed.schema).option("basePath", landed.location).parquet(*files)
        delta = reports.quota_usage(rows, rules)
        usage.append_once(delta.withColumn("p", day_partition(F.col("window_start"))), token)
    crowded = [p for p in days if len(fs.list_files(usage.spark, usage.partition_path(p), ".parquet")) > USAGE_FOLD_FILES]
    if crowded:
        usage.replace_partitions(combine_usage(usage.read(crowded)), crowded)
    # Only now, with this batch's usage recorded, may its landed files lose their token names.
    compact_crowded(landed, days)


def start_quota_watch(
    stream: DataFrame, rules: DataFrame, landed: Table, usage: Table, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-window quota usage current as queries are logged; see :func:`quota_breaches_now`.

    Windows may have any length: all usage of one that crosses midnight is kept under the day it starts on.
    """
    return _start(stream, lambda df, bid, run: quota_batch(df, rules, landed, usage, bid, run), checkpoint, available_now)


def quota_breaches_now(usage: Table) -> DataFrame:
    """Windows breaching their quota according to the usage kept so far."""
    return reports.quota_breaches(combine_usage(usage.read()))
