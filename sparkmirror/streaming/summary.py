"""A daily summary per app, kept current from the replication log.

Readers of the summary never need the events. Each micro-batch of the log goes into a replica first (see
:mod:`sparkmirror.streaming.replication`). Then the days that its entries name are counted anew, over all shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkmirror.operators import replication as R
from sparkmirror.sources.tables import Table
from sparkmirror.streaming import replication, run_prefix

SUMMARY_SCHEMA = (
    T.StructType()
    .add("app_id", "string")
    .add("events", "long")
    .add("users", "long")
    .add("purchases", "long")
    .add("revenue", "decimal(20,2)")
    .add("p", "integer")
)


def summary_table(spark: SparkSession, location: str) -> Table:
    """The summary at ``location``, created empty if there is none."""
    return Table.create(spark, location, SUMMARY_SCHEMA, "p", ("app_id",), exist_ok=True)


def daily_summary(rows: DataFrame) -> DataFrame:
    """Per day and app of log ``rows``: events, distinct users, purchases and revenue."""
    return rows.select("p", "row.*").groupBy("p", "app_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.sum("revenue_usd").alias("revenue"),
    )


def update_summary(batch: DataFrame, replica: str, summary: Table, batch_id: int, run: str = "b") -> list[int]:
    """Apply one micro-batch of the log to the replica and count the days it touches anew; returns those days."""
    spark = batch.sparkSession
    replication.apply_batch(batch, replica, batch_id, run)
    entries = replication.stored_entries(spark, replica)
    rows = R.with_entry_day(replication.stored_rows(spark, replica), entries)
    entries = R.with_entry_day(entries, entries)
    # A later piece of an entry can change its day, so all days that its pieces name are touched.
    new = batch.select("shard", "seq").distinct()
    named = replication.stored_entries(spark, replica).unionByName(entries).join(new, ["shard", "seq"], "left_semi")
    days = sorted(r.p for r in named.select("p").distinct().collect() if r.p is not None)
    live = R.live_rows(rows.filter(F.col("p").isin(days)), R.resets(entries))
    summary.replace_partitions(daily_summary(live), days)
    return days


def start_summary(log: DataFrame, replica: str, summary: Table, checkpoint: str) -> StreamingQuery:
    """Bring the summary up to date with the waiting part of the log stream, then stop."""
    run = run_prefix(log.sparkSession, checkpoint)
    writer = log.writeStream.foreachBatch(lambda df, bid: update_summary(df, replica, summary, bid, run))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
