"""Daily backups of a table that only gets new rows, as one chain.

Each backup stores, whole, the day partitions that got rows since the backup before, and refers to earlier
ones for the rest. Hash sums of disjoint rows add up. So the table is hashed once, by partition and loading
day, and running sums give its state at the end of every day.

Layout under ``root``::

    data/backup_day=<date>/p=<day>/   partitions stored by the backup of that date
    manifest/                         per backup and partition: rows, hash sum, and the backup that stores it

The manifest is written last, so a chain or an extension that was interrupted is simply written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmirror.functions.dates import utc_date
from sparkmirror.functions.hashing import checksum_hex
from sparkmirror.operators.reconcile import fingerprint_sums
from sparkmirror.sources import fs
from sparkmirror.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA, EVENT_SORT_KEY
from sparkmirror.sources.tables import Table, write_table
from sparkmirror.sources.workspace import saved

MANIFEST_SCHEMA = (
    "backup_day date, base_day date, p int, row_count bigint, hash_sum decimal(38,0), stored_in date, written boolean"
)

#: Files that a task writes side by side. Without them Spark sorts all copies by file first, which spills.
OPEN_FILES_SETTING, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 128


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per backup and partition that the table held then; empty before the first backup."""
    path = f"{root}/manifest"
    if not fs.list_files(spark, path, ".parquet"):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def back_up_days(events: DataFrame, root: str) -> DataFrame:
    """Add a backup for each day of ``ingested_at`` after the last one backed up; returns the whole manifest.

    ``events`` has the ten event columns and ``p``, and still holds all rows backed up before. Only newer
    rows are hashed. ``ingested_at`` must not be null.
    """
    spark = events.sparkSession
    manifest = read_manifest(spark, root)
    last = manifest.agg(F.max("backup_day")).first()[0]
    loaded = events.withColumn("day", utc_date(F.col("ingested_at")))
    new = loaded if last is None else loaded.filter(F.col("day") > F.lit(last))
    sums = fingerprint_sums(new, ("p", "day"), EVENT_COLUMNS).withColumn("stored_in", F.col("day"))
    if last is not None:  # the last state counts as one change on its day
        state = manifest.filter(F.col("backup_day") == F.lit(last))
        state = state.select("p", "backup_day", F.col("row_count"), "hash_sum", "stored_in")
        sums = sums.unionByName(state.withColumnsRenamed({"backup_day": "day", "row_count": "rows"}))
    sums = saved(sums, "daily-sums")

    # From here to the manifest there is at most one row per partition and day.
    days = sums.select("day").distinct()
    days = days.select("day", F.lag("day").over(Window.orderBy("day")).alias("base_day"), F.row_number().over(Window.orderBy("day")).alias("number"))
    until_now = Window.partitionBy("p").orderBy("number")
    changes = sums.join(days, "day").select(
        "p",
        "number",
        "stored_in",
        F.sum("rows").over(until_now).alias("row_count"),
        F.sum("hash_sum").over(until_now).cast("decimal(38,0)").alias("hash_sum"),
        F.lead("number").over(until_now).alias("next"),
    )
    end = F.coalesce(F.col("next"), days.agg(F.max("number") + 1).scalar())
    states = changes.withColumn("number", F.explode(F.sequence("number", end - 1))).join(days, "number")
    added = states.withColumnRenamed("day", "backup_day").withColumn("written", F.col("stored_in") == F.col("backup_day"))
    if last is not None:
        added = added.filter(F.col("backup_day") > F.lit(last))
    added = saved(added.select(*manifest.columns), "chain-manifest")

    # One row per partition, with the backups that store it.
    stored_on = added.filter("written").groupBy("p").agg(F.collect_list("backup_day").alias("stored_on"))
    order = ["p", *EVENT_SORT_KEY]
    # Rows are dealt and sorted once. Only then each is copied, straight into the files of all backups that store it.
    rows = loaded.select("p", "day", *EVENT_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
    copies = rows.join(F.broadcast(stored_on), "p")
    copies = copies.withColumn("backup_day", F.explode(F.filter("stored_on", lambda day: day >= F.col("day"))))
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        writer = copies.select("backup_day", "p", *EVENT_COLUMNS).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("backup_day", "p").parquet(f"{root}/data")
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)
    added.coalesce(1).write.mode("append").parquet(f"{root}/manifest")
    return read_manifest(spark, root)


def table_on(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The table's rows (ten event columns and ``p``) at the end of ``day``, gathered from the backups that store them."""
    wanted = read_manifest(spark, root).filter(F.col("backup_day") == F.lit(day)).select("p", F.col("stored_in").alias("backup_day"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
    stored = spark.read.schema(f"{fields}, backup_day date, p int").parquet(f"{root}/data")
    # One row per partition. It also prunes the folders that are read.
    return stored.join(F.broadcast(wanted), ["backup_day", "p"]).select(*EVENT_COLUMNS, "p")


def restore_day(spark: SparkSession, root: str, day: dt.date, location: str) -> Table:
    """Restore the state at the end of ``day`` into a new table at ``location``, and check it against the manifest."""
    wanted = read_manifest(spark, root).filter(F.col("backup_day") == F.lit(day))
    if wanted.isEmpty():
        raise ValueError(f"no backup of {day} under {root}")
    table = write_table(table_on(spark, root, day), location, "p", EVENT_SORT_KEY)
    found = fingerprint_sums(table.read(), ("p",), EVENT_COLUMNS).select("p", "rows", checksum_hex(F.col("hash_sum")).alias("checksum"))
    wanted = wanted.select("p", F.col("row_count").alias("rows"), checksum_hex(F.col("hash_sum")).alias("checksum"))
    wrong = found.exceptAll(wanted).select("p").union(wanted.exceptAll(found).select("p")).distinct().orderBy("p").limit(10).collect()
    if wrong:
        raise ValueError(f"restored partitions differ from the backup of {day}: {[r.p for r in wrong]}")
    return table


def chain_summary(manifest: DataFrame) -> DataFrame:
    """Per backup, what the table held and what the backup stores."""
    return manifest.groupBy("backup_day", "base_day").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("row_count").alias("rows"),
        F.count_if("written").alias("partitions_written"),
        F.sum(F.when(F.col("written"), F.col("row_count")).otherwise(0)).alias("rows_written"),
    )
