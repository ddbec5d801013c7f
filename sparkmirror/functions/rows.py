"""Whole-row helpers: grouping rows that hold maps, replicating rows by a count, numbering rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Copies emitted per task when a row must be repeated many times; larger counts are split
# into chunks that are spread over tasks first.
REPLICATE_CHUNK = 100_000


def groupable(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Maps replaced by their sorted entry arrays, so rows can be grouped, distinct-ed or joined.

    Two maps with the same pairs in any order become equal arrays; use :func:`ungroupable`
    to turn them back into maps.
    """
    names = list(columns) if columns is not None else df.columns
    out = []
    for f in df.schema.fields:
        if f.name in names and isinstance(f.dataType, T.MapType):
            out.append(F.sort_array(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def ungroupable(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Inverse of :func:`groupable` for the map columns of ``schema``."""
    maps = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, T.MapType)}
    out = []
    for name in df.columns:
        if name in maps:
            out.append(F.map_from_entries(F.col(name)).cast(maps[name]).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def replicate(df: DataFrame, count_col: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below 1 vanish).

    Counts above ``chunk`` are first cut into chunk rows and reshuffled, so one heavily repeated
    row is expanded by many tasks instead of one.
    """
    n = F.col(count_col)
    chunked = df.filter(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), ((n - 1) / chunk).cast("bigint")))
    )
    chunked = chunked.withColumn(
        "_len", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)
    )
    needs_spread = chunked.filter(n > chunk).repartition("_chunk")
    small = chunked.filter(n <= chunk)
    both = small.unionByName(needs_spread)
    out = both.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_len"))))
    return out.drop("_chunk", "_len", "_copy", count_col)


def with_positions(sorted_df: DataFrame, name: str = "pos") -> DataFrame:
    """Number the rows of an ordered frame 1, 2, ... in that order.

    The frame must give the same rows per task on a rerun: a checkpointed sort, or a file read
    (whose splits follow the file's order).

    Each task's rows keep their order; a tiny table of per-task row counts (one row per task)
    gives every task its starting offset, so no single task ever sees all rows.
    """
    ids = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # ``offsets`` has one row per task, so its size is bounded by the partition count.
    return (
        ids.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


def with_running_total(
    df: DataFrame, at: str, ties: Sequence[str], value: str, name: str, block: int = 60_000_000
) -> DataFrame:
    """``df`` plus the total of ``value`` over all rows up to and including each row.

    Rows are ordered by the integer ``at`` (such as microseconds), then ``ties``. Totals are formed
    within blocks of ``at`` and across one row per block, so no task sees the whole timeline.
    """
    blocks = df.withColumn("_block", F.floor(F.col(at) / block))
    totals = blocks.groupBy(F.col("_block").alias("_of")).agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_of", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_block").orderBy(at, *ties).rowsBetween(Window.unboundedPreceding, 0)
    joined = blocks.withColumn("_within", F.sum(value).over(within)).join(totals, F.col("_block") == F.col("_of"))
    return joined.select(*df.columns, (F.col("_before") + F.col("_within")).alias(name))
