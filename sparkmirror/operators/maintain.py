"""Table maintenance: mutations, compaction, schema change, partition drops and retention.

Parquet has no in-place UPDATE or DELETE, so each mutation is a partition rewrite:

1. a projection-only scan finds the partitions that hold a matching row (partition ids reach the
   driver, never rows);
2. only those partitions are read, transformed and written to staging;
3. staged partitions replace the live ones folder by folder (see :class:`~sparkmirror.sources.tables.Table`).

Partitions without a match keep their files untouched, and a partition a delete empties is removed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmirror.functions.dates import partition_bounds
from sparkmirror.operators.analytics import latest_version
from sparkmirror.sources.tables import Table


def _true(pred: Column) -> Column:
    """``pred`` with null treated as false."""
    return F.coalesce(pred, F.lit(False))


def matching_partitions(table: Table, pred: Column) -> list[int]:
    """Partitions holding at least one row where ``pred`` is true."""
    hits = table.read().filter(_true(pred)).select(table.partition_col).distinct().collect()
    return sorted(int(r[0]) for r in hits)


def update_where(
    table: Table, assignments: Mapping[str, Column], pred: Column, op_id: str | None = None
) -> list[int]:
    """Set ``assignments`` on rows where ``pred`` is true; returns the rewritten partitions.

    A null predicate leaves the row unchanged. Columns the partition is derived from cannot be
    assigned, since that would move rows between partitions.
    """
    protected = {table.partition_col, *table.properties.get("partition_source", [])}
    bad = protected & set(assignments)
    if bad:
        raise ValueError(f"cannot update partitioning columns {sorted(bad)}")
    affected = matching_partitions(table, pred)
    if not affected:
        return []
    rows = table.read(affected)
    hit = _true(pred)
    cols = [
        F.when(hit, assignments[c].cast(rows.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in rows.columns
    ]
    return table.replace_partitions(rows.select(*cols), affected, op_id)


def delete_where(table: Table, pred: Column, op_id: str | None = None) -> list[int]:
    """Remove rows where ``pred`` is true (null keeps the row); emptied partitions vanish."""
    affected = matching_partitions(table, pred)
    if not affected:
        return []
    return table.keep_rows(~_true(pred), affected, op_id)


def erase_rows(table: Table, pred: Column) -> DataFrame:
    """Delete rows where ``pred`` is true and report p, rows_before and rows_erased of every partition.

    Only partitions with such rows are rewritten. An unpartitioned table is one partition with null p. An
    empty table reports nothing, and a repeated call erases nothing.
    """
    p = F.lit(None) if table.partition_col is None else F.col(table.partition_col)
    counts = table.read().groupBy(p.cast("int").alias("p")).agg(F.count(F.lit(1)), F.count_if(_true(pred)))
    found = [tuple(r) for r in counts.collect()]  # one row per partition
    hit = [p for p, _, erased in found if erased]
    if hit and table.partition_col is None:
        table.overwrite(table.read().filter(~_true(pred)))
    elif hit:
        table.keep_rows(~_true(pred), hit)
    return table.spark.createDataFrame(found, "p int, rows_before bigint, rows_erased bigint")


def compact(table: Table, partitions: Sequence[int] | None = None) -> list[int]:
    """Rewrite partitions into few files sorted by the table's sort key; contents unchanged."""
    if table.partition_col is None:
        table.overwrite(table.read())
        return []
    ps = list(partitions) if partitions is not None else table.partitions()
    if not ps:
        return []
    return table.replace_partitions(table.read(ps), ps)


def compact_versions(table: Table, key: Sequence[str], version: str, order: Sequence[str] = ()) -> None:
    """Keep only the newest row per key of a versioned table (a merge on write)."""
    table.overwrite(latest_version(table.read(), key, version, order))


def expire_ttl(table: Table, as_of: dt.datetime, days: int = 90, ts: str = "event_time") -> dict:
    """Drop rows with ``ts + days <= as_of``: whole expired days go, the boundary day is rewritten.

    Returns ``dropped`` and ``rewritten`` partition ids and ``expired`` rows per rewritten partition.
    """
    cutoff = as_of - dt.timedelta(days=days)
    dropped, boundary = [], []
    for p in table.partitions():
        start, end = partition_bounds(p)
        if end - dt.timedelta(microseconds=1) <= cutoff:
            dropped.append(p)
        elif start <= cutoff:
            boundary.append(p)
    expired = {}
    if boundary:
        expired_rows = table.read(boundary).filter(F.col(ts) <= F.lit(cutoff))
        expired = {int(r[0]): int(r[1]) for r in expired_rows.groupBy(table.partition_col).count().collect()}
        kept = table.read(boundary).filter(F.col(ts) > F.lit(cutoff))
        table.replace_partitions(kept, boundary)
    table.drop_partitions(dropped)
    return {"dropped": dropped, "rewritten": boundary, "expired": expired, "cutoff": cutoff}


def insert_rows(table: Table, df: DataFrame, values: Mapping[str, Column] | None = None) -> None:
    """Append ``df`` cast to the table's types; columns it omits take ``values`` or their default."""
    extra = {k: v for k, v in (values or {}).items() if k not in df.columns}
    table.append(df.select("*", *[v.alias(k) for k, v in extra.items()]))


def file_inventory(table: Table) -> DataFrame:
    """Per partition: data files, rows and bytes, from the files' own metadata."""
    df = table.read().select(
        table.partition_col, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_s")
    )
    per_file = df.groupBy(table.partition_col, "_f").agg(F.count(F.lit(1)).alias("_n"), F.max("_s").alias("_s"))
    return per_file.groupBy(table.partition_col).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_n").cast("bigint").alias("rows"), F.sum("_s").cast("bigint").alias("bytes")
    )
