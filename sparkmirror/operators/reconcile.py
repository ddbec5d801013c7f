"""Reconciliation of two copies of a table: fingerprints, verification, gap filling, duplicates.

All comparisons are aggregate-first: each side is reduced to one row per partition (or per
distinct row) with map-side partial aggregation before anything is shuffled or joined, so the
join input is tiny compared with the tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmirror.operators.common import spread
from sparkmirror.functions.dates import day_partition, day_range_predicate
from sparkmirror.functions.hashing import checksum_hex, checksum_sum, row_hash
from sparkmirror.functions.rows import groupable, replicate, ungroupable
from sparkmirror.sources.schemas import EVENT_COLUMNS, PARTITION_COLUMN

STATUSES = ("match", "count_diff", "content_diff", "only_a", "only_b")


def fingerprint_sums(
    df: DataFrame,
    by: Sequence[str] = (PARTITION_COLUMN,),
    columns: Sequence[str] = EVENT_COLUMNS,
    algorithm: str = "md5",
) -> DataFrame:
    """Per group: ``rows`` and the exact, unreduced ``hash_sum`` of its row hashes.

    Hash sums of disjoint pieces add up, so fingerprints of shards or increments can be combined
    by summing before :func:`checksum_hex` reduces them modulo 2^64.
    """
    if algorithm == "md5":
        # Building the canonical text is the costly per-row step; native hashes are not worth a shuffle.
        df = spread(df)
    # Inside the sum itself, the hash would be computed several times a row.
    hashed = df.select(*by, row_hash(df, columns, algorithm).alias("_hash"))
    return hashed.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), checksum_sum(F.col("_hash")).alias("hash_sum"))


def partition_fingerprint(
    df: DataFrame,
    by: Sequence[str] = (PARTITION_COLUMN,),
    columns: Sequence[str] = EVENT_COLUMNS,
    algorithm: str = "md5",
) -> DataFrame:
    """Per partition: row count (duplicates included) and order-free checksum as 16 hex digits."""
    sums = fingerprint_sums(df, by, columns, algorithm)
    return sums.select(*by, "rows", checksum_hex(F.col("hash_sum")).alias("checksum"))


def require_same_schema(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> None:
    """Raise unless both frames have the same columns (names and types, in order)."""

    def sig(df: DataFrame) -> list[tuple[str, str]]:
        fields = [f for f in df.schema.fields if columns is None or f.name in columns]
        return [(f.name, f.dataType.simpleString()) for f in fields]

    sa, sb = sig(a), sig(b)
    if sa != sb:
        raise ValueError(f"copies differ in schema: {sa} vs {sb}")


def _status(rows_a: Column, rows_b: Column, sum_a: Column, sum_b: Column) -> Column:
    return (
        F.when(rows_b == 0, F.lit("only_a"))
        .when(rows_a == 0, F.lit("only_b"))
        .when(rows_a != rows_b, F.lit("count_diff"))
        .when(sum_a != sum_b, F.lit("content_diff"))
        .otherwise(F.lit("match"))
    )


def verify_consistency(
    a: DataFrame,
    b: DataFrame,
    by: Sequence[str] = (PARTITION_COLUMN,),
    columns: Sequence[str] = EVENT_COLUMNS,
    algorithm: str = "md5",
) -> DataFrame:
    """Compare two copies partition by partition.

    Returns ``by``, ``rows_a``, ``rows_b``, ``checksum_a``, ``checksum_b`` and ``status``: ``only_a``
    (no rows in b), ``only_b`` (no rows in a), ``count_diff``, ``content_diff`` (same count, other
    rows) or ``match``. A side without the partition has 0 rows and a null checksum.
    """
    require_same_schema(a.select(*columns), b.select(*columns))
    return compare_fingerprints(fingerprint_sums(a, by, columns, algorithm), fingerprint_sums(b, by, columns, algorithm), by)


def compare_fingerprints(fa: DataFrame, fb: DataFrame, by: Sequence[str] = (PARTITION_COLUMN,)) -> DataFrame:
    """:func:`verify_consistency` over precomputed :func:`fingerprint_sums` of the two copies.

    Lets a job fingerprint a copy once and compare it several times (before and after a repair)
    without hashing its rows again.
    """
    fa = fa.withColumnsRenamed({"rows": "rows_a", "hash_sum": "sum_a"})
    fb = fb.withColumnsRenamed({"rows": "rows_b", "hash_sum": "sum_b"})
    j = fa.join(fb, list(by), "full_outer")
    rows_a = F.coalesce(F.col("rows_a"), F.lit(0)).cast("bigint")
    rows_b = F.coalesce(F.col("rows_b"), F.lit(0)).cast("bigint")
    return j.select(
        *by,
        rows_a.alias("rows_a"),
        rows_b.alias("rows_b"),
        F.when(F.col("sum_a").isNotNull(), checksum_hex(F.col("sum_a"))).alias("checksum_a"),
        F.when(F.col("sum_b").isNotNull(), checksum_hex(F.col("sum_b"))).alias("checksum_b"),
        _status(rows_a, rows_b, checksum_hex(F.col("sum_a")), checksum_hex(F.col("sum_b"))).alias("status"),
    )


def count_parity(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: ``rows_a``, ``rows_b``, ``diff = rows_b - rows_a`` and ``PASS`` or ``FAIL``."""
    # Two one-row counts stacked and folded into one row (no join needed).
    ca = a.agg(F.count(F.lit(1)).alias("rows_a")).select("rows_a", F.lit(None).cast("bigint").alias("rows_b"))
    cb = b.agg(F.count(F.lit(1)).alias("rows_b")).select(F.lit(None).cast("bigint").alias("rows_a"), "rows_b")
    j = ca.unionByName(cb).agg(F.max("rows_a").alias("rows_a"), F.max("rows_b").alias("rows_b"))
    return j.select(
        "rows_a",
        "rows_b",
        (F.col("rows_b") - F.col("rows_a")).alias("diff"),
        F.when(F.col("rows_a") == F.col("rows_b"), "PASS").otherwise("FAIL").alias("status"),
    )


def row_counts(df: DataFrame, by: Sequence[str] = (PARTITION_COLUMN,), columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Distinct rows of ``df`` (maps as sorted entries) with their number of copies ``n``."""
    g = groupable(df.select(*by, *columns), columns)
    return g.groupBy(*by, *columns).agg(F.count(F.lit(1)).alias("n"))


def multiset_minus(
    src: DataFrame,
    dst: DataFrame,
    by: Sequence[str] = (PARTITION_COLUMN,),
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Rows of ``src`` not covered by ``dst`` as multisets.

    A row held k times in ``src`` and j times in ``dst`` appears max(k - j, 0) times. Both sides
    are tagged and grouped in one aggregation (null-safe, unlike a join on nullable columns).
    """
    keys = [*by, *columns]
    tagged = groupable(src.select(*keys), columns).withColumn("_side", F.lit(1)).unionByName(
        groupable(dst.select(*keys), columns).withColumn("_side", F.lit(-1))
    )
    diff = tagged.groupBy(*keys).agg(F.sum("_side").cast("bigint").alias("_need"))
    rows = replicate(diff, "_need")
    schema = src.select(*keys).schema
    return ungroupable(rows, schema).select(*columns, *by)


def multiset_diff(
    a: DataFrame,
    b: DataFrame,
    by: Sequence[str] = (PARTITION_COLUMN,),
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Distinct rows whose number of copies differs between ``a`` and ``b``.

    Returns ``by``, ``side`` (``a`` when ``a`` holds more copies, else ``b``), ``surplus`` (how
    many more) and ``columns``. Like :func:`multiset_minus`, both sides meet in one null-safe
    aggregation, combined map-side, so a row repeated many times is still one partial row per task.
    """
    keys = [*by, *columns]
    tagged = groupable(a.select(*keys), columns).withColumn("_side", F.lit(1)).unionByName(
        groupable(b.select(*keys), columns).withColumn("_side", F.lit(-1))
    )
    diff = tagged.groupBy(*keys).agg(F.sum("_side").cast("bigint").alias("_d")).filter(F.col("_d") != 0)
    rows = ungroupable(diff, a.select(*keys).schema)
    return rows.select(
        *by,
        F.when(F.col("_d") > 0, F.lit("a")).otherwise(F.lit("b")).alias("side"),
        F.abs(F.col("_d")).cast("bigint").alias("surplus"),
        *columns,
    )


def flagged_partitions(statuses: DataFrame, by: str = PARTITION_COLUMN) -> list[int]:
    """Partitions a :func:`verify_consistency` result does not call a match (one int each)."""
    return sorted(int(r[0]) for r in statuses.filter(F.col("status") != "match").select(by).collect())


def _only_partitions(df: DataFrame, partitions: Sequence[int], by: str) -> DataFrame:
    """``df`` restricted to ``partitions``; a range on event_time lets the scan skip other days."""
    out = df.filter(F.col(by).isin(list(partitions)))
    if by == PARTITION_COLUMN and "event_time" in df.columns:
        out = out.filter(day_range_predicate(F.col("event_time"), partitions))
    return out


def row_diff(
    a: DataFrame,
    b: DataFrame,
    by: str = PARTITION_COLUMN,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Per partition that does not match, the rows whose copy counts differ (see :func:`multiset_diff`).

    The copies are fingerprinted first, which costs no shuffle of rows; only the partitions that
    differ are then read again and compared row by row.
    """
    flagged = flagged_partitions(verify_consistency(a, b, (by,), columns), by)
    if not flagged:
        return multiset_diff(a.limit(0), b.limit(0), (by,), columns)
    return multiset_diff(_only_partitions(a, flagged, by), _only_partitions(b, flagged, by), (by,), columns)


def fill_gaps(
    src: DataFrame,
    dst: DataFrame,
    statuses: DataFrame | None = None,
    by: str = PARTITION_COLUMN,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> tuple[list[int], DataFrame]:
    """Rows that never reached ``dst``: per flagged partition, ``src`` minus ``dst`` as multisets.

    Only partitions whose verification status is ``only_a``, ``count_diff`` or ``content_diff``
    are examined; ``statuses`` is a :func:`verify_consistency` result (computed when None).
    Returns the flagged partition ids (collected: one small int per partition) and the rows.
    """
    if statuses is None:
        statuses = verify_consistency(src, dst, (by,), columns)
    flagged = sorted(
        int(r[0])
        for r in statuses.filter(F.col("status").isin("only_a", "count_diff", "content_diff")).select(by).collect()
    )
    if not flagged:
        return [], src.select(*columns, by).limit(0)
    return flagged, multiset_minus(_only_partitions(src, flagged, by), _only_partitions(dst, flagged, by), (by,), columns)


def duplicate_audit(
    df: DataFrame, by: Sequence[str] = (PARTITION_COLUMN,), columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Per partition: ``rows``, ``distinct_rows``, ``surplus`` and ``max_copies`` of identical rows."""
    counts = row_counts(df, by, columns)
    return counts.groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("surplus"),
        F.max("n").cast("bigint").alias("max_copies"),
    )


def verify_final(
    a: DataFrame,
    b: DataFrame,
    key: Sequence[str],
    version: str,
    columns: Sequence[str],
    order: Sequence[str] = (),
    buckets: int = 16,
    bucket_of: str = "user_id",
) -> DataFrame:
    """Compare two versioned copies after reducing each to its newest row per ``key``.

    Stale versions that one side has not merged yet are therefore not drift. The unpartitioned
    table is grouped into ``bucket = bucket_of % buckets``; per bucket the result has ``keys_a``,
    ``keys_b`` and ``status`` (``match``, ``count_diff`` or ``content_diff``). A bucket present on
    one side only is a ``count_diff``.
    """
    from sparkmirror.operators.analytics import latest_version

    def reduced(df: DataFrame) -> DataFrame:
        latest = latest_version(df, key, version, order).select(*columns)
        return latest.withColumn("bucket", (F.col(bucket_of) % buckets).cast("int"))

    cmp = verify_consistency(reduced(a), reduced(b), ("bucket",), columns)
    return cmp.select(
        "bucket",
        F.col("rows_a").alias("keys_a"),
        F.col("rows_b").alias("keys_b"),
        F.when(F.col("status").isin("only_a", "only_b"), F.lit("count_diff")).otherwise(F.col("status")).alias("status"),
    )


def column_drift(a: DataFrame, b: DataFrame, ts: str = "event_time") -> DataFrame:
    """Columns that only one side has or that differ in type, and the days on which a column's values differ.

    Returns column_name, p, rows_a, rows_b and status (``only_a``, ``only_b``, ``type_diff``,
    ``value_diff``). Values are compared per UTC day of ``ts`` as multisets, by the sum of their
    hashes, so each side is read once and reduced to one row per day.
    """
    types = [{f.name: f.dataType.simpleString() for f in side.schema.fields} for side in (a, b)]
    shared = [c for c in types[0] if types[0][c] == types[1].get(c)]
    structure = [(c, "only_a" if c not in types[1] else "type_diff") for c in types[0] if c not in shared]
    structure += [(c, "only_b") for c in types[1] if c not in types[0]]

    def per_day(df: DataFrame, side: str) -> DataFrame:
        sums = [checksum_sum(row_hash(df, [c], "xxhash64")) for c in shared]
        days = df.groupBy(day_partition(F.col(ts)).alias("p")).agg(F.count(F.lit(1)).alias("rows"), F.array(*sums).alias("sums"))
        return days.select("p", F.struct("rows", "sums").alias(side))

    days = per_day(a, "a").unionByName(per_day(b, "b"), allowMissingColumns=True)
    days = days.groupBy("p").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    differ = [F.when(~F.col("a.sums")[i].eqNullSafe(F.col("b.sums")[i]), F.lit(c)) for i, c in enumerate(shared)]
    rows = [F.coalesce(F.col(f"{side}.rows"), F.lit(0)).alias(f"rows_{side}") for side in "ab"]
    values = days.select(F.explode(F.array_compact(F.array(*differ))).alias("column_name"), "p", *rows)
    columns = a.sparkSession.createDataFrame(structure, "column_name string, status string")
    return values.withColumn("status", F.lit("value_diff")).unionByName(columns, allowMissingColumns=True)


def newer_rows(a: DataFrame, b: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """The newest rows per key of ``a`` that ``b`` lacks, unless ``b`` has a higher version of the key.

    Equal rows count once; different rows may tie for the newest. ``reason`` says whether ``b`` had
    no row of the key (``missing``), only lower versions (``stale``) or other contents (``content``).
    Joins include the version, so the many versions of a hot key spread over tasks.
    """
    top = a.groupBy(*key).agg(F.max(version).alias(version))
    newest = a.join(top, [*key, version], "left_semi").distinct()
    held = b.select(*[F.col(c).alias(f"held_{c}") for c in a.columns])
    equal = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in a.columns]
    absent = newest.join(held, reduce(and_, equal), "left_anti")
    reached = absent.join(b.groupBy(*key).agg(F.max(version).alias("reached")), list(key), "left")
    reason = F.when(F.col("reached").isNull(), "missing").when(F.col("reached") < F.col(version), "stale").otherwise("content")
    due = reached.filter(F.col("reached").isNull() | (F.col("reached") <= F.col(version)))
    return due.select(*a.columns, reason.alias("reason"))
