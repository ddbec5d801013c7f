"""Partition transfer between two copies: fetch into a detached area, attach, refresh, repair.

A fetch writes source partitions into ``<table>/_detached/<fetch id>/``, a folder readers of the
table never see (Spark skips paths starting with ``_``), then records the staged rows' count and
checksum per partition in ``_FETCHED.json``. A folder without that record is an interrupted fetch.

Attaching checks the staged files against the record, then swaps each partition folder in (one
move per partition, so readers never see half a partition) and removes the staging. Every step is
safe to rerun: a crash before the record leaves an incomplete fetch, and a crash during attach
leaves the remaining partitions staged; the next refresh clears both and fetches again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmirror.functions.dates import day_range_predicate
from sparkmirror.operators import reconcile
from sparkmirror.sources import fs, workspace
from sparkmirror.sources.schemas import EVENT_COLUMNS, PARTITION_COLUMN
from sparkmirror.sources.tables import Table

DETACHED_DIR = "_detached"
FETCH_RECORD = "_FETCHED.json"
FETCH_PREFIX = "fetch-"


def _detached_root(dst: Table) -> str:
    return f"{dst.location}/{DETACHED_DIR}"


def staged(dst: Table) -> dict[int, str]:
    """Partitions with a complete fetch waiting to be attached, and the folder holding each."""
    out = {}
    root = _detached_root(dst)
    for name in fs.list_names(dst.spark, root, dirs_only=True):
        folder = f"{root}/{name}"
        if name.startswith(FETCH_PREFIX) and fs.exists(dst.spark, f"{folder}/{FETCH_RECORD}"):
            for p in json.loads(fs.read_text(dst.spark, f"{folder}/{FETCH_RECORD}"))["partitions"]:
                out[int(p)] = folder
    return out


def clear_staging(dst: Table, complete_too: bool = False) -> list[str]:
    """Remove interrupted fetches (fetch folders that never got their record) from ``dst``'s area.

    With ``complete_too``, completed but unattached fetches go as well: their rows may predate
    later changes of the source.
    """
    removed = []
    root = _detached_root(dst)
    for name in fs.list_names(dst.spark, root, dirs_only=True):
        folder = f"{root}/{name}"
        done = fs.exists(dst.spark, f"{folder}/{FETCH_RECORD}")
        if name.startswith(FETCH_PREFIX) and (complete_too or not done):
            fs.delete(dst.spark, folder)
            removed.append(folder)
    return removed


def _partition_rows(src: DataFrame, partitions: Sequence[int], ts: str | None) -> DataFrame:
    """Rows of ``partitions``; a timestamp range on ``ts`` lets the scan skip other days' data."""
    rows = src.filter(F.col(PARTITION_COLUMN).isin(list(partitions)))
    if ts is not None and ts in src.columns:
        rows = rows.filter(day_range_predicate(F.col(ts), partitions))
    return rows


def _fingerprints(df: DataFrame, columns: Sequence[str]) -> dict[int, list]:
    fp = reconcile.partition_fingerprint(df, (PARTITION_COLUMN,), columns)
    return {int(r[PARTITION_COLUMN]): [int(r["rows"]), r["checksum"]] for r in fp.collect()}


def fetch_partitions(
    src: DataFrame,
    dst: Table,
    partitions: Iterable[int],
    ts: str | None = "event_time",
    columns: Sequence[str] | None = None,
) -> str:
    """Stage the source rows of ``partitions`` next to ``dst``, invisible to its readers.

    Fails, leaving existing staging alone, when any of the partitions is already staged. The
    staged rows' per-partition count and checksum are recorded last. Returns the staging folder.
    """
    wanted = sorted({int(p) for p in partitions})
    taken = sorted(set(wanted) & set(staged(dst)))
    if taken:
        raise FileExistsError(f"partitions {taken} are already staged for {dst.location}")
    columns = list(columns or dst.data_columns)
    folder = f"{_detached_root(dst)}/{FETCH_PREFIX}{uuid.uuid4().hex[:12]}"
    rows = _partition_rows(src, wanted, ts)
    dst._write(rows, folder, "errorifexists", True)
    record = {"partitions": wanted, "fingerprints": _fingerprints(read_fetch(dst, folder), columns)}
    fs.write_text(dst.spark, f"{folder}/{FETCH_RECORD}", json.dumps(record))
    return folder


def read_fetch(dst: Table, folder: str) -> DataFrame:
    """Rows held by a fetch folder."""
    if not any(n.startswith(f"{dst.partition_col}=") for n in fs.list_names(dst.spark, folder, True)):
        return dst.spark.createDataFrame([], dst.schema)
    return dst.spark.read.schema(dst.schema).parquet(folder)


def attach_partitions(dst: Table, partitions: Iterable[int] | None = None, columns: Sequence[str] | None = None) -> list[int]:
    """Make staged partitions live on ``dst``, replacing what they held, and consume the staging.

    Each fetch folder's files are fingerprinted again and must equal its record; a mismatch raises
    and leaves both the staging and the live partitions untouched. ``partitions=None`` attaches
    everything staged; others of the same fetch stay staged. A partition the source had no rows for is removed from ``dst``.
    """
    columns = list(columns or dst.data_columns)
    waiting = staged(dst)
    wanted = sorted(waiting) if partitions is None else sorted({int(p) for p in partitions})
    missing = [p for p in wanted if p not in waiting]
    if missing:
        raise FileNotFoundError(f"partitions {missing} are not staged")
    folders = sorted({waiting[p] for p in wanted})
    for folder in folders:
        record = json.loads(fs.read_text(dst.spark, f"{folder}/{FETCH_RECORD}"))
        expected = {int(k): v for k, v in record["fingerprints"].items()}
        if _fingerprints(read_fetch(dst, folder), columns) != expected:
            raise ValueError(f"staged files in {folder} no longer match their fetch record")
    for folder in folders:
        record = json.loads(fs.read_text(dst.spark, f"{folder}/{FETCH_RECORD}"))
        for p in (p for p in record["partitions"] if int(p) in wanted):
            live = dst.partition_path(p)
            part = f"{folder}/{dst.partition_col}={int(p)}"
            fs.delete(dst.spark, live)
            if fs.exists(dst.spark, part):
                fs.rename(dst.spark, part, live)
        waiting_still = [p for p in record["partitions"] if int(p) not in wanted]
        if waiting_still:
            left = {k: v for k, v in record["fingerprints"].items() if int(k) not in wanted}
            fs.write_text(dst.spark, f"{folder}/{FETCH_RECORD}", json.dumps({"partitions": waiting_still, "fingerprints": left}))
        else:
            fs.delete(dst.spark, folder)
    return wanted


def refresh_partitions(
    src: DataFrame,
    dst: Table,
    partitions: Iterable[int] | None = None,
    columns: Sequence[str] = EVENT_COLUMNS,
    ts: str | None = "event_time",
) -> DataFrame:
    """Make ``partitions`` of ``dst`` equal the source's, by fetch and attach.

    ``partitions=None`` means every partition :func:`reconcile.verify_consistency` does not call a
    match. Leftover fetches, complete or not, are cleared first and the partitions fetched anew,
    so a rerun after a crash converges on the source's current contents. Partitions whose fingerprints already agree are left alone. Returns ``p``,
    ``rows_before``, ``rows_after`` and ``status`` (``refreshed`` or ``unchanged``).
    """
    spark = dst.spark
    workspace.shared_root(spark)
    clear_staging(dst, complete_too=True)
    if partitions is None:
        cmp = reconcile.verify_consistency(src, dst.read(), (PARTITION_COLUMN,), columns).cache()
        wanted = sorted(int(r[0]) for r in cmp.filter(F.col("status") != "match").select(PARTITION_COLUMN).collect())
    else:
        # Only the named days are fingerprinted; the others are neither read nor hashed.
        wanted = sorted({int(p) for p in partitions})
        cmp = reconcile.verify_consistency(_partition_rows(src, wanted, ts), dst.read(wanted), (PARTITION_COLUMN,), columns).cache()
    plan = spark.createDataFrame([(p,) for p in wanted], f"{PARTITION_COLUMN} int")
    before = plan.join(cmp, PARTITION_COLUMN, "left").select(
        PARTITION_COLUMN,
        F.coalesce(F.col("rows_b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.col("status"), F.lit("match")).alias("_status"),
    )
    # One row per partition, fixed before anything changes: a recomputation after the attach
    # would count the new contents.
    before = before.checkpoint(eager=True)
    cmp.unpersist()
    todo = sorted(int(r[0]) for r in before.filter(F.col("_status") != "match").select(PARTITION_COLUMN).collect())
    if todo:
        fetch_partitions(src, dst, todo, ts, columns)
        attach_partitions(dst, todo, columns)
    after = (
        dst.read(wanted)
        .groupBy(PARTITION_COLUMN)
        .agg(F.count(F.lit(1)).alias("rows_after"))
        if wanted
        else spark.createDataFrame([], f"{PARTITION_COLUMN} int, rows_after bigint")
    )
    out = before.join(after, PARTITION_COLUMN, "left").select(
        F.col(PARTITION_COLUMN).cast("int"),
        "rows_before",
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
        F.when(F.col("_status") == "match", "unchanged").otherwise("refreshed").alias("status"),
    )
    return out


def _fingerprints_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per-partition ``rows`` and ``hash_sum`` of ``df``, materialised (one row per partition)."""
    return reconcile.fingerprint_sums(df, (PARTITION_COLUMN,), columns).checkpoint(eager=True)


def _refingerprint(fp: DataFrame, dst: Table, days: Sequence[int], columns: Sequence[str]) -> DataFrame:
    """``fp`` with the partitions in ``days`` hashed again from ``dst``; other days are reused."""
    if not days:
        return fp
    fresh = reconcile.fingerprint_sums(dst.read(days), (PARTITION_COLUMN,), columns)
    return fp.filter(~F.col(PARTITION_COLUMN).isin(list(days))).unionByName(fresh).checkpoint(eager=True)


def _days(cmp: DataFrame, condition: Column) -> list[int]:
    return sorted(int(r[0]) for r in cmp.filter(condition).select(PARTITION_COLUMN).collect())


def repair(
    src: DataFrame,
    dst: Table,
    delivery_dir: str,
    columns: Sequence[str] = EVENT_COLUMNS,
    ts: str | None = "event_time",
) -> DataFrame:
    """Nightly repair of ``dst`` from ``src``: deliver missing rows, replace damaged days, verify.

    Partitions missing on ``dst`` or holding fewer rows receive exactly the rows they lack
    (multiset difference, appended via ``delivery_dir``). Partitions still not matching after
    that (more rows, or other contents) are replaced from the source by fetch and attach.
    Partitions only on ``dst`` stay. Returns ``p``, ``status_before``, ``status_after`` and
    ``rows_after`` for every partition on either side.

    Each copy is hashed once in full. The source does not change during the repair, and the
    destination only changes on the days the repair wrote, so the later verifications hash only
    those days again and reuse the stored per-partition sums for the rest.
    """
    spark = dst.spark
    workspace.shared_root(spark)
    fp_src = _fingerprints_once(src, columns)
    fp_dst = _fingerprints_once(dst.read(), columns)
    before = reconcile.compare_fingerprints(fp_src, fp_dst)
    short_days = _days(
        before, (F.col("status") == "only_a") | ((F.col("status") == "count_diff") & (F.col("rows_b") < F.col("rows_a")))
    )
    if short_days:
        s = _partition_rows(src, short_days, ts)
        d = dst.read(short_days)
        gap = reconcile.multiset_minus(s, d, (PARTITION_COLUMN,), columns)
        dst._write(gap, delivery_dir, "errorifexists", True)
        if any(n.startswith(f"{dst.partition_col}=") for n in fs.list_names(spark, delivery_dir, True)):
            dst.append(spark.read.schema(dst.schema).parquet(delivery_dir))
    fp_mid = _refingerprint(fp_dst, dst, short_days, columns)
    damaged = _days(reconcile.compare_fingerprints(fp_src, fp_mid), F.col("status").isin("only_a", "count_diff", "content_diff"))
    if damaged:
        clear_staging(dst, complete_too=True)
        fetch_partitions(src, dst, damaged, ts, columns)
        attach_partitions(dst, damaged, columns)
    fp_after = _refingerprint(fp_mid, dst, damaged, columns)
    after = reconcile.compare_fingerprints(fp_src, fp_after)
    j = before.select(PARTITION_COLUMN, F.col("status").alias("status_before")).join(
        after.select(PARTITION_COLUMN, F.col("status").alias("status_after"), F.col("rows_b").alias("rows_after")),
        PARTITION_COLUMN,
        "full_outer",
    )
    return j.select(
        F.col(PARTITION_COLUMN).cast("int"),
        "status_before",
        "status_after",
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
    )
