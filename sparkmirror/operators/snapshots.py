"""Backups and restores of day-partitioned tables, with manifests that prove what was stored.

Layout of a backup root (every backup is a folder named by its id)::

    root/<backup_id>/<table>/_table.json     the table's definition (schema with defaults, sort key)
    root/<backup_id>/<table>/p=.../          data of the partitions this backup stored
    root/<backup_id>/_manifest/              Parquet, one row per (table, partition) of the backup
    root/<backup_id>/_COMPLETE               written last; a backup without it is ignored. After an erasure it
                                             names the folder of the corrected manifest

Every manifest lists *every* live partition of each table with its row count, checksum and the
backup that holds its data (``stored_in``), so restoring one backup never has to walk its chain,
and partitions dropped since the base stay dropped. An incremental backup writes only partitions
whose fingerprint differs from the base's; the rest point at the base's storage.

Data moves only through Spark scans and writes; the driver reads manifests and folder names,
which have one row per partition.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmirror.functions.hashing import checksum_hex
from sparkmirror.operators.maintain import erase_rows
from sparkmirror.operators.reconcile import fingerprint_sums
from sparkmirror.sources import fs
from sparkmirror.sources.tables import STAGING_DIR, Table, has_few_files, write_table

COMPLETE_MARKER = "_COMPLETE"
MANIFEST_DIR = "_manifest"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("backup_id", T.StringType(), False),
        T.StructField("base_backup_id", T.StringType()),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("p", T.IntegerType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("hash_sum", T.DecimalType(38, 0)),
        T.StructField("checksum", T.StringType()),
        T.StructField("stored_in", T.StringType()),
        T.StructField("written", T.BooleanType()),
        T.StructField("status", T.StringType()),
    ]
)


def new_backup_id(prefix: str = "backup", now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{prefix}-{now.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:6]}"


def backup_path(root: str, backup_id: str) -> str:
    return f"{root.rstrip('/')}/{backup_id}"


def is_complete(spark: SparkSession, root: str, backup_id: str) -> bool:
    return fs.exists(spark, f"{backup_path(root, backup_id)}/{COMPLETE_MARKER}")


def read_manifest(spark: SparkSession, root: str, backup_id: str) -> DataFrame:
    """Manifest of a complete backup; an unfinished or missing backup raises."""
    if not is_complete(spark, root, backup_id):
        raise FileNotFoundError(f"no complete backup {backup_id} under {root}")
    path = backup_path(root, backup_id)
    marker = json.loads(fs.read_text(spark, f"{path}/{COMPLETE_MARKER}"))
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/{marker.get('manifest', MANIFEST_DIR)}")


def stored_definition(spark: SparkSession, root: str, backup_id: str, table_name: str) -> Table:
    """Definition of ``table_name`` as stored in backup ``backup_id``."""
    return Table.open(spark, f"{backup_path(root, backup_id)}/{table_name}")


def _fingerprints(df: DataFrame, partition_col: str | None, columns: Sequence[str]) -> DataFrame:
    """``p``, ``row_count`` and ``hash_sum`` per partition (one row with null ``p`` when unpartitioned)."""
    if partition_col is None:
        keyed = df.withColumn("_p", F.lit(None).cast("int"))
        sums = fingerprint_sums(keyed, ("_p",), columns)
        return sums.select(F.col("_p").alias("p"), F.col("rows").alias("row_count"), "hash_sum")
    sums = fingerprint_sums(df, (partition_col,), columns)
    return sums.select(F.col(partition_col).cast("int").alias("p"), F.col("rows").alias("row_count"), "hash_sum")


def _manifest_rows(
    fp: DataFrame, backup_id: str, base_id: str | None, table_name: str, stored_in, written
) -> DataFrame:
    return fp.select(
        F.lit(backup_id).alias("backup_id"),
        F.lit(base_id).cast("string").alias("base_backup_id"),
        F.lit(table_name).alias("table_name"),
        F.col("p").cast("int").alias("p"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("hash_sum").cast(T.DecimalType(38, 0)).alias("hash_sum"),
        checksum_hex(F.col("hash_sum")).alias("checksum"),
        (stored_in if not isinstance(stored_in, str) else F.lit(stored_in)).alias("stored_in"),
        (written if not isinstance(written, bool) else F.lit(written)).alias("written"),
        F.lit("live").alias("status"),
    )


def _finish(spark: SparkSession, root: str, backup_id: str, manifest: DataFrame, base_id: str | None) -> DataFrame:
    path = backup_path(root, backup_id)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{path}/{MANIFEST_DIR}")
    fs.write_text(spark, f"{path}/{COMPLETE_MARKER}", json.dumps({"backup_id": backup_id, "base": base_id}))
    return read_manifest(spark, root, backup_id)


SOURCES_DIR = "_sources"


def _signatures_before_read(t: Table | DataFrame) -> dict[int, str] | None:
    """File signatures of a partitioned table source, taken before its rows are read.

    Listing first means a write racing the backup can only make a later increment hash a
    partition again, never skip a change.
    """
    if isinstance(t, Table) and t.partition_col is not None:
        return t.file_signatures()
    return None


def _save_signatures(spark: SparkSession, path: str, name: str, sigs: dict[int, str]) -> None:
    fs.write_text(spark, f"{path}/{SOURCES_DIR}/{name}.json", json.dumps({str(k): v for k, v in sorted(sigs.items())}))


def _load_signatures(spark: SparkSession, root: str, backup_id: str, name: str) -> dict[int, str]:
    f = f"{backup_path(root, backup_id)}/{SOURCES_DIR}/{name}.json"
    if not fs.exists(spark, f):
        return {}
    return {int(k): v for k, v in json.loads(fs.read_text(spark, f)).items()}


def _source(t: Table | DataFrame) -> tuple[DataFrame, T.StructType, str | None, tuple[str, ...]]:
    if isinstance(t, Table):
        return t.read(), t.schema, t.partition_col, t.sort_key
    return t, t.schema, ("p" if "p" in t.columns else None), ()


def _spark_of(tables: Mapping[str, Table | DataFrame]) -> SparkSession:
    first = next(iter(tables.values()))
    return first.spark if isinstance(first, Table) else first.sparkSession


def backup_full(
    tables: Mapping[str, Table | DataFrame],
    root: str,
    backup_id: str | None = None,
    sort_keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Store every partition of each table under ``root/backup_id``; returns the manifest.

    A table given as a DataFrame is partitioned by its ``p`` column when it has one. The
    fingerprints are taken from the stored copy, so the manifest describes what the backup
    holds, not what the source held a moment earlier.
    """
    spark = _spark_of(tables)
    backup_id = backup_id or new_backup_id("full")
    path = backup_path(root, backup_id)
    if fs.exists(spark, path):
        raise FileExistsError(f"backup {backup_id} already exists under {root}")
    parts = []
    for name, t in tables.items():
        sigs = _signatures_before_read(t)
        df, schema, pcol, sort_key = _source(t)
        if sort_keys and name in sort_keys:
            sort_key = tuple(sort_keys[name])
        if sigs is not None:
            _save_signatures(spark, path, name, sigs)
        # A sorted table with few files is copied file by file.
        sorted_so = isinstance(t, Table) and pcol is not None and t.sort_key == tuple(sort_key) and has_few_files(df)
        stored = write_table(df, f"{path}/{name}", pcol, sort_key, schema=schema, cluster=not sorted_so)
        columns = stored.data_columns
        fp = _fingerprints(stored.read(), pcol, columns)
        parts.append(_manifest_rows(fp, backup_id, None, name, backup_id, True))
    manifest = parts[0]
    for m in parts[1:]:
        manifest = manifest.unionByName(m)
    return _finish(spark, root, backup_id, manifest, None)


def backup_partitions(table: Table | DataFrame, table_name: str, partitions: Iterable[int], root: str, backup_id: str | None = None) -> DataFrame:
    """Back up only the chosen day partitions of one table; absent partitions yield nothing."""
    df, schema, pcol, sort_key = _source(table)
    if pcol is None:
        raise ValueError("table is not partitioned")
    wanted = sorted({int(p) for p in partitions})
    subset = df.filter(F.col(pcol).isin(wanted))
    return backup_full({table_name: subset}, root, backup_id or new_backup_id("part"), {table_name: sort_key})


def backup_incremental(
    tables: Mapping[str, Table | DataFrame],
    root: str,
    base_id: str,
    backup_id: str | None = None,
    sort_keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Store only partitions that are new or changed since backup ``base_id``.

    Each table's current fingerprints are joined with the base manifest (one row per partition on
    both sides). Unchanged partitions refer to the backup that already holds them; partitions in
    the base but gone from the table are listed with status ``dropped``. A missing base, or a table
    whose columns differ from the base's definition, fails before anything is written.
    """
    spark = _spark_of(tables)
    base = read_manifest(spark, root, base_id)
    for name, t in tables.items():
        _, schema, _, _ = _source(t)
        base_def = stored_definition(spark, root, base_id, name)
        if [f.name for f in base_def.schema.fields] != schema.fieldNames():
            raise ValueError(f"table {name} changed columns since backup {base_id}; take a full backup")
    backup_id = backup_id or new_backup_id("incr")
    path = backup_path(root, backup_id)
    if fs.exists(spark, path):
        raise FileExistsError(f"backup {backup_id} already exists under {root}")
    parts = []
    for name, t in tables.items():
        sigs = _signatures_before_read(t)
        df, schema, pcol, sort_key = _source(t)
        if sort_keys and name in sort_keys:
            sort_key = tuple(sort_keys[name])
        columns = [c for c in schema.fieldNames() if c != pcol]
        if sigs is None:
            now = _fingerprints(df, pcol, columns).alias("n")
        else:
            # Partitions whose files are exactly those the base saw keep the base's fingerprints;
            # only the others are read and hashed.
            base_sigs = _load_signatures(spark, root, base_id, name)
            same = sorted(p for p, sig in sigs.items() if base_sigs.get(p) == sig)
            fresh_ps = sorted(set(sigs) - set(same))
            reused = (
                read_manifest(spark, root, base_id)
                .filter((F.col("table_name") == name) & (F.col("status") == "live") & F.col("p").isin(same))
                .select(F.col("p").cast("int").alias("p"), "row_count", "hash_sum")
            )
            if fresh_ps:
                reused = reused.unionByName(_fingerprints(t.read(fresh_ps), pcol, columns))
            now = reused.alias("n")
            _save_signatures(spark, path, name, sigs)
        prev = base.filter((F.col("table_name") == name) & (F.col("status") == "live")).select(
            F.col("p").alias("bp"), F.col("row_count").alias("b_rows"), F.col("hash_sum").alias("b_sum"), F.col("stored_in").alias("b_in")
        )
        cmp = now.join(prev, now["p"].eqNullSafe(prev["bp"]), "full_outer").cache()
        changed = (
            F.col("b_rows").isNull()
            | (F.col("row_count") != F.col("b_rows"))
            | (checksum_hex(F.col("hash_sum")) != checksum_hex(F.col("b_sum")))
        )
        cmp = cmp.withColumn("_changed", F.col("row_count").isNotNull() & changed)
        if pcol is None:
            write_all = cmp.filter("_changed").limit(1).count() > 0
            data = df if write_all else df.limit(0)
        else:
            to_write = [int(r[0]) for r in cmp.filter("_changed").select("p").collect()]
            data = df.filter(F.col(pcol).isin(to_write)) if to_write else df.limit(0)
        write_table(data, f"{path}/{name}", pcol, sort_key, schema=schema)
        live = cmp.filter(F.col("row_count").isNotNull())
        parts.append(
            _manifest_rows(
                live,
                backup_id,
                base_id,
                name,
                F.when(F.col("_changed"), F.lit(backup_id)).otherwise(F.col("b_in")),
                F.col("_changed"),
            )
        )
        dropped = cmp.filter(F.col("row_count").isNull()).select(
            F.lit(backup_id).alias("backup_id"),
            F.lit(base_id).alias("base_backup_id"),
            F.lit(name).alias("table_name"),
            F.col("bp").cast("int").alias("p"),
            F.lit(0).cast("bigint").alias("row_count"),
            F.lit(None).cast(T.DecimalType(38, 0)).alias("hash_sum"),
            F.lit(None).cast("string").alias("checksum"),
            F.lit(None).cast("string").alias("stored_in"),
            F.lit(False).alias("written"),
            F.lit("dropped").alias("status"),
        )
        parts.append(dropped)
    manifest = parts[0]
    for m in parts[1:]:
        manifest = manifest.unionByName(m)
    return _finish(spark, root, backup_id, manifest, base_id)


def read_backup(spark: SparkSession, root: str, backup_id: str, table_name: str, partitions: Iterable[int] | None = None) -> DataFrame:
    """Rows of ``table_name`` as of backup ``backup_id``, gathered from the backups that hold them.

    Only partition folders are listed in the scan, so a restore of a few days reads only those.
    """
    manifest = read_manifest(spark, root, backup_id)
    rows = manifest.filter((F.col("table_name") == table_name) & (F.col("status") == "live"))
    if partitions is not None:
        wanted = sorted({int(p) for p in partitions})
        rows = rows.filter(F.col("p").isin(wanted))
    holders = rows.select("p", "stored_in").collect()
    definition = stored_definition(spark, root, backup_id, table_name)
    frames = []
    by_holder: dict[str, list[int | None]] = {}
    for r in holders:
        by_holder.setdefault(r["stored_in"], []).append(r["p"])
    for holder, ps in sorted(by_holder.items()):
        stored = Table(spark, f"{backup_path(root, holder)}/{table_name}", definition.schema, definition.partition_col, definition.sort_key)
        frames.append(stored.read(None if definition.partition_col is None else ps))
    if not frames:
        return spark.createDataFrame([], definition.schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _correct_manifest(spark: SparkSession, root: str, backup_id: str, table_name: str, holder: str, fixes: DataFrame) -> None:
    """Give partitions that ``holder`` stores their new figures (``fixes``) in the manifest of ``backup_id``.

    The corrected manifest is a new folder; rewriting the marker that names it is the only switch.
    """
    mine = (F.col("table_name") == table_name) & (F.col("stored_in") == holder) & F.col("p").eqNullSafe(F.col("of_p"))
    manifest = read_manifest(spark, root, backup_id)
    if manifest.join(F.broadcast(fixes), mine, "left_semi").isEmpty():
        return
    new = {"row_count": "new_rows", "hash_sum": "new_sum", "checksum": "new_checksum"}
    joined = manifest.join(F.broadcast(fixes), mine, "left").filter("new_rows IS NULL OR new_rows > 0")
    corrected = joined.select(*[F.coalesce(new[c], c).alias(c) if c in new else F.col(c) for c in manifest.columns])
    path, folder = backup_path(root, backup_id), f"{MANIFEST_DIR}-{uuid.uuid4().hex}"
    corrected.coalesce(1).write.parquet(f"{path}/{folder}")
    # An increment may no longer take these partitions for unchanged by their files alone.
    changed = {r["of_p"] for r in fixes.collect()}
    signatures = _load_signatures(spark, root, backup_id, table_name)
    if changed & set(signatures):
        _save_signatures(spark, path, table_name, {p: sig for p, sig in signatures.items() if p not in changed})
    marker = json.loads(fs.read_text(spark, f"{path}/{COMPLETE_MARKER}"))
    fs.write_text(spark, f"{path}/{COMPLETE_MARKER}", json.dumps({**marker, "manifest": folder}))


def _figures_without(rows: DataFrame, partition_col: str | None, columns: Sequence[str], kept: Column) -> dict:
    """Per partition its ``checksum_before``, and ``row_count``, ``hash_sum`` and ``checksum`` of the rows to keep.

    Each row is hashed once, as the hash sums of kept and other rows add up. Without kept rows the last two are null.
    """
    p = F.lit(None).cast("int") if partition_col is None else F.col(partition_col).cast("int")
    parts = fingerprint_sums(rows.withColumns({"_p": p, "_kept": kept}), ("_p", "_kept"), columns)
    left = F.sum(F.when(F.col("_kept"), F.col("hash_sum")))
    figures = parts.groupBy(F.col("_p").alias("p")).agg(
        checksum_hex(F.sum("hash_sum")).alias("checksum_before"),
        F.sum(F.when(F.col("_kept"), F.col("rows")).otherwise(0)).alias("row_count"),
        left.alias("hash_sum"),
        F.when(left.isNotNull(), checksum_hex(left)).alias("checksum"),
    )
    return {r["p"]: r for r in figures.collect()}


def erase_from_backups(spark: SparkSession, root: str, table_name: str, pred: Column) -> DataFrame:
    """Delete rows where ``pred`` is true from ``table_name`` in every complete backup under ``root``.

    Each stored partition is rewritten once, and all manifests that refer to it get its new figures, so whole
    chains stay restorable. A partition that does not match its manifest is refused, so damage is never
    covered up. Manifests are corrected first: a rerun after a crash finds the rows still there and repeats
    both steps. Returns stored_in, p, rows_before and rows_erased.
    """
    report = spark.createDataFrame([], "stored_in string, p int, rows_before bigint, rows_erased bigint")
    backups = [b for b in fs.list_names(spark, root, dirs_only=True) if is_complete(spark, root, b)]
    for holder in backups:
        if not Table.is_table(spark, f"{backup_path(root, holder)}/{table_name}"):
            continue
        stored = stored_definition(spark, root, holder, table_name)
        pcol, kept = stored.partition_col, ~F.coalesce(pred, F.lit(False))
        key = F.lit(None).cast("int") if pcol is None else F.col(pcol)
        hit = [r[0] for r in stored.read().filter(~kept).select(key).distinct().collect()]
        if hit:
            rows = stored.read(None if pcol is None else hit)
            found = _figures_without(rows, pcol, stored.data_columns, kept)
            listed = read_manifest(spark, root, holder).filter((F.col("table_name") == table_name) & (F.col("stored_in") == holder))
            known = {r["p"]: r["checksum"] for r in listed.collect()}
            bad = [p for p in hit if known.get(p) not in {found[p]["checksum_before"], found[p]["checksum"]}]
            if bad:
                raise ValueError(f"backup {holder} does not match its manifest in {len(bad)} partitions, such as {bad[:20]}")
            figures = [(p, found[p]["row_count"], found[p]["hash_sum"], found[p]["checksum"]) for p in hit]
            fixes = spark.createDataFrame(figures, "of_p int, new_rows bigint, new_sum decimal(38,0), new_checksum string")
            for backup_id in backups:
                _correct_manifest(spark, root, backup_id, table_name, holder, fixes)
        report = report.unionByName(erase_rows(stored, pred).withColumn("stored_in", F.lit(holder)))
    return report


def mismatches(restored: DataFrame, manifest: DataFrame, table_name: str, partition_col: str | None, columns: Sequence[str], partitions: Iterable[int] | None = None) -> list:
    """All partitions whose restored count or checksum differ from the manifest (empty when all agree)."""
    want = manifest.filter((F.col("table_name") == table_name) & (F.col("status") == "live"))
    if partitions is not None:
        want = want.filter(F.col("p").isin(sorted({int(p) for p in partitions})))
    want = want.select(F.col("p").alias("wp"), F.col("row_count").alias("w_rows"), F.col("checksum").alias("w_sum"))
    got = _fingerprints(restored, partition_col, columns).select(
        "p", "row_count", checksum_hex(F.col("hash_sum")).alias("checksum")
    )
    j = got.join(want, got["p"].eqNullSafe(want["wp"]), "full_outer")
    bad = j.filter(
        ~F.coalesce(F.col("row_count"), F.lit(0)).eqNullSafe(F.coalesce(F.col("w_rows"), F.lit(0)))
        | ~F.col("checksum").eqNullSafe(F.col("w_sum"))
    )
    return bad.select(F.coalesce("p", "wp").alias("p"), "row_count", "w_rows").collect()


def restore_definition(spark: SparkSession, root: str, backup_id: str, table_name: str, location: str) -> Table:
    """New empty table at ``location`` with the columns, defaults and layout of the backed-up table."""
    stored = stored_definition(spark, root, backup_id, table_name)
    return Table.create(spark, location, stored.schema, stored.partition_col, stored.sort_key, stored.properties)


def restore(spark: SparkSession, root: str, backup_id: str, table_name: str, location: str) -> Table:
    """Restore ``table_name`` into a new table at ``location``, created from the stored definition.

    The rows are staged inside the new table and their fingerprints checked against the manifest
    before any partition becomes visible; on a mismatch the staging is removed, the table stays
    empty and the call raises.
    """
    dst = restore_definition(spark, root, backup_id, table_name, location)
    rows = read_backup(spark, root, backup_id, table_name)
    if dst.partition_col is None:
        dst.overwrite(rows)
        bad = mismatches(dst.read(), read_manifest(spark, root, backup_id), table_name, None, dst.data_columns)
        if bad:
            dst.overwrite(rows.limit(0))
            raise ValueError(f"restored {table_name} differs from the manifest: {bad}")
        return dst
    staging = dst.stage(rows, None, cluster=not has_few_files(rows))
    bad = mismatches(dst.read_staged(staging), read_manifest(spark, root, backup_id), table_name, dst.partition_col, dst.data_columns)
    if bad:
        dst.discard(staging)
        raise ValueError(f"restored {table_name} differs from the manifest in {len(bad)} partitions, such as {bad[:20]}")
    dst.publish(staging)
    return dst


def restore_partitions(
    spark: SparkSession,
    root: str,
    backup_id: str,
    table_name: str,
    dst: Table,
    partitions: Iterable[int],
    mode: str = "replace",
    op_id: str | None = None,
) -> list[int]:
    """Restore chosen partitions of a backup onto the live table ``dst``.

    ``replace`` (default) makes each partition hold exactly the backup's rows, so a rerun changes
    nothing; ``append`` adds the backup's rows to what is there (reruns duplicate); ``error``
    refuses partitions that already hold rows. Returns the partitions restored.
    """
    wanted = sorted({int(p) for p in partitions})
    rows = read_backup(spark, root, backup_id, table_name, wanted)
    if mode == "replace":
        return dst.replace_partitions(rows, wanted, op_id)
    if mode == "error":
        busy = sorted(set(wanted) & set(dst.partitions()))
        if busy:
            raise FileExistsError(f"partitions {busy} are not empty")
        dst.append(rows)
        return wanted
    if mode == "append":
        dst.append(rows)
        return wanted
    raise ValueError("mode must be replace, append or error")


def restore_staged(
    spark: SparkSession,
    root: str,
    backup_id: str,
    table_name: str,
    dst: Table,
    partitions: Iterable[int],
) -> list[int]:
    """Restore partitions into a staging table, verify them, then publish them onto ``dst``.

    The staging table has ``dst``'s definition and lives in a fresh folder under ``dst``'s own
    staging area, invisible to readers of ``dst``. Only partitions whose staged count and checksum
    equal the manifest's are published (each by a folder swap, so readers never see half a
    partition); the staging table is removed afterwards. Returns the published partitions.
    """
    wanted = sorted({int(p) for p in partitions})
    staging_location = f"{dst.location}/{STAGING_DIR}/restore-{uuid.uuid4().hex}"
    staging = Table.create(spark, staging_location, dst.schema, dst.partition_col, dst.sort_key, dst.properties)
    rows = read_backup(spark, root, backup_id, table_name, wanted)
    staging.append(rows, cluster=True)
    manifest = read_manifest(spark, root, backup_id)
    bad = {int(r["p"]) for r in mismatches(staging.read(), manifest, table_name, dst.partition_col, dst.data_columns, wanted)}
    good = [p for p in wanted if p not in bad]
    dst.replace_partitions(staging.read(good), good)
    fs.delete(spark, staging_location)
    if bad:
        raise ValueError(f"staged partitions {sorted(bad)} differ from the backup and were not published")
    return good


def restore_resharded(
    spark: SparkSession,
    root: str,
    backup_id: str,
    table_name: str,
    locations: Sequence[str],
    shard_columns: Sequence[str],
) -> list[Table]:
    """Restore a backup onto ``len(locations)`` shards, each row on exactly one shard.

    Rows are routed by a hash of their values, so the split is repeatable. The backup's rows are
    checked against the manifest before anything is written, and per partition the fingerprint
    sums of all shards together must equal the manifest afterwards (hash sums of disjoint parts
    add up); otherwise the call raises.
    """
    from sparkmirror.sources.sinks import sharded_write

    definition = stored_definition(spark, root, backup_id, table_name)
    rows = read_backup(spark, root, backup_id, table_name)
    manifest = read_manifest(spark, root, backup_id)
    bad = mismatches(rows, manifest, table_name, definition.partition_col, definition.data_columns)
    if bad:
        raise ValueError(f"backup {backup_id} does not match its manifest in {len(bad)} partitions, such as {bad[:20]}")
    tables = sharded_write(rows, locations, shard_columns, definition.sort_key)
    union = tables[0].read()
    for t in tables[1:]:
        union = union.unionByName(t.read())
    bad = mismatches(union, manifest, table_name, definition.partition_col, definition.data_columns)
    if bad:
        raise ValueError(f"shards at {list(locations)} differ from backup {backup_id} in {len(bad)} partitions, such as {bad[:20]}")
    return tables
