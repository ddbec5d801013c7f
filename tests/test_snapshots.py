"""Backups and restores: manifests against reference SQL, exact round trips, reruns and tampering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import normalized
from sparkmirror.operators import backup_chain, maintain, reconcile, snapshots
from sparkmirror.sources import fs, workspace
from sparkmirror.sources.catalog import read_events
from sparkmirror.sources.schemas import EVENT_SORT_KEY
from sparkmirror.sources.tables import write_table


def test_incremental_refuses_missing_base(spark, small_dir):
    root = workspace.new_folder(spark, "t-nobase")
    with pytest.raises(FileNotFoundError):
        snapshots.backup_incremental({"events": read_events(spark, small_dir)}, root, "absent", "b1")
    assert not fs.exists(spark, f"{root}/b1")


def test_restore_refuses_tampered_backup_and_leaves_target_empty(spark, small_dir):
    root = workspace.new_folder(spark, "t-tamper")
    events = read_events(spark, small_dir)
    snapshots.backup_full({"events": events}, root, "b0", {"events": EVENT_SORT_KEY})
    day = sorted(r.p for r in events.select("p").distinct().collect())[-1]
    victim = fs.list_files(spark, f"{root}/b0/events/p={day}", ".parquet")[0]
    fs.delete(spark, victim)
    with pytest.raises(ValueError):
        snapshots.restore(spark, root, "b0", "events", f"{root}/restored")
    from sparkmirror.sources.tables import Table

    assert Table.open(spark, f"{root}/restored").partitions() == []


def test_incomplete_backup_is_not_restorable(spark, small_dir):
    root = workspace.new_folder(spark, "t-incomplete")
    snapshots.backup_full({"events": read_events(spark, small_dir)}, root, "b0")
    fs.delete(spark, f"{root}/b0/{snapshots.COMPLETE_MARKER}")
    with pytest.raises(FileNotFoundError):
        snapshots.read_backup(spark, root, "b0", "events")


def test_profile_table_round_trip(spark, small_dir):
    root = workspace.new_folder(spark, "t-profile")
    from sparkmirror.sources.catalog import read_source

    prof = read_source(spark, small_dir, "profile_versions")
    snapshots.backup_full({"users_profile": prof}, root, "b0")
    t = snapshots.restore(spark, root, "b0", "users_profile", f"{root}/restored")
    assert t.read().exceptAll(prof).count() == 0 and prof.exceptAll(t.read()).count() == 0


def test_increment_of_a_live_table_hashes_only_days_whose_files_changed(spark, small_dir, monkeypatch):
    from sparkmirror.sources.tables import write_table

    root = workspace.new_folder(spark, "t-incr-files")
    events = read_events(spark, small_dir)
    live = write_table(events, f"{root}/live", "p", EVENT_SORT_KEY)
    snapshots.backup_full({"events": live}, root, "base")
    days = live.partitions()
    day = live.read().groupBy("p").count().orderBy(F.col("count").desc(), "p").first()["p"]
    # Remove the rows at one day's earliest event time; every other day keeps its files.
    rows = live.read([day])
    first = rows.agg(F.min("event_time")).first()[0]
    live.replace_partitions(rows.filter(F.col("event_time") != F.lit(first)), [day])

    read_paths = []
    real = snapshots._fingerprints

    def recording(df, pcol, columns):
        read_paths.extend(df.inputFiles())
        return real(df, pcol, columns)

    monkeypatch.setattr(snapshots, "_fingerprints", recording)
    manifest = snapshots.backup_incremental({"events": live}, root, "base", "incr")
    assert read_paths and all(f"/p={day}/" in p for p in read_paths)
    written = {r.p: r.written for r in manifest.filter("status = 'live'").collect()}
    assert written == {p: p == day for p in days}
    counts = {r.p: r.row_count for r in manifest.filter("status = 'live'").collect()}
    assert counts == {r.p: r["count"] for r in live.read().groupBy("p").count().collect()}


def test_increment_after_compaction_stores_no_partition(spark, small_dir):
    from sparkmirror.operators import maintain
    from sparkmirror.sources.tables import write_table

    root = workspace.new_folder(spark, "t-incr-compact")
    events = read_events(spark, small_dir)
    live = write_table(events, f"{root}/live", "p", EVENT_SORT_KEY)
    # Append the rows a second time in small pieces so compaction has files to merge.
    for piece in events.randomSplit([1.0, 1.0, 1.0], seed=7):
        live.append(piece)
    snapshots.backup_full({"events": live}, root, "base")
    before = {r.p: r["count"] for r in live.read().groupBy("p").count().collect()}
    compacted = maintain.compact(live)
    assert compacted
    manifest = snapshots.backup_incremental({"events": live}, root, "base", "after-compact")
    assert manifest.filter("written").count() == 0
    assert fs.list_names(spark, f"{root}/after-compact/events", dirs_only=True) == []
    counts = {r.p: r.row_count for r in manifest.filter("status = 'live'").collect()}
    assert counts == before


def test_extended_chain_equals_one_pass_and_restores_any_day(spark, small_dir):
    events = read_events(spark, small_dir)
    whole, grown = workspace.new_folder(spark, "t-whole"), workspace.new_folder(spark, "t-grown")
    one_pass = backup_chain.back_up_days(events, whole)
    for cut in ("2024-01-20", "2024-02-10", "2030-01-01", "2030-01-01"):
        steps = backup_chain.back_up_days(events.filter(F.to_date("ingested_at") < F.lit(cut)), grown)
    assert normalized(steps.collect()) == normalized(one_pass.collect())
    days = sorted(r[0] for r in steps.select("backup_day").distinct().collect())
    for day in (days[0], days[len(days) // 2], days[-1]):
        want = events.filter(F.to_date("ingested_at") <= F.lit(day))
        got = backup_chain.restore_day(spark, grown, day, f"{grown}/restored-{day}").read()
        assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())


def test_restore_refuses_a_damaged_chain(spark, small_dir):
    root = workspace.new_folder(spark, "t-damaged")
    manifest = backup_chain.back_up_days(read_events(spark, small_dir), root)
    last = manifest.agg(F.max("backup_day")).first()[0]
    stored = manifest.filter(F.col("backup_day") == F.lit(last)).first()
    folder = f"{root}/data/backup_day={stored.stored_in}/p={stored.p}"
    spark.read.parquet(folder).limit(1).write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match=str(stored.p)):
        backup_chain.restore_day(spark, root, last, f"{root}/restored")


def test_erasure_corrects_a_whole_chain(spark, small_dir):
    root = workspace.new_folder(spark, "t-erase")
    events = read_events(spark, small_dir)
    early = F.col("ingested_at") < F.lit("2024-02-01")
    snapshots.backup_full({"events": events.filter(early)}, root, "full")
    snapshots.backup_incremental({"events": events}, root, "full", "incr")
    day = events.agg(F.min("p")).first()[0]
    chosen = (F.col("user_id") % 50 == 0) | (F.col("p") == day)
    erased = snapshots.erase_from_backups(spark, root, "events", chosen)
    assert erased.agg(F.sum("rows_erased")).first()[0] > 0
    assert snapshots.erase_from_backups(spark, root, "events", chosen).filter("rows_erased > 0").isEmpty()
    for backup, rows in (("full", events.filter(early)), ("incr", events)):
        restored = snapshots.restore(spark, root, backup, "events", f"{root}-{backup}")
        want = rows.filter(~chosen)
        assert day not in restored.partitions()
        assert normalized(restored.read().select(*want.columns).collect()) == normalized(want.collect())


def test_erasure_refuses_a_damaged_backup(spark, small_dir):
    root = workspace.new_folder(spark, "t-erase-damaged")
    events = read_events(spark, small_dir)
    snapshots.backup_full({"events": events}, root, "full")
    day = events.agg(F.min("p")).first()[0]
    folder = f"{root}/full/events/p={day}"
    spark.read.parquet(folder).limit(1).write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match=str(day)):
        snapshots.erase_from_backups(spark, root, "events", F.col("p") == day)


def test_backup_copies_a_clustered_table_file_by_file(spark, small_dir, monkeypatch):
    root = workspace.new_folder(spark, "t-by-file")
    live = write_table(read_events(spark, small_dir), f"{root}/live", "p", EVENT_SORT_KEY)
    monkeypatch.setattr(type(live.read()), "repartitionByRange", lambda *a: pytest.fail("rows were clustered again"))
    snapshots.backup_full({"events": live}, root, "b0")
    assert reconcile.partition_fingerprint(snapshots.read_backup(spark, root, "b0", "events")).exceptAll(reconcile.partition_fingerprint(live.read())).isEmpty()


def test_copies_of_a_clustered_table_need_no_new_clustering(spark, small_dir, monkeypatch):
    root = workspace.new_folder(spark, "t-copies")
    events = read_events(spark, small_dir)
    live = write_table(events, f"{root}/live", "p", EVENT_SORT_KEY)
    hashed = []
    sums = snapshots.fingerprint_sums
    monkeypatch.setattr(snapshots, "fingerprint_sums", lambda *a: hashed.append(a) or sums(*a))
    monkeypatch.setattr(type(events), "repartitionByRange", lambda *a: pytest.fail("rows were clustered again"))

    snapshots.backup_full({"events": live}, f"{root}/backups", "b0")
    hashed.clear()
    chosen = F.col("user_id") % 5 == 0
    snapshots.erase_from_backups(spark, f"{root}/backups", "events", chosen)
    assert len(hashed) == 1
    maintain.erase_rows(live, chosen)
    restored = snapshots.restore(spark, f"{root}/backups", "b0", "events", f"{root}/restored")
    want = reconcile.partition_fingerprint(events.filter(~chosen)).collect()
    for table in (live, restored):
        assert sorted(reconcile.partition_fingerprint(table.read()).collect()) == sorted(want)
