"""Maintenance jobs: results against reference SQL, and which files each job touches."""

from __future__ import annotations

import json

import os

import pytest
from pyspark.sql import functions as F

from comparing import assert_same
from sparkmirror.operators import maintain
from sparkmirror.plans import maintain as M
from sparkmirror.sources import workspace

CASES = [
    (M.update_where, M.UPDATE_WHERE_SQL),
    (M.delete_where, M.DELETE_WHERE_SQL),
    (M.compact_table, M.COMPACT_TABLE_SQL),
    (M.add_column_default, M.ADD_COLUMN_DEFAULT_SQL),
    (M.drop_day_partition, M.DROP_DAY_PARTITION_SQL),
    (M.expire_ttl, M.EXPIRE_TTL_SQL),
    (M.insert_rows_with_defaults, M.INSERT_ROWS_WITH_DEFAULTS_SQL),
    (M.publish_subset_table, M.PUBLISH_SUBSET_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def _files(table):
    out = {}
    for p in table.partitions():
        d = table.partition_path(p).replace("file:", "")
        out[p] = sorted(os.listdir(d))
    return out


def test_update_rewrites_only_matching_partitions(spark, small_dir):
    t = M.events_table(spark, small_dir, workspace.new_folder(spark, "t-upd"))
    before = _files(t)
    pred = F.col("user_id") % 1000 == 0
    hit = set(maintain.matching_partitions(t, pred))
    assert hit and hit != set(before)
    rewritten = set(maintain.update_where(t, {"country": F.lit("CA")}, pred))
    after = _files(t)
    assert rewritten == hit
    for p in before:
        if p not in hit:
            assert after[p] == before[p]
    assert t.read().filter(pred & (F.col("country") != "CA")).count() == 0


def test_update_rejects_partition_source(spark, small_dir):
    t = M.events_table(spark, small_dir, workspace.new_folder(spark, "t-upd2"))
    with pytest.raises(ValueError):
        maintain.update_where(t, {"event_time": F.current_timestamp()}, F.lit(True))


def test_delete_removes_emptied_partition_and_null_predicate_keeps(spark, small_dir):
    t = M.events_table(spark, small_dir, workspace.new_folder(spark, "t-del"))
    victim = t.partitions()[0]
    n = t.read().count()
    victim_rows = t.read([victim]).count()
    maintain.delete_where(t, F.when(F.col("p") == victim, F.lit(True)))
    assert victim not in t.partitions()
    maintain.delete_where(t, F.lit(None).cast("boolean"))
    assert t.read().count() == n - victim_rows


def test_compaction_keeps_fingerprint(spark, small_dir):
    from sparkmirror.operators.reconcile import partition_fingerprint

    t = M.events_table(spark, small_dir, workspace.new_folder(spark, "t-cmp"), cluster=False)
    before = sorted(partition_fingerprint(t.read()).collect())
    files_before = sum(len(v) for v in _files(t).values())
    maintain.compact(t)
    assert sorted(partition_fingerprint(t.read()).collect()) == before
    assert sum(len(v) for v in _files(t).values()) <= files_before


def test_staged_rewrite_resumes_without_recompute(spark, small_dir):
    t = M.events_table(spark, small_dir, workspace.new_folder(spark, "t-resume"))
    p = t.partitions()[0]
    original = sorted(r.user_id for r in t.read([p]).collect())
    rows = t.read([p]).withColumn("user_id", F.col("user_id") + 1)
    n = rows.count()
    staging = t._new_staging("bump")
    t._write(rows, staging, "overwrite", True)
    from sparkmirror.sources import fs

    fs.write_text(spark, f"{staging}/_READY", json.dumps({"partitions": [p], "staged": [p]}))
    # A rerun with the same operation id publishes the staged result instead of adding 1 again.
    t.replace_partitions(t.read([p]).withColumn("user_id", F.col("user_id") + 1), [p], op_id="bump")
    assert t.read([p]).count() == n
    assert sorted(r.user_id for r in t.read([p]).collect()) == [u + 1 for u in original]
    assert t.recover() == []


def test_file_inventory_totals(spark, small_dir):
    out = M.file_inventory(spark, small_dir).collect()
    n = spark.read.parquet(f"{small_dir}/telemetry.parquet").count()
    assert sum(r.rows for r in out) == n
    assert all(r.files > 0 and r.bytes > 0 for r in out)


def test_publish_interrupted_after_some_moves_recovers_without_loss(spark, small_dir):
    from sparkmirror.sources import fs

    t = M.events_table(spark, small_dir, workspace.new_folder(spark, "t-half-publish"))
    p1, p2 = t.partitions()[:2]
    new = t.read([p1, p2]).withColumn("user_id", F.col("user_id") + 1)
    want = sorted(r.user_id for r in new.collect())
    staging = t.stage(new, [p1, p2])
    # The crash came after the first day's folder was swapped in and before the second's.
    fs.delete(spark, t.partition_path(p1))
    fs.rename(spark, f"{staging}/p={p1}", t.partition_path(p1))
    assert t.recover()
    assert sorted(r.user_id for r in t.read([p1, p2]).collect()) == want


def test_recovery_keeps_rows_added_after_the_rewrite_was_staged(spark, small_dir):
    t = M.events_table(spark, small_dir, workspace.new_folder(spark, "t-late-insert"))
    p1, p2 = t.partitions()[:2]
    t.stage(t.read([p1, p2]).withColumn("user_id", F.lit(5).cast("bigint")), [p1, p2], op_id="five")
    before = t.read([p1]).count()
    t.append(t.read([p1]).limit(1))
    assert t.recover()
    assert t.read([p1]).count() == before + 1 and t.read([p1]).filter("user_id != 5").count() > 0
    assert t.read([p2]).filter("user_id != 5").count() == 0
    # A rerun under the same name starts from the rows there now.
    t.stage(t.read([p1]).withColumn("user_id", F.lit(6).cast("bigint")), [p1], op_id="six")
    t.append(t.read([p1]).limit(1))
    t.replace_partitions(t.read([p1]).withColumn("user_id", F.lit(6).cast("bigint")), [p1], op_id="six")
    assert t.read([p1]).count() == before + 2 == t.read([p1]).filter("user_id = 6").count()
