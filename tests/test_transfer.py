"""Fetch, attach, refresh and repair of partitions; final-version profile comparison; drifted shards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, normalized
from sparkmirror.operators import reconcile, transfer
from sparkmirror.plans import io as IO
from sparkmirror.plans import reconcile as R
from sparkmirror.plans import transfer as P
from sparkmirror.sources import fs, workspace
from sparkmirror.sources.catalog import read_events
from sparkmirror.sources.federated import union_drifted
from sparkmirror.sources.tables import Table

CASES = [
    (P.fetch_partition_to_staging, P.FETCH_PARTITION_TO_STAGING_SQL),
    (P.attach_staged_partition, P.ATTACH_STAGED_PARTITION_SQL),
    (P.refresh_partitions, P.REFRESH_PARTITIONS_SQL),
    (P.repair_and_verify, P.REPAIR_AND_VERIFY_SQL),
    (IO.drifted_shard_union, IO.DRIFTED_SHARD_UNION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def _setup(spark, folder, name):
    root = workspace.new_folder(spark, name)
    return read_events(spark, folder), R.replica_table(spark, folder, root)


def test_second_fetch_fails_and_keeps_first_staging(spark, small_dir):
    src, dst = _setup(spark, small_dir, "t-fetch")
    live = normalized(dst.read().groupBy("p").count().collect())
    day = sorted(r.p for r in src.select("p").distinct().collect())[3]
    folder = transfer.fetch_partitions(src, dst, [day])
    with pytest.raises(FileExistsError):
        transfer.fetch_partitions(src, dst, [day])
    assert transfer.staged(dst) == {day: folder}
    assert normalized(dst.read().groupBy("p").count().collect()) == live
    assert transfer.read_fetch(dst, folder).count() == src.filter(F.col("p") == day).count()


def test_attach_refuses_tampered_staging(spark, small_dir):
    src, dst = _setup(spark, small_dir, "t-tamper-attach")
    day = sorted(r.p for r in src.select("p").distinct().collect())[3]
    folder = transfer.fetch_partitions(src, dst, [day])
    before = dst.read([day]).count()
    victim = fs.list_files(spark, f"{folder}/p={day}", ".parquet")[0]
    fs.delete(spark, victim)
    with pytest.raises(ValueError):
        transfer.attach_partitions(dst, [day])
    assert dst.read([day]).count() == before
    assert day in transfer.staged(dst)


def test_refresh_after_crash_converges_and_rerun_is_empty(spark, small_dir):
    src, dst = _setup(spark, small_dir, "t-refresh")
    # A crash after a fetch (staged, never attached) and one in the middle of another fetch.
    day = sorted(r.p for r in src.select("p").distinct().collect())[0]
    transfer.fetch_partitions(src, dst, [day])
    fs.mkdirs(spark, f"{dst.location}/{transfer.DETACHED_DIR}/{transfer.FETCH_PREFIX}interrupted")
    out = transfer.refresh_partitions(src, dst)
    assert out.filter("status = 'refreshed'").count() > 0
    assert reconcile.verify_consistency(src, dst.read()).filter("status != 'match'").count() == 0
    assert fs.list_names(spark, f"{dst.location}/{transfer.DETACHED_DIR}", dirs_only=True) == []
    assert transfer.refresh_partitions(src, dst).count() == 0
    again = transfer.refresh_partitions(src, dst, [day])
    assert [tuple(r) for r in again.select("status").collect()] == [("unchanged",)]


def test_verify_final_ignores_stale_versions_and_sees_content(spark):
    cols = "user_id bigint, app_id string, country string, version bigint"
    # Made-up profiles: key 1 has a stale version only on side a; key 17 differs in country.
    a = spark.createDataFrame([(1, "g", "US", 1), (1, "g", "DE", 2), (17, "g", "US", 1), (2, "g", "FR", 3)], cols)
    b = spark.createDataFrame([(1, "g", "DE", 2), (17, "g", "CA", 1), (2, "g", "FR", 3)], cols)
    got = {r.bucket: (r.keys_a, r.keys_b, r.status) for r in reconcile.verify_final(a, b, ["app_id", "user_id"], "version", ["user_id", "app_id", "country", "version"]).collect()}
    assert got == {1: (2, 2, "content_diff"), 2: (1, 1, "match")}


def test_drifted_union_rejects_type_clash(spark, small_dir):
    root = workspace.new_folder(spark, "t-drift")
    from sparkmirror.sources.schemas import EVENT_SCHEMA, with_partition

    one = Table.create(spark, f"{root}/a", with_partition(EVENT_SCHEMA), "p")
    two = Table.create(spark, f"{root}/b", with_partition(EVENT_SCHEMA), "p")
    one.add_column("is_test", "smallint", 0)
    two.add_column("is_test", "string", "no")
    with pytest.raises(TypeError):
        union_drifted({1: one, 2: two}, exclude=("p",))


def test_refresh_of_explicit_days_leaves_matches_and_empties_days_the_source_lacks(spark, small_dir):
    src, dst = _setup(spark, small_dir, "t-refresh-explicit")
    status = {r.p: r.status for r in reconcile.verify_consistency(src, dst.read()).collect()}
    matching = sorted(p for p, s in status.items() if s == "match")
    keep, gone = matching[0], matching[-1]
    nowhere = max(status) + 1000
    held = {r.p: r["count"] for r in dst.read([keep, gone]).groupBy("p").count().collect()}
    # The source no longer holds ``gone``; ``nowhere`` is on neither side.
    source = src.filter(F.col("p") != gone)
    out = {r.p: (r.rows_before, r.rows_after, r.status) for r in transfer.refresh_partitions(source, dst, [keep, gone, nowhere]).collect()}
    assert out == {
        keep: (held[keep], held[keep], "unchanged"),
        gone: (held[gone], 0, "refreshed"),
        nowhere: (0, 0, "unchanged"),
    }
    assert dst.read([gone]).count() == 0
    assert gone not in dst.partitions()
    rest = reconcile.verify_consistency(source, dst.read()).filter("status != 'match'")
    assert {r.p for r in rest.collect()} <= {p for p, s in status.items() if s != "match"}


def test_attaching_one_day_leaves_the_others_of_the_fetch_staged(spark, small_dir):
    src, dst = _setup(spark, small_dir, "t-attach-one")
    one, other = sorted(r.p for r in src.select("p").distinct().collect())[3:5]
    kept = normalized(dst.read([other]).collect())
    folder = transfer.fetch_partitions(src, dst, [one, other])
    assert transfer.attach_partitions(dst, [one]) == [one]
    assert transfer.staged(dst) == {other: folder}
    assert normalized(dst.read([other]).collect()) == kept
    assert transfer.attach_partitions(dst) == [other]
    assert transfer.staged(dst) == {}
