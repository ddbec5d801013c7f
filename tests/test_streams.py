"""Streaming jobs: results against reference SQL, outages, restarts, replayed files and split runs."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from comparing import assert_same, normalized
from sparkmirror.operators import reports
from sparkmirror.plans import streams as P
from sparkmirror.sources import workspace
from sparkmirror.sources.catalog import read_source
from sparkmirror.sources.schemas import PROFILE_COLUMNS, QUERY_LOG_SCHEMA, TELEMETRY_SCHEMA, with_partition
from sparkmirror.sources.tables import Table
from sparkmirror.streaming import landing, push

CASES = [
    (P.push_new_events, P.PUSH_NEW_EVENTS_SQL),
    (P.backfill_history, P.BACKFILL_HISTORY_SQL),
    (P.ingest_once, P.INGEST_ONCE_SQL),
    (P.partition_counts_stream, P.PARTITION_COUNTS_STREAM_SQL),
    (P.quota_breach_stream, P.QUOTA_BREACH_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def _landing(spark, df, root, parts):
    """Write ``df`` into a landing folder as ``parts`` files, in order (one per write)."""
    folder = f"{root}/landing"
    for i, piece in enumerate(parts(df)):
        piece.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/part{i}")
    return folder


def test_push_survives_outage_and_restart(spark, small_dir):
    root = workspace.new_folder(spark, "t-push")
    src = read_source(spark, small_dir, "telemetry")
    ext = P._pushed_table(spark, f"{root}/ext")
    folder = _landing(spark, src, root, lambda d: [d])
    stream = spark.readStream.schema(TELEMETRY_SCHEMA).parquet(f"{folder}/*")
    down = push.start_push(stream, ext, f"{root}/ck", P.PUSH_SINCE, P.PUSHED_COLUMNS, available=lambda: False)
    with pytest.raises(StreamingQueryException):
        down.awaitTermination()
    assert ext.read().count() == 0
    for _ in range(2):
        up = push.start_push(stream, ext, f"{root}/ck", P.PUSH_SINCE, P.PUSHED_COLUMNS, available=lambda: True)
        up.awaitTermination()
    want = src.filter(F.col("ingested_at") >= F.lit(P.PUSH_SINCE)).count()
    assert ext.read().count() == want
    hist = P._pushed_table(spark, f"{root}/hist")
    push.backfill(src, hist, P.PUSH_SINCE, P.PUSHED_COLUMNS)
    push.backfill(src, hist, P.PUSH_SINCE, P.PUSHED_COLUMNS)
    both = push.ext_view(ext, hist).drop("p")
    assert both.count() == src.count()
    from sparkmirror.functions.rows import groupable

    assert groupable(both).exceptAll(groupable(src.select(*P.PUSHED_COLUMNS))).count() == 0


def test_ingest_once_ignores_replayed_files(spark, small_dir):
    root = workspace.new_folder(spark, "t-ingest-once")
    src = read_source(spark, small_dir, "telemetry")
    folder = _landing(spark, src, root, lambda d: [d, d.filter(F.col("row_no") < 5)])
    target = Table.create(spark, f"{root}/events", P.TELEMETRY_TABLE_SCHEMA, "p", ("batch_id", "row_no"))
    stream = spark.readStream.schema(TELEMETRY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    landing.start_ingest_once(stream, target, f"{root}/ck").awaitTermination()
    # A second query over the same files (a new checkpoint) sees every key as already landed.
    landing.start_ingest_once(stream, target, f"{root}/ck2").awaitTermination()
    assert target.read().count() == src.select("batch_id", "row_no").distinct().count()


def test_partition_counts_over_split_batches(spark, small_dir):
    root = workspace.new_folder(spark, "t-counts")
    src = read_source(spark, small_dir, "telemetry")
    cut = F.col("ingested_at") < F.lit(P.PUSH_SINCE)
    folder = _landing(spark, src, root, lambda d: [d.filter(cut), d.filter(~cut)])
    target = Table.create(spark, f"{root}/counts", P.COUNTS_SCHEMA, None, ("p",))
    stream = spark.readStream.schema(TELEMETRY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    push.start_partition_counts(stream, target, f"{root}/ck").awaitTermination()
    from sparkmirror.functions.dates import day_partition

    want = src.groupBy(day_partition(F.col("event_time")).alias("p")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("ingested_at").alias("last_ingested_at")
    )
    assert normalized(target.read().collect()) == normalized(want.collect())


@pytest.mark.parametrize("seconds", [None, 7_000, 100_000], ids=["stored-windows", "across-midnight", "over-a-day"])
def test_quota_stream_counts_late_rows_and_repeats_once(spark, small_dir, seconds):
    root = workspace.new_folder(spark, "t-quota")
    log = read_source(spark, small_dir, "query_log")
    rules = read_source(spark, small_dir, "quota_rules")
    if seconds:
        changed = {"duration_s": seconds, "max_queries": 1}
        rules = rules.filter("duration_s = 3600").withColumns({c: F.lit(v).cast(rules.schema[c].dataType) for c, v in changed.items()})
    # The second file repeats some queries and delivers others late, after later windows.
    early = F.col("ts") < F.lit(P.PUSH_SINCE)
    folder = _landing(spark, log, root, lambda d: [d.filter(~early), d.filter(early), d.limit(50)])
    landed = Table.create(spark, f"{root}/q", with_partition(QUERY_LOG_SCHEMA), "p", ("query_id",))
    schema = with_partition(reports.quota_usage(spark.createDataFrame([], QUERY_LOG_SCHEMA), rules).schema)
    usage = Table.create(spark, f"{root}/u", schema, "p", ())
    stream = spark.readStream.schema(QUERY_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    landing.start_quota_watch(stream, rules, landed, usage, f"{root}/ck").awaitTermination()
    got = landing.quota_breaches_now(usage)
    want = reports.quota_audit(log, rules)
    kept = landing.combine_usage(usage.read()).drop("p")
    once = reports.quota_usage(log.dropDuplicates(["query_id"]), rules).select(*kept.columns)
    assert normalized(kept.collect()) == normalized(once.collect()) != []
    assert normalized(got.collect()) == normalized(want.collect())


def test_upsert_keeps_newest_version_against_brute_force(spark, small_dir):
    got = P.upsert_profiles_stream(spark, small_dir)
    raw = pd.read_parquet(f"{small_dir}/profile_versions.parquet")
    raw = raw.assign(_pos=range(len(raw))).sort_values(["app_id", "user_id", "version", "_pos"], kind="stable")
    want = raw.groupby(["app_id", "user_id"], sort=False).tail(1)[list(PROFILE_COLUMNS)]
    assert normalized(got.collect()) == normalized(_python_rows(want))


def _python_rows(frame: pd.DataFrame) -> list[tuple]:
    def py(v):
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        return v.item() if hasattr(v, "item") and not isinstance(v, str) else v

    return [tuple(py(v) for v in row) for row in frame.itertuples(index=False)]


def test_upsert_compaction_keeps_the_view(spark, small_dir):
    root = workspace.new_folder(spark, "t-upsert")
    from sparkmirror.sources.schemas import PROFILE_KEY, PROFILE_SCHEMA

    src = read_source(spark, small_dir, "profile_versions")
    folder = _landing(spark, src, root, lambda d: [d, d.filter(F.col("version") < 3)])
    table = landing.upsert_table(spark, f"{root}/t", PROFILE_SCHEMA)
    stream = spark.readStream.schema(PROFILE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    landing.start_upsert(stream, table, PROFILE_KEY, "version", f"{root}/ck", compact_every=1).awaitTermination()
    view = landing.latest_view(table, PROFILE_KEY, "version").select(*PROFILE_COLUMNS)
    assert table.read().count() == view.count()
    assert view.count() == src.select(*PROFILE_KEY).distinct().count()


def test_upsert_compaction_rewrites_only_touched_buckets(spark, small_dir):
    root = workspace.new_folder(spark, "t-upsert-buckets")
    from sparkmirror.sources import fs
    from sparkmirror.sources.schemas import PROFILE_KEY, PROFILE_SCHEMA

    src = read_source(spark, small_dir, "profile_versions")
    table = landing.upsert_table(spark, f"{root}/t", PROFILE_SCHEMA)
    landing.upsert_batch(src, table, PROFILE_KEY, "version", 0, 1)

    def files():
        return {b: sorted(fs.list_files(spark, table.partition_path(b), ".parquet")) for b in table.partitions()}

    before = files()
    one = src.orderBy("app_id", "user_id", "version").limit(1)
    newer = one.withColumn("version", F.lit(2**62).cast("bigint")).withColumn("level", F.lit(999).cast("bigint"))
    landing.upsert_batch(newer, table, PROFILE_KEY, "version", 1, 1)
    after = files()
    changed = [b for b in before if before[b] != after.get(b)]
    assert len(changed) == 1
    key = one.select(*PROFILE_KEY).first()
    view = landing.latest_view(table, PROFILE_KEY, "version")
    got = view.filter((F.col("app_id") == key.app_id) & (F.col("user_id") == key.user_id)).select("level").collect()
    assert [r.level for r in got] == [999]
    assert view.count() == src.select(*PROFILE_KEY).distinct().count()


def test_ingest_restarted_with_a_new_checkpoint_lands_new_files(spark, small_dir):
    root = workspace.new_folder(spark, "t-ingest-new-ck")
    src = read_source(spark, small_dir, "telemetry")
    early = F.col("batch_id") % 2 == 0
    target = Table.create(spark, f"{root}/events", with_partition(TELEMETRY_SCHEMA), "p", ("batch_id", "row_no"))
    folder = f"{root}/landing"
    src.filter(early).coalesce(1).write.parquet(f"{folder}/part0")
    stream = spark.readStream.schema(TELEMETRY_SCHEMA).parquet(f"{folder}/*")
    landing.start_ingest_once(stream, target, f"{root}/ck1").awaitTermination()
    # More files arrive, and the stream is started again from a fresh checkpoint: its batch ids
    # start at 0 again, yet its batches must still land.
    src.filter(~early).coalesce(1).write.parquet(f"{folder}/part1")
    stream = spark.readStream.schema(TELEMETRY_SCHEMA).parquet(f"{folder}/*")
    landing.start_ingest_once(stream, target, f"{root}/ck2").awaitTermination()
    got = target.read()
    assert got.count() == src.select("batch_id", "row_no").distinct().count()
    assert got.select("batch_id", "row_no").distinct().count() == got.count()


def test_quota_stream_folds_usage_and_keeps_the_audit(spark, small_dir, monkeypatch):
    monkeypatch.setattr(landing, "USAGE_FOLD_FILES", 1)
    root = workspace.new_folder(spark, "t-quota-fold")
    log = read_source(spark, small_dir, "query_log")
    rules = read_source(spark, small_dir, "quota_rules")
    parts = lambda d: [d.filter(F.col("user") == u) for u in sorted(r.user for r in d.select("user").distinct().collect())] + [d.limit(30)]
    folder = _landing(spark, log, root, parts)
    landed = Table.create(spark, f"{root}/q", with_partition(QUERY_LOG_SCHEMA), "p", ("query_id",))
    schema = with_partition(reports.quota_usage(spark.createDataFrame([], QUERY_LOG_SCHEMA), rules).schema)
    usage = Table.create(spark, f"{root}/u", schema, "p", ())
    stream = spark.readStream.schema(QUERY_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    landing.start_quota_watch(stream, rules, landed, usage, f"{root}/ck").awaitTermination()
    got = landing.quota_breaches_now(usage)
    want = reports.quota_audit(log, rules)
    assert normalized(got.collect()) == normalized(want.collect())


def test_landing_compacts_crowded_days_without_changing_rows(spark, small_dir, monkeypatch):
    monkeypatch.setattr(landing, "LANDED_FOLD_FILES", 2)
    monkeypatch.setattr(landing, "USAGE_FOLD_FILES", 2)
    root = workspace.new_folder(spark, "t-land-fold")
    log = read_source(spark, small_dir, "query_log")
    rules = read_source(spark, small_dir, "quota_rules")
    users = sorted(r.user for r in log.select("user").distinct().collect())
    folder = _landing(spark, log, root, lambda d: [d.filter(F.col("user") == u) for u in users] + [d.limit(40)])
    landed = Table.create(spark, f"{root}/q", with_partition(QUERY_LOG_SCHEMA), "p", ("query_id",))
    schema = with_partition(reports.quota_usage(spark.createDataFrame([], QUERY_LOG_SCHEMA), rules).schema)
    usage = Table.create(spark, f"{root}/u", schema, "p", ())
    stream = spark.readStream.schema(QUERY_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    landing.start_quota_watch(stream, rules, landed, usage, f"{root}/ck").awaitTermination()
    from sparkmirror.sources import fs

    assert all(len(fs.list_files(spark, landed.partition_path(p), ".parquet")) <= 3 for p in landed.partitions())
    assert landed.read().count() == log.select("query_id").distinct().count()
    got = landing.quota_breaches_now(usage)
    assert normalized(got.collect()) == normalized(reports.quota_audit(log, rules).collect())


def test_equal_versions_go_to_the_later_file_whatever_its_size(spark, tmp_path):
    from sparkmirror.operators.analytics import latest_version, with_row_order

    # Made-up profiles: the second file is larger, so a scan takes it first.
    spark.range(1).selectExpr("id", "1 AS version", "'first' AS seen", "'' AS filler").coalesce(1).write.parquet(f"{tmp_path}/in/a")
    wide = "repeat(uuid(), 1000) AS filler"
    spark.range(500).selectExpr("id", "1 AS version", "'second' AS seen", wide).coalesce(1).write.parquet(f"{tmp_path}/in/b")
    schema = spark.read.parquet(f"{tmp_path}/in/*").schema
    table = landing.upsert_table(spark, f"{tmp_path}/profiles", schema)
    stream = with_row_order(spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*"))
    landing.start_upsert(stream, table, ["id"], "version", f"{tmp_path}/ck").awaitTermination()
    newest = landing.latest_view(table, ["id"], "version")
    assert newest.filter("id = 0").first()["seen"] == "second"
