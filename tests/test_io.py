"""Ingest, exports, federated and sharded reads against reference SQL and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, duck
from sparkmirror.operators import ingest
from sparkmirror.plans import io as P
from sparkmirror.sources import sinks, workspace
from sparkmirror.sources.catalog import read_events, read_source
from sparkmirror.sources.schemas import EVENT_COLUMNS, TELEMETRY_SCHEMA

CASES = [
    (P.telemetry_quarantine, P.TELEMETRY_QUARANTINE_SQL),
    (P.ingest_telemetry_batches, P.INGEST_TELEMETRY_BATCHES_SQL),
    (P.export_fingerprints_tsv, P.EXPORT_FINGERPRINTS_TSV_SQL),
    (P.federated_union_read, P.FEDERATED_UNION_READ_SQL),
    (P.hybrid_snapshot_push_view, P.HYBRID_SNAPSHOT_PUSH_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_odd_rows_match_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_ingest_rerun_adds_nothing_and_keys_partition_input(spark, small_dir):
    root = workspace.new_folder(spark, "t-ingest")
    target, quarantine = P.ingest_targets(spark, root)
    src = read_source(spark, small_dir, "telemetry")
    ingest.load_batches(src, target, quarantine, TELEMETRY_SCHEMA.fieldNames())
    n, q = target.read().count(), quarantine.read().count()
    ingest.load_batches(src, target, quarantine, TELEMETRY_SCHEMA.fieldNames())
    assert (target.read().count(), quarantine.read().count()) == (n, q)
    keys = src.select("batch_id", "row_no").distinct().count()
    assert n + q == keys
    both = target.read().select("batch_id", "row_no").intersect(quarantine.read().select("batch_id", "row_no"))
    assert both.count() == 0


def test_csv_round_trip(spark, small_dir):
    out = P.export_events_csv(spark, small_dir)
    src = read_source(spark, small_dir, "telemetry").select(*EVENT_COLUMNS)
    assert out.count() == src.count()
    text = sorted((tuple(r) for r in out.collect()), key=repr)
    from sparkmirror.sources.sinks import as_text

    want = sorted((tuple(r) for r in as_text(src).collect()), key=repr)
    assert text == want


def test_csv_quotes_awkward_fields(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from sparkmirror.sources import sinks
    from sparkmirror.sources.schemas import EVENT_SCHEMA

    t = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [
        ("game1", 'say "hi", ok', 1, t, "", "ios", "US", None, {"z": "1", "a": "line\nbreak"}, t),
        ("game1", "x", 2, t, "s", "ios", "US", Decimal("-1.50"), {}, t),
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    path = sinks.export_csv(df, str(tmp_path), "odd")
    back = sorted((tuple(r) for r in sinks.read_csv(spark, path, EVENT_COLUMNS).collect()), key=repr)
    assert back == sorted((tuple(r) for r in sinks.as_text(df).collect()), key=repr)
    first = open(path, encoding="utf-8").read().splitlines()[0]
    assert first == ",".join(EVENT_COLUMNS)


def test_csv_with_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    from sparkmirror.sources import sinks

    # Invented fields: every third holds line breaks, some so long that they span several tasks.
    text = F.when(F.col("id") % 3 == 0, F.concat(F.lit('a "\n\n,'), F.repeat(F.lit("x\r\n"), (F.col("id") % 50 * 20).cast("int")))).otherwise("plain")
    df = spark.range(3000).select(F.col("id").cast("string"), text.alias("text"), F.when(F.col("id") % 2 == 0, "").alias("rest"))
    path = sinks.export_csv(df, str(tmp_path))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        back = sinks.read_csv(spark, path, df.columns)
        tasks = back.select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks > 1 and sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    finally:
        spark.conf.set(setting, before)


def test_federated_read_fails_on_missing_location(spark, sf_dir):
    from sparkmirror.sources.federated import federated_scan
    from sparkmirror.sources.schemas import EVENT_SCHEMA

    with pytest.raises(FileNotFoundError):
        federated_scan(spark, {1: f"{sf_dir}/telemetry.parquet", 2: f"{sf_dir}/no_such_table.parquet"}, EVENT_SCHEMA)


def test_sharded_write_is_complete_and_repeatable(spark, small_dir):
    a = {r.shard: r.rows for r in P.sharded_event_write(spark, small_dir).collect()}
    b = {r.shard: r.rows for r in P.sharded_event_write(spark, small_dir).collect()}
    assert a == b
    assert sum(a.values()) == read_source(spark, small_dir, "telemetry").count()
    assert set(a) <= {0, 1, 2, 3}


def test_read_lines_numbers_a_multi_split_file_in_order(spark, tmp_path):
    from sparkmirror.sources import sinks

    path = tmp_path / "lines.txt"
    # Lines of uneven length, including empty ones, so split edges fall mid-line.
    lines = [("x" * (i % 37)) + str(i) if i % 11 else "" for i in range(20_000)]
    path.write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = sinks.read_lines(spark, str(path))
        assert got.rdd.getNumPartitions() > 4
        rows = sorted((r["line_no"], r["value"]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == [(i + 1, v) for i, v in enumerate(lines)]


def test_added_shard_takes_a_third_and_a_second_run_moves_nothing(spark, sf_dir, con):
    rows = P.add_shard(spark, sf_dir).collect()
    days = con.execute("SELECT CAST(strftime(timezone('UTC', event_time), '%Y%m%d') AS INTEGER) AS p, count(*) FROM telemetry GROUP BY 1").fetchall()
    assert {r.p: r["rows"] for r in rows} == dict(days)
    assert all(r["rows"] == r.new_0 + r.new_1 + r.new_2 and r.new_0 <= r.old_0 and r.new_1 <= r.old_1 for r in rows)
    total = sum(r["rows"] for r in rows)
    assert all(0.30 < sum(r[c] for r in rows) / total < 0.37 for c in ("new_0", "new_1", "new_2"))

    root = workspace.new_folder(spark, "t-shards")
    shards = sinks.sharded_write(read_events(spark, sf_dir), [f"{root}/0", f"{root}/1"], EVENT_COLUMNS)
    grown = [*shards, sinks.add_shard(shards, f"{root}/2", EVENT_COLUMNS)]
    counts = [s.read().count() for s in grown]
    sinks.add_shard(shards, f"{root}/2", EVENT_COLUMNS)
    assert [s.read().count() for s in grown] == counts


def test_adding_a_shard_hashes_each_row_once(spark, small_dir, monkeypatch):
    root = workspace.new_folder(spark, "t-hashed-once")
    events = read_events(spark, small_dir)
    shards = sinks.sharded_write(events, [f"{root}/0", f"{root}/1"], EVENT_COLUMNS)
    hashed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(user):
        hashed.add(1)
        return (user or 0) % 3

    monkeypatch.setattr(sinks, "shard_of", lambda *a: counted("user_id"))
    grown = [*shards, sinks.add_shard(shards, f"{root}/2", EVENT_COLUMNS)]
    assert hashed.value == sum(s.read().count() for s in grown) == events.count()
