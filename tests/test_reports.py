"""Operational reports against reference SQL computed by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from comparing import assert_same
from sparkmirror.plans import analytics as A
from sparkmirror.plans import reports as P

CASES = [
    (P.retried_batch_report, P.RETRIED_BATCH_REPORT_SQL),
    (P.delivery_outage_windows, P.DELIVERY_OUTAGE_WINDOWS_SQL),
    (P.duplicate_delivery_report, P.DUPLICATE_DELIVERY_REPORT_SQL),
    (P.push_backlog, P.PUSH_BACKLOG_SQL),
    (P.backup_trend, P.BACKUP_TREND_SQL),
    (P.backup_chain_check, P.BACKUP_CHAIN_CHECK_SQL),
    (P.backup_change_summary, P.BACKUP_CHANGE_SUMMARY_SQL),
    (P.restore_plan_from_manifests, P.RESTORE_PLAN_FROM_MANIFESTS_SQL),
    (P.replication_lag, P.REPLICATION_LAG_SQL),
    (P.change_log_duplicates, P.CHANGE_LOG_DUPLICATES_SQL),
    (P.schema_drift_by_shard, P.SCHEMA_DRIFT_BY_SHARD_SQL),
    (P.query_usage_by_user_hour, P.QUERY_USAGE_BY_USER_HOUR_SQL),
    (P.quota_audit, P.QUOTA_AUDIT_SQL),
    (P.pending_mutations, P.PENDING_MUTATIONS_SQL),
    (P.freshness_by_mechanism, P.FRESHNESS_BY_MECHANISM_SQL),
    (P.latency_by_concurrency, P.LATENCY_BY_CONCURRENCY_SQL),
    (P.expire_backups, P.EXPIRE_BACKUPS_SQL),
    (A.events_with_player_state, A.EVENTS_WITH_PLAYER_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, job, sql):
    from comparing import duck

    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_outage_windows_across_bucket_blocks_match_brute_force(spark):
    import datetime as dt
    import random

    from sparkmirror.operators import reports as ops

    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    # Made-up receipt times: dense stretches with repeats, broken by quiet spells, some of which
    # span many gap-long buckets and so cross block edges.
    secs, t = [], 0
    while t < 200_000:
        t += rnd.choice([1, 2, 3, 5, 9, 10, 11, 40, 9_000, 25_000])
        secs.extend([t] * rnd.choice([1, 1, 2]))
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s),) for s in secs], "delivered_at timestamp")
    gap_s, burst_s = 10, 4
    got = sorted(tuple(r) for r in ops.outage_windows(df, gap_s, burst_s).select("gap_s", "deliveries_at_end").collect())
    times = sorted(set(secs))
    want = sorted(
        (float(b - a), sum(1 for s in secs if b <= s <= b + burst_s))
        for a, b in zip(times, times[1:])
        if b - a > gap_s
    )
    assert len(want) > 20
    assert got == want


def plain_shape(text: str) -> str:
    """The shape of a query's text, letter by letter."""
    out, i = [], 0
    while i < len(text):
        if text[i] == "'":
            end = text.find("'", i + 1)
            out.append("?")
            i = len(text) if end < 0 else end + 1
        elif text.startswith("--", i):
            end = text.find("\n", i)
            i = len(text) if end < 0 else end
        else:
            out.append(text[i])
            i += 1
    words, run = [], ""
    for c in [*"".join(out), ""]:
        if c and (c.isascii() and c.isalnum() or c == "_"):
            run += c
        else:
            words.append("?" if run.isdigit() else run)
            words.append(c)
            run = ""
    text = " ".join("".join(words).replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ")).strip()
    while "  " in text:
        text = text.replace("  ", " ")
    while True:
        shorter = text
        for between in ("?,?", "? ,?", "?, ?", "? , ?"):
            shorter = shorter.replace(between, "?")
        if shorter == text:
            return text
        text = shorter


def test_query_shapes_equal_a_plain_scan(spark, sf_dir):
    from pyspark.sql import functions as F

    from sparkmirror.operators import reports as ops

    # Invented queries with quotes inside comments, comments inside quotes, and open ends.
    odd = ["SELECT 'a--b', 1 -- don't\nFROM t2 WHERE x IN (1, 2,3 ,'4')", "a 'open", "-- all", "x=1.5 y_1 z2z 7", "'a''b'\t\r\n9", ""]
    stored = [r.query for r in spark.read.parquet(f"{sf_dir}/query_log.parquet").select("query").distinct().collect()]
    rows = spark.createDataFrame([(q,) for q in [*odd, *stored]], "q string").select("q", ops.query_shape(F.col("q")).alias("shape"))
    for r in rows.collect():
        assert r.shape == plain_shape(r.q), r.q


def test_query_shape_of_long_lists(spark):
    from pyspark.sql import functions as F

    from sparkmirror.operators import reports as ops

    # Invented queries, with far more values or commas than a match may nest.
    long = ["SELECT a FROM t WHERE b IN (" + ", ".join(["7"] * 200_000) + ")", "1" + " ," * 200_000 + " 2", "1" + "," * 200_000]
    rows = spark.createDataFrame([(q,) for q in long], "q string").select(ops.query_shape(F.col("q")).alias("shape"))
    assert [r.shape for r in rows.collect()] == ["SELECT a FROM t WHERE b IN (?)", "?", "?" + "," * 200_000]


def test_query_shape_costs_cover_every_query_once(spark, sf_dir, con):
    rows = P.query_shape_costs(spark, sf_dir).collect()
    queries, read, seconds = con.execute(
        "SELECT count(*), sum(read_rows), sum(duration_s) FROM (SELECT DISTINCT ON (query_id) * FROM query_log)"
    ).fetchone()
    assert (sum(r.queries for r in rows), sum(r.read_rows for r in rows)) == (queries, read)
    assert sum(r.duration_s for r in rows) == pytest.approx(seconds) and sum(r.share for r in rows) == pytest.approx(1)
