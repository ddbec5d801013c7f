"""Analytics jobs against reference SQL computed by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same
from sparkmirror.operators import analytics as ops
from sparkmirror.plans import analytics as A

CASES = [
    (A.count_rows, A.COUNT_ROWS_SQL),
    (A.revenue_summary, A.REVENUE_SUMMARY_SQL),
    (A.select_where, A.SELECT_WHERE_SQL),
    (A.exact_distinct_users, A.EXACT_DISTINCT_USERS_SQL),
    (A.hot_key_share, A.HOT_KEY_SHARE_SQL),
    (A.daily_active_users, A.DAILY_ACTIVE_USERS_SQL),
    (A.revenue_by_app_day, A.REVENUE_BY_APP_DAY_SQL),
    (A.session_summary, A.SESSION_SUMMARY_SQL),
    (A.late_arrival_profile, A.LATE_ARRIVAL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_approx_distinct_within_bounds(spark, sf_dir, con):
    est = {(r.app_id, r.p): r.users_est for r in A.approx_distinct_users(spark, sf_dir).collect()}
    exact = {(a, p): n for a, p, n in con.execute(A.DISTINCT_USERS_BY_APP_DAY_SQL).fetchall()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n), (k, est[k], n)


def test_quantiles_are_present_values_with_close_rank(spark, sf_dir, con):
    out = {r.app_id: r for r in A.approx_revenue_quantiles(spark, sf_dir).collect()}
    counts = dict(con.execute(A.PURCHASE_COUNTS_SQL).fetchall())
    assert set(out) == set(counts)
    for app, r in out.items():
        assert r.n == counts[app]
        vals = sorted(
            float(x[0])
            for x in con.execute(
                "SELECT revenue_usd FROM telemetry WHERE event_type = 'purchase' AND revenue_usd IS NOT NULL AND app_id = ?",
                [app],
            ).fetchall()
        )
        for frac, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert q in vals
            ranks = [i for i, v in enumerate(vals, 1) if v == q]
            target = frac * r.n
            assert min(abs(x - target) for x in ranks) <= max(1, 0.01 * r.n) + 1


def test_hash_sort_orders_every_row(spark, sf_dir):
    out = A.hash_sort(spark, sf_dir)
    rows = out.select("pos", "h").orderBy("pos").collect()
    n = spark.read.parquet(f"{sf_dir}/telemetry.parquet").count()
    assert [r.pos for r in rows] == list(range(1, n + 1))
    hs = [r.h for r in rows]
    assert hs == sorted(hs)
    again = out.select("session_id", "h").filter(F.xxhash64("session_id") != F.col("h")).count()
    assert again == 0


def test_latest_profile_version_is_newest_per_key(spark, sf_dir, con):
    got = A.latest_profile_version(spark, sf_dir)
    want = con.execute(
        "SELECT app_id, user_id, max(version) FROM profile_versions GROUP BY 1, 2"
    ).fetchall()
    rows = {(r.app_id, r.user_id): r.version for r in got.collect()}
    assert len(rows) == got.count() == len(want)
    assert rows == {(a, u): v for a, u, v in want}


def test_latest_profile_version_ties_go_to_last_stored_row(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from sparkmirror.operators import analytics
    from sparkmirror.sources.schemas import PROFILE_SCHEMA

    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "game1", t, t, "US", Decimal("1.00"), 1, 5),
        (1, "game1", t, t, "DE", Decimal("2.00"), 2, 5),
        (1, "game1", t, t, "FR", Decimal("3.00"), 3, 4),
        (2, "game1", t, t, "BR", Decimal("0.00"), 1, 1),
    ]
    path = str(tmp_path / "profiles")
    spark.createDataFrame(rows, PROFILE_SCHEMA).coalesce(1).write.parquet(path)
    df = analytics.with_row_order(spark.read.schema(PROFILE_SCHEMA).parquet(path))
    out = analytics.latest_version(df, ["app_id", "user_id"], "version", [analytics.ROW_FILE, analytics.ROW_INDEX])
    got = {r.user_id: r.country for r in out.collect()}
    assert got == {1: "DE", 2: "BR"}


def test_profile_country_history_periods(spark, sf_dir):
    out = A.profile_country_history(spark, sf_dir)
    rows = out.collect()
    assert rows
    by_key = {}
    for r in rows:
        by_key.setdefault((r.app_id, r.user_id), []).append(r)
    for periods in by_key.values():
        assert sum(p.is_current for p in periods) == 1
        periods.sort(key=lambda p: p.from_version)
        for a, b in zip(periods, periods[1:]):
            assert a.to_version <= b.from_version
            assert a.country != b.country


def _periods_by_pandas(rows, key, order, value, version):
    """Brute-force gaps-and-islands: walk each key's rows in order."""
    import pandas as pd

    pdf = pd.DataFrame(rows, columns=[*key, *order, value, version] if version not in order else [*key, *order, value])
    out = []
    for k, g in pdf.sort_values([*key, *order]).groupby(key, sort=False, dropna=False):
        g = g.reset_index(drop=True)
        k = k if isinstance(k, tuple) else (k,)
        start = 0
        for i in range(1, len(g) + 1):
            if i == len(g) or not (g[value][i] == g[value][i - 1] or (pd.isna(g[value][i]) and pd.isna(g[value][i - 1]))):
                out.append((*k, None if pd.isna(g[value][start]) else g[value][start], int(g[version][start]), int(g[version][i - 1]), i - start, i == len(g)))
                start = i
    return sorted(out, key=repr)


@pytest.mark.parametrize("slices,batch_rows", [(1, 10000), (3, 10000), (17, 10000), (3, 7), (1, 1)])
def test_value_periods_match_brute_force_across_slices(spark, slices, batch_rows):
    import random

    rnd = random.Random(slices)
    rows = []
    # A hot key with a long, changing history (made up for the test), plus small and odd keys.
    for v in range(600):
        rows.append(("game1", 1000, v, rnd.choice(["US", "US", "US", "CA", None])))
    for u in range(40):
        for v in range(rnd.randint(1, 6)):
            rows.append(("game2", u, v, rnd.choice(["DE", "FR"])))
    rows.append(("game3", 5, 0, None))
    rows.append(("game3", 5, 1, None))
    df = spark.createDataFrame(rows, "app_id string, user_id bigint, version bigint, country string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(slices))
    # Small Arrow batches make runs continue across batch edges inside a slice.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = ops.value_periods(df, ["app_id", "user_id"], ["version"], "country", "version")
        got = sorted((tuple(r) for r in got.select("app_id", "user_id", "country", "from_version", "to_version", "versions", "is_current").collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = _periods_by_pandas(rows, ["app_id", "user_id"], ["version"], "country", "version")
    assert got == want


def test_hash_sort_with_a_hot_value_keeps_every_row_in_order(spark):
    # Made-up events: a third of them share one (empty) session id.
    rows = [(f"s{i % 50}" if i % 3 else "", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "session_id string, n bigint")
    out = ops.hash_sort(df, "session_id").collect()
    assert sorted(r.pos for r in out) == list(range(1, 3001))
    ordered = sorted(out, key=lambda r: r.pos)
    assert all(a.h <= b.h for a, b in zip(ordered, ordered[1:]))
    assert sorted((r.session_id, r.n) for r in out) == sorted(rows)
