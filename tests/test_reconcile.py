"""Fingerprints, verification, parity, duplicates and gap filling."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import assert_same
from sparkmirror.functions.hashing import canonical_text
from sparkmirror.operators import reconcile
from sparkmirror.plans import reconcile as R
from sparkmirror.sources.schemas import EVENT_SCHEMA, with_partition


def test_fingerprint_matches_duckdb(spark, sf_dir, con):
    assert_same(R.partition_fingerprint(spark, sf_dir), con, R.PARTITION_FINGERPRINT_SQL)


def test_verify_matches_duckdb(spark, sf_dir, con):
    assert_same(R.verify_partition_consistency(spark, sf_dir), con, R.VERIFY_PARTITION_CONSISTENCY_SQL)


def test_count_parity_and_duplicates(spark, sf_dir, con):
    assert_same(R.count_parity(spark, sf_dir), con, R.COUNT_PARITY_SQL)
    assert_same(R.duplicate_audit(spark, sf_dir), con, R.DUPLICATE_AUDIT_SQL)


def _events(spark, rows):
    return spark.createDataFrame(rows, with_partition(EVENT_SCHEMA))


T0 = dt.datetime(2024, 1, 5, 12, 0, 0)


def _row(app="game1", country="US", props=None, revenue=None, p=20240105):
    return (app, "purchase", 1, T0, "s", "ios", country, revenue, props if props is not None else {"a": "1", "b": "2"}, T0, p)


def test_checksum_laws(spark):
    base = [_row(), _row(country="DE"), _row(revenue=Decimal("1.50"))]
    fp = lambda rows: {r.p: (r.rows, r.checksum) for r in reconcile.partition_fingerprint(_events(spark, rows)).collect()}
    assert fp(base) == fp(list(reversed(base)))
    assert fp(base) != fp(base + [base[0]])
    assert fp([_row(props={"a": "1", "b": "2"})]) == fp([_row(props={"b": "2", "a": "1"})])
    assert fp([_row(app="")]) != fp([_row(app=None)])
    assert fp([_row(country="DE")]) != fp([_row(country="US")])


def test_verify_flags_each_fault(spark):
    a = _events(spark, [_row(), _row(p=20240106), _row(p=20240107), _row(p=20240108)])
    b = _events(spark, [_row(), _row(p=20240106), _row(p=20240106), _row(p=20240107, country="CA"), _row(p=20240109)])
    got = {r.p: r.status for r in reconcile.verify_consistency(a, b).collect()}
    assert got == {
        20240105: "match",
        20240106: "count_diff",
        20240107: "content_diff",
        20240108: "only_a",
        20240109: "only_b",
    }


def test_multiset_minus_keeps_copy_counts(spark):
    src = _events(spark, [_row()] * 3 + [_row(country="DE")] + [_row(revenue=None)])
    dst = _events(spark, [_row()] + [_row(country="DE")] * 2)
    out = reconcile.multiset_minus(src, dst).collect()
    assert sorted((r.country, r.revenue_usd) for r in out) == [("US", None), ("US", None), ("US", None)]


def test_fill_replica_gaps_then_rerun_is_empty(spark, sf_dir):
    from sparkmirror.sources import workspace
    from sparkmirror.sources.catalog import read_events

    root = workspace.new_folder(spark, "test-fill")
    dst = R.replica_table(spark, sf_dir, root)
    src = read_events(spark, sf_dir, "telemetry")
    first = R.deliver_missing(spark, src, dst, f"{root}/d1")
    assert first.count() > 0
    second = R.deliver_missing(spark, src, dst, f"{root}/d2")
    assert second.count() == 0
    after = reconcile.verify_consistency(src, dst.read())
    bad = after.filter(F.col("status").isin("only_a")).count()
    assert bad == 0


def test_replica_row_diff_matches_sql(spark, sf_dir, con):
    assert_same(R.replica_row_diff(spark, sf_dir), con, R.REPLICA_ROW_DIFF_SQL)


def test_multiset_diff_counts_copies_and_sides(spark):
    # Made-up rows: x twice on a and once on b, y only on b, z equal on both, a null row once on a.
    cols = "p int, v string, m map<string,string>"
    a = spark.createDataFrame([(1, "x", {"k": "1"}), (1, "x", {"k": "1"}), (1, "z", {}), (1, None, None)], cols)
    b = spark.createDataFrame([(1, "x", {"k": "1"}), (1, "y", {"a": "1", "b": "2"}), (1, "z", {})], cols)
    got = {(r.side, r.v, r.surplus) for r in reconcile.multiset_diff(a, b, ("p",), ["v", "m"]).collect()}
    assert got == {("a", "x", 1), ("b", "y", 1), ("a", None, 1)}


def test_copy_that_lacks_a_column_is_refused(spark, small_dir, tmp_path):
    for name in ("telemetry", "telemetry_replica"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        rows = rows.drop("country") if name == "telemetry_replica" else rows
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="schema"):
        R.verify_partition_consistency(spark, str(tmp_path))


def test_checksum_text_of_maps_of_any_size(spark):
    def encoded(value) -> str:
        return "N" if value is None else f"V{len(value)}:{value}"

    maps = [None, {}, {"a": None}, *({f"k{i * 7 % n}": "v" * (i % 3) for i in range(n)} for n in (1, 3, 8, 9, 20))]
    rows = spark.createDataFrame([(i, m) for i, m in enumerate(maps)], "i int, m map<string,string>")
    text = dict(rows.select("i", canonical_text(rows, ["m"])).collect())
    for i, m in enumerate(maps):
        pairs = None if m is None else "".join(sorted(encoded(k) + encoded(v) for k, v in m.items()))
        assert text[i] == encoded(pairs)
