"""Push queue limits, push recovery and copy repairs against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from comparing import  normalized

from sparkmirror.operators import delivery as ops
from sparkmirror.operators import reconcile as reconcile_ops
from sparkmirror.plans import delivery, transfer
from sparkmirror.sources import workspace
from sparkmirror.sources.catalog import read_source, stream_files, with_day
from sparkmirror.sources.schemas import EVENT_SORT_KEY, TELEMETRY_SCHEMA, with_partition
from sparkmirror.sources.tables import Table, write_table
from sparkmirror.streaming import push


def test_queue_fills_delays_and_rejects(spark):
    utc = dt.timezone.utc
    down, up = dt.datetime(2024, 1, 1, 12, tzinfo=utc), dt.datetime(2024, 1, 1, 13, tzinfo=utc)
    seconds = [-10, 0, 10, 20, 3590, 3595, 3598, 3600]
    # Made-up batches of ten rows around an hour in which the copy is away.
    rows = [(b, r, down + dt.timedelta(seconds=s)) for b, s in enumerate(seconds) for r in range(10)]
    events = spark.createDataFrame(rows + rows[:5], "batch_id bigint, row_no bigint, ingested_at timestamp")
    queue = ops.PushQueue(delay_bytes=10, reject_bytes=1000, longest_wait_s=5, bytes_per_row=1)
    found = {r.batch_id: (r.pending_bytes, r.delay_s, r.outcome) for r in ops.queue_outcomes(events, queue, down, up).collect()}
    assert found == {
        0: (0, 0.0, "sent"),
        1: (0, 0.0, "queued"),
        2: (10, 0.0, "queued"),
        3: (20, 5.0, "rejected"),
        4: (20, 5.0, "rejected"),
        5: (20, 5.0, "delayed"),
        6: (20, 2.0, "delayed"),
        7: (0, 0.0, "sent"),
    }


def test_second_recovery_changes_nothing(spark, small_dir):
    events = with_day(read_source(spark, small_dir, "telemetry"))
    received = ops.as_received(events, read_source(spark, small_dir, "deliveries"))
    ext = write_table(received, workspace.new_folder(spark, "t-recovery"), "p")
    ops.recover_pushed(events, ext).collect()
    files = ext.file_signatures()
    again = ops.recover_pushed(events, ext).collect()
    assert all(r.missing == r.surplus == 0 and r.rows_main == r.rows_ext == r.rows_after for r in again)
    assert ext.file_signatures() == files


def test_column_drift_names_columns_and_days(spark):
    day = dt.datetime(2024, 1, 2, 12)
    a = spark.createDataFrame(
        [(day, "x", 1, {"k": "1", "l": "2"}, 5), (day, None, 1, {}, 5)], "event_time timestamp, s string, t int, m map<string,string>, only int"
    )
    b = spark.createDataFrame(
        [(day, "", 1, {}), (day, "x", 1, {"l": "2", "k": "1"}), (day + dt.timedelta(days=1), "x", 1, {})],
        "event_time timestamp, s string, t bigint, m map<string,string>",
    )
    got = normalized(reconcile_ops.column_drift(a, b).select("column_name", "p", "rows_a", "rows_b", "status").collect())
    later = [(c, 20240103, 0, 1, "value_diff") for c in ("event_time", "s", "m")]
    want = [("only", None, None, None, "only_a"), ("t", None, None, None, "type_diff"), ("s", 20240102, 2, 2, "value_diff"), *later]
    assert got == normalized(want)


def test_limited_transfers_keep_their_size_and_order(spark, sf_dir, con):
    rows = {r.batch_id: r for r in delivery.push_in_limited_transfers(spark, sf_dir).collect()}
    sql = "SELECT batch_id, count(DISTINCT row_no), min(ingested_at) AS t FROM telemetry GROUP BY 1 ORDER BY t, 1"
    order = con.execute(sql).fetchall()
    assert {b: n for b, n, _ in order} == {b: r.rows for b, r in rows.items()}
    transfers = [rows[b].transfer for b, *_ in order]
    assert transfers == sorted(transfers) and set(transfers) == set(range(1, max(transfers) + 1))
    most = -(-sum(r.bytes for r in rows.values()) // 10)
    sizes = [[r.bytes for r in rows.values() if r.transfer == t] for t in range(1, max(transfers) + 1)]
    assert all(sum(s) <= most or len(s) == 1 for s in sizes)
    assert all(sum(a) + sum(b) > most for a, b in zip(sizes, sizes[1:]))


def test_transfers_resume_after_a_stop(spark, small_dir):
    root = workspace.new_folder(spark, "t-transfers")
    events = read_source(spark, small_dir, "telemetry")
    total = ops.store_batches(events, f"{root}/main")
    ext = Table.create(spark, f"{root}/ext", with_partition(TELEMETRY_SCHEMA), "p", EVENT_SORT_KEY)
    calls = []

    def available():
        calls.append(1)
        return len(calls) != 2  # the copy is away for the second transfer

    def run():
        waiting = stream_files(spark, f"{root}/main/*", TELEMETRY_SCHEMA, max_bytes=total // 3)
        return push.start_transfers(waiting, ext, f"{root}/receipts", f"{root}/ck", available)

    with pytest.raises(Exception, match="unreachable"):
        run().awaitTermination()
    assert 0 < ext.read().count() < events.dropDuplicates(ops.ROW_ID).count()
    run().awaitTermination()
    want = with_day(events.dropDuplicates(ops.ROW_ID))
    assert normalized(ext.read().select(*want.columns).collect()) == normalized(want.collect())
