"""Operational reports computed from delivery receipts, replication logs, backup manifests and query logs.

These answer what a replication operator watches: retried and doubled deliveries, outages, the push
backlog, replica lag, backup growth and chain health, schema drift and per-user quota breaches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmirror.functions.dates import MICROS_PER_SECOND, epoch_window_start, utc_hour
from sparkmirror.functions.rows import with_running_total
from sparkmirror.sources.workspace import saved, shared_root


def retried_batches(df: DataFrame) -> DataFrame:
    """Producer batches with a (batch_id, row_no) sent more than once, and their surplus rows."""
    copies = df.groupBy("batch_id", "row_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("ingested_at").alias("_first")
    )
    per_batch = copies.groupBy("batch_id").agg(
        F.sum("_copies").cast("bigint").alias("rows_sent"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").alias("_max"),
        F.min("_first").alias("first_ingested_at"),
    )
    return per_batch.filter(F.col("_max") > 1).select(
        "batch_id",
        "rows_sent",
        "distinct_rows",
        (F.col("rows_sent") - F.col("distinct_rows")).alias("surplus"),
        "first_ingested_at",
    )


# Gap-long buckets per block when searching for the previous non-empty bucket.
BUCKETS_PER_BLOCK = 1024


def outage_windows(deliveries: DataFrame, gap_s: int = 3600, burst_s: int = 600) -> DataFrame:
    """Gaps of more than ``gap_s`` seconds between consecutive delivery times.

    Two consecutive distinct times inside one ``gap_s``-long bucket are closer than ``gap_s``, so a
    gap can only run from the last time of one non-empty bucket to the first time of the next.
    The job therefore reduces the receipts to one row per bucket and orders only those rows.
    ``deliveries_at_end`` counts receipts at most ``burst_s`` seconds after the gap ends.
    """
    gap_us = gap_s * MICROS_PER_SECOND
    us = F.unix_micros("delivered_at")
    per_time = deliveries.groupBy(us.alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    buckets = per_time.groupBy(F.floor(F.col("_t") / gap_us).alias("_b")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last")
    )
    # The previous non-empty bucket is found inside blocks of buckets (one window partition per
    # block); a block's first bucket takes the last time of the nearest earlier block, from a
    # table with one row per block.
    buckets = buckets.withColumn("_blk", F.floor(F.col("_b") / F.lit(BUCKETS_PER_BLOCK)))
    in_block = Window.partitionBy("_blk").orderBy("_b")
    blocks = buckets.groupBy("_blk").agg(F.max("_last").alias("_blk_last"))
    blocks = blocks.select("_blk", F.lag("_blk_last").over(Window.orderBy("_blk")).alias("_prev_blk_last"))
    gaps = (
        buckets.join(blocks, "_blk")
        .select(
            F.coalesce(F.lag("_last").over(in_block), F.col("_prev_blk_last")).alias("_start"),
            F.col("_first").alias("_end"),
        )
        .filter((F.col("_end") - F.col("_start")) > gap_us)
    )
    burst_us = burst_s * MICROS_PER_SECOND
    # Receipts within burst_us after a gap's end fall in the end's bucket or the next one.
    probe = gaps.select(
        "_start", "_end", F.explode(F.array(F.floor(F.col("_end") / burst_us), F.floor(F.col("_end") / burst_us) + 1)).alias("_k")
    )
    times = per_time.withColumn("_k", F.floor(F.col("_t") / burst_us))
    hits = (
        probe.join(times, "_k")
        .filter((F.col("_t") >= F.col("_end")) & (F.col("_t") <= F.col("_end") + burst_us))
        .groupBy("_start", "_end")
        .agg(F.sum("_n").alias("_burst"))
    )
    out = gaps.join(hits, ["_start", "_end"], "left")
    return out.select(
        F.timestamp_micros("_start").alias("gap_start"),
        F.timestamp_micros("_end").alias("gap_end"),
        ((F.col("_end") - F.col("_start")) / MICROS_PER_SECOND).cast("double").alias("gap_s"),
        F.coalesce(F.col("_burst"), F.lit(0)).cast("bigint").alias("deliveries_at_end"),
    )


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Batches with more than one receipt and the rows a naive consumer would double."""
    per = deliveries.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.max("rows").alias("rows"),
    )
    return per.filter(F.col("deliveries") > 1).withColumn(
        "surplus_rows", F.col("rows") * (F.col("deliveries") - 1)
    )


def push_backlog(events: DataFrame, deliveries: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Batches pushed from main with no delivery receipt yet: rows and age at ``as_of``."""
    batches = events.groupBy("batch_id").agg(
        F.min("ingested_at").alias("ingested_at"), F.count_distinct("row_no").alias("rows")
    )
    delivered = deliveries.select("batch_id").distinct()
    pending = batches.join(delivered, "batch_id", "left_anti")
    return pending.select(
        "batch_id",
        "ingested_at",
        "rows",
        (F.lit(int(as_of.timestamp())) - F.unix_seconds("ingested_at")).cast("bigint").alias("age_s"),
    )


def _backups(log: DataFrame) -> DataFrame:
    """One row per backup: shard, base, creation time and whether all its rows are ok.

    A backup's rows should agree on shard and base; where they do not, the smallest non-null value
    is taken, so a backup is full only when none of its rows names a base.
    """
    return log.groupBy("backup_id").agg(
        F.min("shard").alias("shard"),
        F.min("base_backup_id").alias("base_backup_id"),
        F.min("created_at").alias("created_at"),
        F.bool_and(F.col("status") == "ok").alias("ok"),
    )


def backup_trend(log: DataFrame, alert_growth: float = 0.5) -> DataFrame:
    """Per good backup: bytes, duration, the previous backup's bytes, growth and a growth alert."""
    rows = log.dropDuplicates()
    per = rows.groupBy("shard", "backup_id").agg(
        F.min("created_at").alias("created_at"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.sum("duration_s").cast("double").alias("duration_s"),
        F.bool_and(F.col("status") == "ok").alias("_ok"),
    ).filter("_ok")
    w = Window.partitionBy("shard").orderBy("created_at", "backup_id")
    prev = F.lag("bytes").over(w)
    out = per.withColumn("prev_bytes", prev)
    growth = F.when(F.col("prev_bytes").isNotNull(), F.col("bytes") / F.col("prev_bytes") - 1)
    out = out.withColumn("growth", growth.cast("double"))
    return out.select(
        "shard",
        "backup_id",
        "created_at",
        "bytes",
        "duration_s",
        "prev_bytes",
        "growth",
        F.coalesce(F.col("growth") > alert_growth, F.lit(False)).alias("alert"),
    )


def backup_chains(log: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Follow every backup's chain of bases to its full backup by pointer doubling.

    Each round joins the table of backups with itself, doubling the hops every row covers, so a
    chain of length d resolves in about log2(d) rounds. Rows still unresolved once the hop length
    exceeds the number of backups lie on a cycle.
    """
    if checkpoint:
        shared_root(log.sparkSession)
    nodes = _backups(log.dropDuplicates()).select("backup_id", "shard", "base_backup_id", "ok")
    known = nodes.select(F.col("backup_id").alias("_known"))
    start = nodes.join(known, nodes.base_backup_id == known._known, "left")
    # anc: node reached after `steps` hops; acc_ok: every node from the start up to anc (excluded) is ok.
    state = start.select(
        "backup_id",
        "shard",
        "ok",
        F.when(F.col("base_backup_id").isNull(), F.col("backup_id"))
        .when(F.col("_known").isNotNull(), F.col("base_backup_id"))
        .alias("anc"),
        F.when(F.col("base_backup_id").isNull(), 0).otherwise(1).alias("steps"),
        F.when(F.col("base_backup_id").isNull(), F.lit(True)).otherwise(F.col("ok")).alias("acc_ok"),
        (F.col("base_backup_id").isNull() | F.col("_known").isNull()).alias("done"),
    )
    total = nodes.count()
    hop = 1
    while True:
        if checkpoint:
            state = state.checkpoint(eager=True)
        pending = state.filter(~F.col("done")).count()
        if pending == 0 or hop > total:
            break
        step = state.select(
            F.col("backup_id").alias("_via"),
            F.col("anc").alias("_anc"),
            F.col("steps").alias("_steps"),
            F.col("acc_ok").alias("_acc"),
            F.col("done").alias("_done"),
        )
        j = state.join(step, state.anc == step._via, "left")
        moving = ~F.col("done")
        state = j.select(
            "backup_id",
            "shard",
            "ok",
            F.when(moving, F.col("_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(moving, F.col("steps") + F.col("_steps")).otherwise(F.col("steps")).alias("steps"),
            F.when(moving, F.col("acc_ok") & F.col("_acc")).otherwise(F.col("acc_ok")).alias("acc_ok"),
            F.when(moving, F.col("_done")).otherwise(F.col("done")).alias("done"),
        )
        hop *= 2
    oks = nodes.select(F.col("backup_id").alias("_full"), F.col("base_backup_id").alias("_fb"), F.col("ok").alias("_full_ok"))
    out = state.join(oks, state.anc == oks._full, "left")
    reached = F.col("done") & F.col("_full").isNotNull() & F.col("_fb").isNull()
    return out.select(
        "backup_id",
        "shard",
        F.when(reached, F.col("steps")).cast("int").alias("depth"),
        F.when(reached, F.col("anc")).alias("full_backup_id"),
        F.coalesce(reached & F.col("acc_ok") & F.col("_full_ok"), F.lit(False)).alias("chain_ok"),
    )


def backup_changes(log: DataFrame, table_name: str = "events") -> DataFrame:
    """Per good backup: partitions listed, changed since the shard's previous good backup, stored, vanished."""
    rows = log.filter(F.col("table_name") == table_name).dropDuplicates()
    backups = _backups(rows).filter("ok")
    w = Window.partitionBy("shard").orderBy("created_at", "backup_id")
    order = backups.select("shard", "backup_id", "created_at", "base_backup_id", F.lag("backup_id").over(w).alias("prev_id"))
    cur = rows.join(order.select("backup_id", "prev_id"), "backup_id").select(
        "backup_id", "p", "row_count", "checksum", "stored_in", "prev_id"
    )
    prev = rows.select(
        F.col("backup_id").alias("prev_id"), "p", F.col("row_count").alias("_rc"), F.col("checksum").alias("_cs")
    ).join(order.filter(F.col("prev_id").isNotNull()).select("backup_id", "prev_id"), "prev_id")
    both = cur.alias("c").join(
        prev.alias("q"),
        (F.col("c.backup_id") == F.col("q.backup_id")) & F.col("c.p").eqNullSafe(F.col("q.p")),
        "full_outer",
    )
    b = F.coalesce(F.col("c.backup_id"), F.col("q.backup_id"))
    changed = F.col("c.backup_id").isNotNull() & (
        F.col("q.backup_id").isNull() | (F.col("c.row_count") != F.col("q._rc")) | (F.col("c.checksum") != F.col("q._cs"))
    )
    per = both.groupBy(b.alias("backup_id")).agg(
        F.count(F.col("c.backup_id")).alias("partitions"),
        F.count(F.when(changed, F.lit(1))).alias("changed"),
        F.count(F.when(F.col("c.stored_in") == F.col("c.backup_id"), F.lit(1))).alias("stored"),
        F.count(F.when(F.col("c.backup_id").isNull(), F.lit(1))).alias("vanished"),
    )
    return order.join(per, "backup_id", "left").select(
        "shard",
        "backup_id",
        "created_at",
        F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
        F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
        F.col("base_backup_id").isNull().alias("full"),
        F.coalesce("vanished", F.lit(0)).cast("bigint").alias("vanished"),
    )


def restore_plan(log: DataFrame) -> DataFrame:
    """For each shard's latest good backup, every manifest row and whether its data is available."""
    rows = log.dropDuplicates()
    backups = _backups(rows).filter("ok")
    latest = backups.groupBy("shard").agg(
        F.max_by("backup_id", F.struct("created_at", "backup_id")).alias("backup_id")
    )
    plan = rows.join(latest, ["shard", "backup_id"], "left_semi")
    good = backups.select("shard", F.col("backup_id").alias("stored_in"), F.lit(True).alias("_avail"))
    out = plan.join(good, ["shard", "stored_in"], "left")
    return out.select(
        "shard",
        "backup_id",
        "table_name",
        "p",
        "stored_in",
        "row_count",
        "checksum",
        F.coalesce("_avail", F.lit(False)).alias("available"),
    )


def latest_reports(state: DataFrame) -> DataFrame:
    """Each replica's latest progress report (ties: the larger applied seq)."""
    best = F.max_by(
        F.struct("shard", "applied_seq", "reported_at"),
        F.struct("reported_at", F.coalesce("applied_seq", F.lit(-1))),
    )
    return state.groupBy("replica").agg(best.alias("_r")).select("replica", "_r.*")


def replication_lag(log: DataFrame, state: DataFrame) -> DataFrame:
    """Per replica: entries of its shard's log past its applied seq, the oldest one's age, caught up."""
    entries = log.groupBy("shard", "seq").agg(F.min("committed_at").alias("committed_at"))
    reports = latest_reports(state).withColumn("applied_seq", F.coalesce("applied_seq", F.lit(0)).cast("bigint"))
    small = reports
    behind = entries.join(small, (entries.shard == small.shard) & (entries.seq > small.applied_seq)).groupBy(
        small.replica
    ).agg(F.count(F.lit(1)).alias("_queue"), F.min(entries.committed_at).alias("_oldest"))
    out = reports.join(behind, "replica", "left")
    delay = (F.unix_micros("reported_at") - F.unix_micros("_oldest")) / MICROS_PER_SECOND
    queue = F.coalesce(F.col("_queue"), F.lit(0)).cast("bigint")
    return out.select(
        "replica",
        "shard",
        "applied_seq",
        "reported_at",
        queue.alias("queue_size"),
        F.greatest(F.coalesce(delay, F.lit(0.0)), F.lit(0.0)).cast("double").alias("delay_s"),
        (queue == 0).alias("is_done"),
    )


def change_log_duplicates(log: DataFrame) -> DataFrame:
    """Per shard: entries, entries written more than once, surplus rows of a naive replay, max seq."""
    entries = log.groupBy("shard", "seq").agg(
        F.min("op").alias("op"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("pos").alias("_size"),
        F.max(F.col("row").isNotNull()).alias("_has_row"),
    )
    repeated = (F.col("_rows") / F.col("_size")) > 1
    payload = F.col("op").isin("append", "replace_partition") & F.col("_has_row")
    return entries.groupBy("shard").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(repeated, F.lit(1))).alias("repeated_entries"),
        F.coalesce(F.sum(F.when(repeated & payload, F.col("_rows") - F.col("_size"))), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.max("seq").alias("max_seq"),
    )


COLUMN_DEF = r"^\s*(\S+)\s+(.+?)\s+DEFAULT\s+(.*?)\s*$"


def parse_column_def(c) -> tuple:
    """(name, type, default text) of ``name Type DEFAULT value``; single quotes around value removed."""
    name = F.regexp_extract(c, COLUMN_DEF, 1)
    typ = F.regexp_extract(c, COLUMN_DEF, 2)
    raw = F.regexp_extract(c, COLUMN_DEF, 3)
    default = F.regexp_replace(raw, r"^'(.*)'$", "$1")
    return name, typ, default


def schema_drift(log: DataFrame) -> DataFrame:
    """Per shard and added column: its first definition, and on how many other shards it is missing."""
    adds = log.filter(F.col("op") == "add_column").dropDuplicates(["shard", "seq"])
    name, typ, default = parse_column_def(F.col("column_def"))
    adds = adds.select("shard", "seq", "committed_at", name.alias("column_name"), typ.alias("column_type"), default.alias("default_value"))
    first = adds.groupBy("shard", "column_name").agg(
        F.min_by(F.struct("column_type", "default_value", "seq", "committed_at"), F.col("seq")).alias("_f")
    )
    shards = log.select(F.count_distinct("shard").alias("_shards"))
    having = adds.groupBy("column_name").agg(F.count_distinct("shard").alias("_with"))
    out = first.join(having, "column_name")
    return out.select(
        "shard",
        "column_name",
        F.col("_f.column_type").alias("column_type"),
        F.col("_f.default_value").alias("default_value"),
        F.col("_f.seq").alias("first_seq"),
        F.col("_f.committed_at").alias("committed_at"),
        (shards.scalar() - F.col("_with")).cast("bigint").alias("missing_on"),
    )


def usage_by_user_hour(queries: DataFrame) -> DataFrame:
    """Hourly load per user: queries, failures, rows read and returned, total and longest run time."""
    once = queries.dropDuplicates(["query_id"])
    return once.groupBy("user", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(F.when(F.col("failed"), F.lit(1))).alias("failed"),
        F.sum("read_rows").cast("bigint").alias("read_rows"),
        F.coalesce(F.sum("result_rows"), F.lit(0)).cast("bigint").alias("result_rows"),
        F.coalesce(F.sum("duration_s"), F.lit(0.0)).cast("double").alias("total_duration_s"),
        F.max("duration_s").cast("double").alias("max_duration_s"),
    )


# Quota measures in report order, with the rule column that limits each.
QUOTA_MEASURES = (
    ("queries", "max_queries"),
    ("errors", "max_errors"),
    ("result_rows", "max_result_rows"),
    ("read_rows", "max_read_rows"),
    ("execution_s", "max_execution_s"),
)


def quota_usage(queries: DataFrame, rules: DataFrame) -> DataFrame:
    """Per user, rule window length and window: the five quota measures and the rule's limits.

    Each query is matched to every rule of its user (one per window length), so a user with
    several windows is measured on each.
    """
    small_rules = rules.dropDuplicates(["user", "duration_s"])
    j = queries.withColumnRenamed("duration_s", "duration_s_q").join(small_rules, "user")
    start = epoch_window_start(F.col("ts"), F.col("duration_s"))
    return j.groupBy("user", "duration_s", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(F.when(F.col("failed"), F.lit(1))).alias("errors"),
        F.coalesce(F.sum("result_rows"), F.lit(0)).cast("bigint").alias("result_rows"),
        F.coalesce(F.sum("read_rows"), F.lit(0)).cast("bigint").alias("read_rows"),
        F.coalesce(F.sum("duration_s_q"), F.lit(0.0)).cast("double").alias("execution_s"),
        *[F.max(limit).alias(limit) for _, limit in QUOTA_MEASURES],
    )


def quota_breaches(usage: DataFrame) -> DataFrame:
    """Windows where some measure exceeded its non-zero limit, with the breached measures in order."""
    flags = [F.when((F.col(lim) > 0) & (F.col(m) > F.col(lim)), F.lit(m)) for m, lim in QUOTA_MEASURES]
    breached = F.filter(F.array(*flags), lambda x: x.isNotNull())
    out = usage.withColumn("breached", breached).filter(F.size("breached") > 0)
    return out.select(
        "user", "duration_s", "window_start", "queries", "errors", "result_rows", "read_rows", "execution_s", "breached"
    )


def quota_audit(queries: DataFrame, rules: DataFrame) -> DataFrame:
    """Users who broke a per-window quota; repeated query ids count once."""
    once = queries.dropDuplicates(["query_id"])
    return quota_breaches(quota_usage(once, rules))


def pending_mutations(log: DataFrame, state: DataFrame) -> DataFrame:
    """Per replica, the log entries other than appends past its latest applied seq, and how long they wait.

    A shard has a few replicas, so each entry meets only those.
    """
    entries = log.filter(F.col("op") != "append").groupBy("shard", "seq").agg(
        F.min("op").alias("op"),
        F.min("p").alias("p"),
        F.min("column_def").alias("column_def"),
        F.min("committed_at").alias("committed_at"),
    )
    reports = latest_reports(state).withColumnRenamed("shard", "of_shard")
    behind = (F.col("shard") == F.col("of_shard")) & (F.col("seq") > F.coalesce("applied_seq", F.lit(0)))
    return entries.join(reports, behind).select(
        "replica",
        "shard",
        "seq",
        "op",
        "p",
        "column_def",
        "committed_at",
        seconds_between(F.col("committed_at"), F.col("reported_at")).alias("waiting_s"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``; 0 when ``end`` comes first."""
    return F.greatest((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND, F.lit(0.0))


#: Log positions handled together when looking for the oldest entry a replica lacks.
SEQS_PER_BLOCK = 100_000


def replica_staleness(log: DataFrame, state: DataFrame, replica_suffix: str = "-ext-1") -> DataFrame:
    """``age_s`` per progress report: the age of the oldest entry committed by then and not applied.

    That entry is the least ``committed_at`` past the applied seq, or none if even that lies after
    the report. It is found by running minima within blocks of seqs and across one row per block.
    """
    entries = log.groupBy("shard", "seq").agg(F.min("committed_at").alias("committed_at"))
    reports = state.filter(F.col("replica").endswith(replica_suffix) & F.col("applied_seq").isNotNull()).distinct()
    points = entries.withColumn("reported_at", F.lit(None).cast("timestamp")).unionByName(
        reports.select("shard", F.col("applied_seq").alias("seq"), F.lit(None).cast("timestamp").alias("committed_at"), "reported_at")
    )
    points = points.withColumn("block", F.floor(F.col("seq") / SEQS_PER_BLOCK))
    past = Window.partitionBy("shard", "block").orderBy(F.desc("seq")).rangeBetween(Window.unboundedPreceding, -1)
    blocks = points.groupBy(F.col("shard").alias("of_shard"), F.col("block").alias("of_block")).agg(
        F.min("committed_at").alias("oldest")
    )
    later = Window.partitionBy("of_shard").orderBy(F.desc("of_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("later", F.min("oldest").over(later))
    found = points.withColumn("in_block", F.min("committed_at").over(past)).filter(F.col("reported_at").isNotNull())
    found = found.join(blocks, (F.col("shard") == F.col("of_shard")) & (F.col("block") == F.col("of_block")))
    oldest = F.least("in_block", "later")
    return found.select(F.coalesce(seconds_between(oldest, F.col("reported_at")), F.lit(0.0)).alias("age_s"))


def push_staleness(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``age_s`` per delivered batch: from its first ingestion on main to its first delivery."""
    sent = events.groupBy("batch_id").agg(F.min("ingested_at").alias("sent_at"))
    received = deliveries.groupBy("batch_id").agg(F.min("delivered_at").alias("received_at"))
    return sent.join(received, "batch_id").select(seconds_between(F.col("sent_at"), F.col("received_at")).alias("age_s"))


def backup_staleness(log: DataFrame) -> DataFrame:
    """``age_s`` per good backup but a shard's first: the time since the good backup before it."""
    before = F.lag("created_at").over(Window.partitionBy("shard").orderBy("created_at", "backup_id"))
    gaps = _backups(log).filter("ok").withColumn("before", before).filter(F.col("before").isNotNull())
    return gaps.select(seconds_between(F.col("before"), F.col("created_at")).alias("age_s"))


def freshness(samples: Mapping[str, DataFrame]) -> DataFrame:
    """Per mechanism: number, mean and maximum of its samples (``age_s``); one row even without samples."""
    rows = [
        df.agg(
            F.lit(name).alias("mechanism"),
            F.count(F.lit(1)).alias("samples"),
            F.avg("age_s").alias("avg_s"),
            F.max("age_s").alias("max_s"),
        )
        for name, df in samples.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def latency_by_concurrency(queries: DataFrame) -> DataFrame:
    """Query durations by the number of other queries running when each one started.

    Repeated query ids count once and queries without a duration not at all. A query runs from its
    start up to, not including, its end. ``slowdown`` relates the mean duration to that of queries
    that started alone.
    """
    once = queries.dropDuplicates(["query_id"]).filter(F.col("duration_s").isNotNull())
    length = F.round(F.col("duration_s") * MICROS_PER_SECOND).cast("bigint")
    once = once.select(F.unix_micros("ts").alias("start"), length.alias("length"), "duration_s")
    runs = (F.col("length") > 0).cast("bigint")
    starts = once.select(F.col("start").alias("at"), runs.alias("change"))
    ends = once.filter("length > 0").select((F.col("start") + F.col("length")).alias("at"), F.lit(-1).cast("bigint").alias("change"))
    changes = starts.unionByName(ends).groupBy("at").agg(F.sum("change").alias("change"))
    running = with_running_total(changes, "at", [], "change", "running").select("at", "running")
    measured = once.join(running, F.col("start") == F.col("at")).withColumn("concurrent", F.col("running") - runs)
    levels = measured.groupBy("concurrent").agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg("duration_s").alias("avg_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
    )
    # One row per level of concurrency is left.
    alone = F.max(F.when(F.col("concurrent") == 0, F.col("avg_duration_s"))).over(Window.partitionBy())
    return levels.withColumn("slowdown", F.try_divide("avg_duration_s", alone))


def query_shape(text: Column) -> Column:
    """``text`` of a query without comments and values, so that queries of one kind look the same.

    Quoted text and numbers become ``?``, and lists of them a single one. Blanks and line breaks are evened out.
    """
    # A quoted text leaves its first quote and a comment nothing. No other quotes are left then.
    shape = F.translate(F.regexp_replace(text, r"(')[^']*(?:'|\z)|--[^\n]*", "$1"), "'", "?")
    shape = F.regexp_replace(shape, r"(?<![A-Za-z0-9_])[0-9]+(?![A-Za-z0-9_])", "?")
    shape = F.trim(F.regexp_replace(shape, r"[ \t\r\n]+", " "))
    # Without the possessive ++, the match needs stack for every value of a list, and long lists overflow it.
    return F.regexp_replace(shape, r"\?(?:(?: ?,)++ ?\?)++", "?")


def query_shape_costs(queries: DataFrame) -> DataFrame:
    """Per shape of query text, how many queries ran, for how many users, and what they read and took.

    Rows that repeat a query_id count once. ``share`` is the shape's part of all run time.
    """
    once = queries.dropDuplicates(["query_id"]).withColumn("shape", query_shape(F.col("query")))
    costs = once.groupBy("shape").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_distinct("user").alias("users"),
        F.count_if("failed").alias("failed"),
        F.sum("read_rows").alias("read_rows"),
        F.coalesce(F.sum("duration_s"), F.lit(0.0)).alias("duration_s"),
    )
    total = once.agg(F.sum("duration_s")).scalar()
    return costs.withColumn("share", F.when(total != 0, F.col("duration_s") / total))


def expired_backups(log: DataFrame, keep_from: dt.datetime) -> DataFrame:
    """Which backups of ``log`` must stay so that the kept ones can be restored.

    Kept are the good backups (all rows ok) from ``keep_from`` on and each shard's latest good one. A backup
    needs those that its rows name as base or storage, and what those need in turn. Returns backup_id,
    created_at, status (``keep``, ``needed`` or ``delete``) and stored_bytes. Repeated rows count once.
    """
    log = log.distinct()
    own = F.when(F.col("stored_in") == F.col("backup_id"), F.col("bytes"))
    backups = log.groupBy("backup_id").agg(
        F.min("created_at").alias("created_at"),
        F.bool_and(F.col("status") == "ok").alias("good"),
        F.min("shard").alias("shard"),
        F.coalesce(F.sum(own), F.lit(0)).alias("stored_bytes"),
    )
    backups = saved(backups, "backups")
    good = backups.filter("good")
    latest = good.groupBy("shard").agg(F.max(F.struct("created_at", "backup_id")).alias("top")).select("top.backup_id")
    kept = good.filter(F.col("created_at") >= F.lit(keep_from)).select("backup_id").union(latest).distinct()
    named = F.explode(F.array("base_backup_id", "stored_in"))
    needs = saved(log.select("backup_id", named.alias("other")).filter("other != backup_id").distinct(), "backup-needs")
    # Every round follows one more link; there are as many as the longest chain of backups has.
    reached = found = saved(kept, "backups-reached")
    while not found.isEmpty():
        onward = found.join(needs, "backup_id").select(F.col("other").alias("backup_id")).distinct()
        found = saved(onward.join(reached, "backup_id", "left_anti"), "backups-found")
        reached = saved(reached.union(found), "backups-reached")
    marked = backups.join(kept.withColumn("kept", F.lit(True)), "backup_id", "left").join(reached.withColumn("used", F.lit(True)), "backup_id", "left")
    status = F.when(F.col("kept"), "keep").when(F.col("used"), "needed").otherwise("delete")
    return marked.select("backup_id", "created_at", status.alias("status"), "stored_bytes")
