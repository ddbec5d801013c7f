"""Validation, canonicalisation and idempotent loading of producer batches.

A sent row is identified by ``(batch_id, row_no)``; a retried batch repeats those keys with identical
rows. Loading drops the repeats, splits valid rows from invalid ones (quarantined with the first
rule they break) and appends only keys the target does not hold yet, so a rerun or a resumed run
after a crash neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmirror.functions.dates import day_partition, utc_text
from sparkmirror.functions.text import lower_clean, upper_clean
from sparkmirror.sources.tables import Table

KEY = ("batch_id", "row_no")

# Canonical values accepted for the categorical columns.
EVENT_TYPES = ("level_up", "session_start", "purchase", "ad_watched", "level_fail")
DEVICE_OSES = ("ios", "android")
APP_IDS = tuple(f"game{i}" for i in range(1, 8))
COUNTRY_PATTERN = r"^[A-Z]{2}$"
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
# event_time may lead ingested_at by at most this many days, and trail it by at most the second.
MAX_LEAD_DAYS = 1
MAX_TRAIL_DAYS = 365

# Text columns and the canonical form each takes.
CANONICAL = {
    "app_id": lower_clean,
    "event_type": lower_clean,
    "device_os": lower_clean,
    "session_id": lower_clean,
    "country": upper_clean,
}

# Validation rules in the order they are checked; the first failure names the reason.
RULE_ORDER = ("app_id", "event_type", "device_os", "country", "session_id", "event_time")


def canonical(df: DataFrame) -> DataFrame:
    """Text columns trimmed and case-normalised; other columns unchanged."""
    return df.select(*[CANONICAL[c](F.col(c)).alias(c) if c in CANONICAL else F.col(c) for c in df.columns])


def _rules(c) -> dict[str, Column]:
    lead = F.expr(f"INTERVAL {MAX_LEAD_DAYS} DAYS")
    trail = F.expr(f"INTERVAL {MAX_TRAIL_DAYS} DAYS")
    return {
        "app_id": c("app_id").isin(*APP_IDS),
        "event_type": c("event_type").isin(*EVENT_TYPES),
        "device_os": c("device_os").isin(*DEVICE_OSES),
        "country": c("country").rlike(COUNTRY_PATTERN),
        "session_id": c("session_id").rlike(UUID_PATTERN),
        "event_time": (c("event_time") <= c("ingested_at") + lead) & (c("event_time") >= c("ingested_at") - trail),
    }


def first_failure(df: DataFrame) -> Column:
    """Name of the first rule the (raw) row breaks after canonicalisation, null when valid."""
    canon = {c: CANONICAL[c](F.col(c)) for c in CANONICAL}

    def col(name):
        return canon.get(name, F.col(name))

    rules = _rules(col)
    reason = F.lit(None).cast("string")
    for name in reversed(RULE_ORDER):
        reason = F.when(~F.coalesce(rules[name], F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def classify(df: DataFrame, session_zone: str) -> DataFrame:
    """Distinct sent rows with ``_reason`` (null when valid) and ``_raw``, the failing raw text."""
    once = df.dropDuplicates(list(KEY))
    reason = first_failure(once)
    raw = F.lit(None).cast("string")
    for name in RULE_ORDER:
        text = utc_text(F.col(name), session_zone) if name == "event_time" else F.col(name)
        raw = F.when(F.col("_reason") == name, text).otherwise(raw)
    return once.withColumn("_reason", reason).withColumn("_raw", raw)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Invalid sent rows: key, reason and the raw value of the failing column."""
    return classified.filter(F.col("_reason").isNotNull()).select(
        *KEY, F.col("_reason").alias("reason"), F.col("_raw").alias("raw_value")
    )


def valid_rows(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Valid sent rows in canonical form, with their day partition ``p``."""
    ok = classified.filter(F.col("_reason").isNull()).select(*columns)
    return canonical(ok).withColumn("p", day_partition(F.col("event_time")))


def new_keys_only(rows: DataFrame, target: Table, key: Sequence[str] = KEY) -> DataFrame:
    """Rows whose key the target does not hold yet.

    Retried copies carry the same event time, hence the same partition, so only the target
    partitions the rows fall in are scanned (partition ids are collected, never rows).
    """
    if target.partition_col is None:
        held = target.read().select(*key)
        return rows.join(held, list(key), "left_anti")
    ps = sorted(int(r[0]) for r in rows.select(target.partition_col).distinct().collect())
    existing = set(target.partitions())
    touched = [p for p in ps if p in existing]
    if not touched:
        return rows
    held = target.read(touched).select(target.partition_col, *key)
    return rows.join(held, [target.partition_col, *key], "left_anti")


def load_batches(df: DataFrame, target: Table, quarantine: Table, columns: Sequence[str]) -> dict:
    """Validate, canonicalise and append new sent rows; quarantine the invalid ones.

    Returns the number of rows appended to each table. Safe to rerun: keys already loaded are skipped.
    """
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    classified = classify(df, zone).persist()
    try:
        good = new_keys_only(valid_rows(classified, columns), target)
        bad = quarantine_rows(classified)
        held_bad = quarantine.read().select(*KEY)
        bad = bad.join(held_bad, list(KEY), "left_anti")
        target.append(good, cluster=True)
        quarantine.append(bad)
    finally:
        classified.unpersist()
    return {"target": target, "quarantine": quarantine}
