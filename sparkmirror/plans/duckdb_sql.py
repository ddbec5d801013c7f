"""DuckDB spellings of the row hash and day partition, for reference SQL that checks the jobs.

They compute exactly what :mod:`sparkmirror.functions.hashing` and
:mod:`sparkmirror.functions.dates` compute in Spark, which is what makes checksums comparable
across engines.
"""

from __future__ import annotations


def enc(x: str) -> str:
    """Length-prefixed text of ``x``; ``N`` for null."""
    return f"(CASE WHEN {x} IS NULL THEN 'N' ELSE 'V' || strlen({x}) || ':' || {x} END)"


def map_text(m: str) -> str:
    pairs = f"list_transform(map_entries({m}), lambda e: {enc('e.key')} || {enc('e.value')})"
    return enc(f"array_to_string(list_sort({pairs}), '')")


def ts_text(c: str) -> str:
    return enc(f"CAST(epoch_us({c}) AS VARCHAR)")


def num_text(c: str) -> str:
    return enc(f"CAST({c} AS VARCHAR)")


def day(c: str) -> str:
    """``yyyyMMdd`` of the UTC date of timestamp ``c``."""
    return f"CAST(strftime(timezone('UTC', {c}), '%Y%m%d') AS INTEGER)"


def row_hash(text: str) -> str:
    return f"CAST(CAST('0x' || substr(md5({text}), 1, 16) AS UBIGINT) AS HUGEINT)"


def checksum(hash_sum: str) -> str:
    return f"printf('%016x', (({hash_sum}) % 18446744073709551616)::UBIGINT)"


def event_text(prefix: str = "") -> str:
    """Canonical text of the ten event columns (optionally qualified by ``prefix``)."""
    q = prefix
    return " || ".join(
        [
            enc(f"{q}app_id"),
            enc(f"{q}event_type"),
            num_text(f"{q}user_id"),
            ts_text(f"{q}event_time"),
            enc(f"{q}session_id"),
            enc(f"{q}device_os"),
            enc(f"{q}country"),
            num_text(f"{q}revenue_usd"),
            map_text(f"{q}props"),
            ts_text(f"{q}ingested_at"),
        ]
    )


def profile_text(prefix: str = "") -> str:
    q = prefix
    return " || ".join(
        [
            num_text(f"{q}user_id"),
            enc(f"{q}app_id"),
            ts_text(f"{q}first_seen"),
            ts_text(f"{q}last_seen"),
            enc(f"{q}country"),
            num_text(f"{q}total_revenue_usd"),
            num_text(f"{q}level"),
            num_text(f"{q}version"),
        ]
    )


EVENT_ROW_HASH = row_hash(event_text())
PROFILE_ROW_HASH = row_hash(profile_text())
EVENT_COLUMN_LIST = "app_id, event_type, user_id, event_time, session_id, device_os, country, revenue_usd, props, ingested_at"
