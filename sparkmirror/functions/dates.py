"""Time expressions that do not depend on the session time zone.

A day partition ``p`` is the int ``yyyyMMdd`` of the UTC date of a timestamp. All arithmetic goes
through epoch microseconds, so a session set to any zone computes the same partitions, hours and
windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _floor_div(micros: Column, unit: int) -> Column:
    """Exact floor division of a bigint by a positive constant, also for negative values."""
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("bigint")


def day_id(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return _floor_div(F.unix_micros(ts), MICROS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts`` as a DATE."""
    return F.date_from_unix_date(day_id(ts).cast("int"))


def day_partition(ts: Column) -> Column:
    """Day partition id ``yyyyMMdd`` (int) of the UTC date of ``ts``."""
    d = utc_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    hour = 3600 * MICROS_PER_SECOND
    return F.timestamp_micros(_floor_div(F.unix_micros(ts), hour) * F.lit(hour))


def epoch_window_start(ts: Column, seconds: Column | int) -> Column:
    """Start of the fixed window of ``seconds`` length, aligned to 1970-01-01 UTC, holding ``ts``."""
    length = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    length_us = length.cast("bigint") * F.lit(MICROS_PER_SECOND)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, length_us))


def utc_text(ts: Column, session_zone: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render ``ts`` as UTC wall-clock text whatever the session zone is."""
    shifted = ts if session_zone in ("UTC", "Etc/UTC", "Z", "+00:00") else F.to_utc_timestamp(ts, session_zone)
    return F.date_format(shifted, pattern)


def partition_bounds(p: int) -> tuple[dt.datetime, dt.datetime]:
    """UTC start (inclusive) and end (exclusive) instants of day partition ``p``."""
    day = dt.datetime.strptime(str(int(p)), "%Y%m%d").replace(tzinfo=dt.timezone.utc)
    return day, day + dt.timedelta(days=1)


def day_range_predicate(ts: Column, partitions: Iterable[int]) -> Column:
    """Predicate true when ``ts`` lies in one of the given day partitions.

    Written as timestamp ranges so that Parquet row-group statistics on ``ts`` can skip data,
    which a filter on a derived partition id cannot do.
    """
    # Consecutive days merge into one range, so a long run of days stays a single comparison.
    ranges: list[list] = []
    for p in sorted({int(x) for x in partitions}):
        lo, hi = partition_bounds(p)
        if ranges and ranges[-1][1] == lo:
            ranges[-1][1] = hi
        else:
            ranges.append([lo, hi])
    pred = F.lit(False)
    for lo, hi in ranges:
        pred = pred | ((ts >= F.lit(lo)) & (ts < F.lit(hi)))
    return pred
