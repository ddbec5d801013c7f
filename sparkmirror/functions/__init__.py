"""Column expressions shared by every job."""

from sparkmirror.functions.dates import (
    day_id,
    day_partition,
    day_range_predicate,
    epoch_window_start,
    partition_bounds,
    utc_date,
    utc_hour,
    utc_text,
)
from sparkmirror.functions.hashing import (
    checksum_hex,
    row_hash,
    row_hash_signed,
)
from sparkmirror.functions.text import clean, lower_clean, upper_clean

__all__ = [
    "checksum_hex",
    "clean",
    "day_id",
    "day_partition",
    "day_range_predicate",
    "epoch_window_start",
    "lower_clean",
    "partition_bounds",
    "row_hash",
    "row_hash_signed",
    "upper_clean",
    "utc_date",
    "utc_hour",
    "utc_text",
]
