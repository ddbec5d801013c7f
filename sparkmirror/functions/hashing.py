"""Row hashing for order-free, duplicate-sensitive table checksums.

A row's hash is a 64-bit value over a canonical text of its values:

* every value is written as ``N`` when null, else ``V<byte length>:<text>``, so ``('a', NULL)`` and
  ``(NULL, 'a')`` differ and an empty string differs from NULL;
* timestamps are their epoch microseconds (the instant, not the wall clock), dates their epoch day,
  decimals their plain value text, integers their decimal text;
* a map is the sorted list of its encoded ``key, value`` pairs, so key order never matters.

The ``md5`` algorithm takes the first 16 hex digits of the MD5 of that text. Any SQL engine with
``md5`` can compute it, which lets two clusters on different engines diff their checksums as text.
The ``xxhash64`` algorithm hashes the same canonical values with Spark's native xxHash64; it is
faster but only comparable between Spark jobs.

A table checksum is the sum of the row hashes modulo 2^64: independent of row order, and a doubled
row changes it (XOR would cancel duplicate pairs).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWO_POW_64 = 18446744073709551616
_MODULUS = Decimal(TWO_POW_64)
ALGORITHMS = ("md5", "xxhash64")
# Larger maps are encoded pair by pair in a lambda, which is slower.
WRITTEN_OUT_PAIRS = 8


def _enc(text: Column) -> Column:
    """Length-prefixed encoding of a text value, ``N`` for null."""
    # Without a condition around them, Spark computes both uses of ``text`` once.
    return F.coalesce(F.concat(F.lit("V"), F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("N"))


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Canonical text of a scalar value (null stays null)."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return F.unix_micros(c.cast("timestamp") if isinstance(dtype, T.TimestampNTZType) else c).cast("string")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("string")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, T.DecimalType | T.IntegralType):
        return c.cast("string")
    if isinstance(dtype, T.FloatType | T.DoubleType):
        return c.cast("string")
    raise TypeError(f"no canonical text for {dtype.simpleString()}")


def _map_text(c: Column, dtype: T.MapType) -> Column:
    """The sorted encoded pairs of a map, joined (null stays null)."""

    def pair(key: Column, value: Column) -> Column:
        return F.concat(_enc(_as_text(key, dtype.keyType)), _enc(_as_text(value, dtype.valueType)))

    # Spark compiles the pairs when each is written out, but interprets a lambda for every one of them.
    keys, values = F.map_keys(c), F.map_values(c)
    few = F.array(*[F.when(F.size(c) > i, pair(F.get(keys, F.lit(i)), F.get(values, F.lit(i)))) for i in range(WRITTEN_OUT_PAIRS)])
    many = F.transform(F.map_entries(c), lambda e: pair(e["key"], e["value"]))
    pairs = F.when(F.size(c) <= WRITTEN_OUT_PAIRS, few).otherwise(many)
    return F.when(c.isNotNull(), F.array_join(F.sort_array(pairs), ""))  # leaves out the nulls of pairs that are not there


def _encode_value(c: Column, dtype: T.DataType) -> Column:
    return _enc(_map_text(c, dtype) if isinstance(dtype, T.MapType) else _as_text(c, dtype))


def _native_value(c: Column, dtype: T.DataType) -> Column:
    """Value form fed to xxhash64: null flag plus a canonical, order-free value."""
    if isinstance(dtype, T.MapType):
        value = F.sort_array(F.map_entries(c))
    elif isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        value = F.unix_micros(c.cast("timestamp") if isinstance(dtype, T.TimestampNTZType) else c)
    else:
        value = c
    return F.struct(c.isNull().alias("n"), value.alias("v"))


def _columns(df: DataFrame, columns: Sequence[str] | None) -> list[tuple[str, T.DataType]]:
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(fields)
    missing = [n for n in names if n not in fields]
    if missing:
        raise ValueError(f"columns not in frame: {missing}")
    return [(n, fields[n]) for n in names]


def canonical_text(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Canonical text of each row over ``columns`` (all columns when None)."""
    return F.concat(*[_encode_value(F.col(n), t) for n, t in _columns(df, columns)])


def row_hash(df: DataFrame, columns: Sequence[str] | None = None, algorithm: str = "md5") -> Column:
    """Unsigned 64-bit row hash as ``decimal(20,0)``."""
    if algorithm == "md5":
        digest = F.md5(canonical_text(df, columns))
        return F.conv(F.substring(digest, 1, 16), 16, 10).cast(T.DecimalType(20, 0))
    if algorithm == "xxhash64":
        signed = F.xxhash64(*[_native_value(F.col(n), t) for n, t in _columns(df, columns)])
        unsigned = F.when(signed < 0, signed.cast(T.DecimalType(20, 0)) + F.lit(_MODULUS)).otherwise(
            signed.cast(T.DecimalType(20, 0))
        )
        return unsigned.cast(T.DecimalType(20, 0))
    raise ValueError(f"algorithm must be one of {ALGORITHMS}")


def row_hash_signed(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Signed 64-bit native hash of the canonical values; cheap routing key for shards."""
    return F.xxhash64(*[_native_value(F.col(n), t) for n, t in _columns(df, columns)])


def checksum_sum(hash_col: Column) -> Column:
    """Aggregate: exact sum of row hashes (``decimal(38,0)``); combine partial sums by adding."""
    return F.sum(hash_col.cast(T.DecimalType(38, 0)))


def checksum_hex(total: Column) -> Column:
    """16 lower-case hex digits of ``total`` modulo 2^64; zero for an empty or null sum."""
    reduced = F.pmod(F.coalesce(total, F.lit(0).cast(T.DecimalType(38, 0))), F.lit(_MODULUS).cast(T.DecimalType(38, 0)))
    digits = F.conv(reduced.cast(T.DecimalType(20, 0)).cast("string"), 10, 16)
    return F.lpad(F.lower(digits), 16, "0")
