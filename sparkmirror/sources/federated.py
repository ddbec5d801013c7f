"""Reading several shard locations as one table, live, without keeping a copy.

A missing or unreadable location fails the read: returning the other shards' rows alone would
look like a valid but smaller table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmirror.sources import fs
from sparkmirror.sources.tables import Table, default_column


def federated_scan(
    spark: SparkSession, locations: Mapping[int, str], schema: T.StructType, shard_col: str = "shard"
) -> DataFrame:
    """Rows of every location with a ``shard`` column; raises if any location is missing."""
    missing = [loc for loc in locations.values() if not fs.exists(spark, loc)]
    if missing:
        raise FileNotFoundError(f"shard locations unavailable: {missing}")
    parts = []
    for shard, loc in locations.items():
        df = spark.read.schema(schema).parquet(loc)
        parts.append(df.select(F.lit(int(shard)).alias(shard_col), *schema.fieldNames()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_drifted(tables: Mapping[int, Table], shard_col: str = "shard", exclude: tuple[str, ...] = ()) -> DataFrame:
    """Rows of shard tables whose schemas drifted apart, as one table.

    The result has every column any shard declares (in first-seen order). A shard lacking a column
    reads the default another shard declares for it. Columns of the same name must have the same
    type everywhere, else the read fails.
    """
    fields: dict[str, T.StructField] = {}
    for t in tables.values():
        for f in t.schema.fields:
            if f.name in exclude:
                continue
            if f.name in fields and fields[f.name].dataType != f.dataType:
                raise TypeError(
                    f"column {f.name} is {fields[f.name].dataType.simpleString()} on one shard "
                    f"and {f.dataType.simpleString()} on another"
                )
            if f.name not in fields or "CURRENT_DEFAULT" not in (fields[f.name].metadata or {}):
                fields[f.name] = f
    parts = []
    for shard, t in tables.items():
        df = t.read()
        have = set(df.columns)
        cols = [F.col(n) if n in have else default_column(f).alias(n) for n, f in fields.items()]
        parts.append(df.select(F.lit(int(shard)).alias(shard_col), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
