"""Readers for the source tables of a replication deployment, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmirror.functions.dates import day_partition
from sparkmirror.sources.schemas import EVENT_COLUMNS, PARTITION_COLUMN, SOURCE_SCHEMAS


def source_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``base_dir``, read with its declared schema."""
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source table {name}")
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(base_dir, name))


def stored_columns(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str]) -> DataFrame:
    """Those of ``columns`` that the files of table ``name`` really hold, with the types they have there."""
    stored = spark.read.parquet(source_path(base_dir, name))
    return stored.select(*[c for c in columns if c in stored.columns])


def with_day(df: DataFrame, ts: str = "event_time", name: str = PARTITION_COLUMN) -> DataFrame:
    """``df`` plus its day partition column."""
    return df.withColumn(name, day_partition(F.col(ts)))


def event_rows(df: DataFrame) -> DataFrame:
    """The ten event columns of ``df`` plus the day partition ``p`` of ``event_time``."""
    return with_day(df.select(*EVENT_COLUMNS))


def read_events(spark: SparkSession, base_dir: str, name: str = "telemetry") -> DataFrame:
    """Events table ``name`` (ten columns plus ``p``) of ``base_dir``."""
    return event_rows(read_source(spark, base_dir, name))


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None, max_bytes: int | None = None, base: str | None = None
) -> DataFrame:
    """Parquet files under ``path`` as a stream, the oldest first.

    A micro-batch takes at most ``max_files`` files, or files of ``max_bytes`` together but at least one.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        # Files listed but not yet taken are not kept, so every batch chooses among all that wait.
        reader = reader.option("maxBytesPerTrigger", max_bytes).option("maxCachedFiles", 0)
    if base:
        reader = reader.option("basePath", base)
    return reader.parquet(path)


def stream_source(
    spark: SparkSession, base_dir: str, name: str, max_files: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Table ``name`` of ``base_dir`` as a file stream with its declared schema (see :func:`stream_files`).

    A table stored as one file is matched by a one-file pattern (the file stream source only
    lists folders and patterns); a folder streams every file added to it.
    """
    from sparkmirror.sources import fs

    path = source_path(base_dir, name)
    if fs.is_file(spark, path):
        return stream_files(spark, f"{path[:-1]}[{path[-1]}]", SOURCE_SCHEMAS[name], max_files, max_bytes, base_dir)
    return stream_files(spark, path, SOURCE_SCHEMAS[name], max_files, max_bytes)
