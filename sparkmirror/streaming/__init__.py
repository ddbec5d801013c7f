"""Structured Streaming jobs: push, landing and change-log replay."""

from __future__ import annotations

import zlib

from pyspark.sql import SparkSession

from sparkmirror.sources import fs


def run_prefix(spark: SparkSession, checkpoint: str) -> str:
    """Token prefix naming a stream by its checkpoint location.

    Micro-batch ids restart at 0 under a new checkpoint, so exactly-once markers are keyed by this
    prefix plus the batch id: a stream started afresh never mistakes its batches for another's.
    """
    return f"r{zlib.crc32(fs.qualify(spark, checkpoint).encode()):08x}-"
