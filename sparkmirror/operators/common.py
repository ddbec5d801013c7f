"""Spreading scans of few splits over the cores."""

from __future__ import annotations

from pyspark.sql import DataFrame

def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the session's cores when it arrives in fewer splits.

    Per-row work such as hashing or canonicalising text runs one task per split. Large inputs
    arrive in many splits and pass through unchanged; a table stored as a few large row groups
    would otherwise leave that work on a few cores. Only the plan is inspected, no data is read.
    """
    spark = df.sparkSession
    try:
        splits = df.rdd.getNumPartitions()
        cores = spark.sparkContext.defaultParallelism
    except Exception:  # sessions without RDD access (remote clients) keep the plan as it is
        return df
    return df.repartition(cores) if splits < cores else df
