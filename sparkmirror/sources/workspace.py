"""Shared scratch space for jobs that stage, back up or checkpoint data.

Jobs write intermediate tables under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. When the session has none (a local session, as in tests), a fresh
local folder is created and registered as the checkpoint directory. A cluster session without the
setting is refused: a machine-local folder would lose data when an executor is lost.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Checkpoint directory of the session, created for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return str(sc.getCheckpointDir())
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkmirror-"))
    return str(sc.getCheckpointDir())


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of the job ``name``."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so no later step repeats its work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
