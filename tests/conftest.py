"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB connection.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the ``TEST_DATA_DIR``
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from comparing import duck
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sparkmirror-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkmirror-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def con(sf_dir):
    return duck(sf_dir)


@pytest.fixture(scope="session")
def data_root_dir() -> str:
    return data_root()
