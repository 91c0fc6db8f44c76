"""Shared fixtures: one local Spark session and the folders of the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="zonefare-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("zonefare-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_dir("sf0.1")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="zonefare-run-")
