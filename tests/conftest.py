"""Shared Spark session and data locations for the tests.

``TEST_DATA_DIR`` must name the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for outputs of one test."""
    return tempfile.mkdtemp(prefix="ledgerlens-out-")
