"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` must name the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    out = tmp_path_factory.mktemp("out")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("curbside-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.curbside.output.dir", str(out))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
