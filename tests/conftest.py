"""Shared fixtures: one local Spark session per test run and the test data
folder, taken from the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest

from sumario.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sumario-tests-")
    session = build_session(
        "sumario-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": scratch + "/checkpoints",
              "spark.sumario.output.dir": scratch + "/out",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="sumario-case-")
