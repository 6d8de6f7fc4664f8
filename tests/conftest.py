"""Shared fixtures: one local Spark session and the test table folders.

The folder that holds the scale-factor folders (sf0.001, sf0.01, sf0.1) and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark import SparkConf

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test tables", returncode=2)
    return value


@pytest.fixture(scope="session")
def spark():
    from eventlens.session import event_session

    scratch = tempfile.mkdtemp(prefix="eventlens-tests-")
    conf = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse"}
    probe = SparkConf()
    if not probe.get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a local scratch folder stands in for the cluster's shared folder.
        conf["spark.checkpoint.dir"] = f"{scratch}/checkpoints"
    session = event_session(master="local[4]", app_name="eventlens-tests", **conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return os.path.join(data_dir(), "sf0.01")
