"""Shared fixtures: one local Spark session and the folder of sample tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
The session runs in a non-UTC time zone on purpose: every result must be
independent of it.
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("encore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def folder():
    """The sf0.01 table set."""
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder():
    """A small table set with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_dir(), "odd")
