"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linkcast.settings import HUB_NEIGHBORS, SLICE_ROWS
from tests.support.awkward_tables import write_edge_case_tables

SMALL_SLICE_CONF = {SLICE_ROWS: 8, HUB_NEIGHBORS: 30}
FAST_PLANNING_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.wholeStage": False,
}


@pytest.fixture(scope="session")
def spark():
    """Return a session tuned for tiny inputs, with slices small enough to trigger hot-key handling."""
    conf = {
        **SMALL_SLICE_CONF,
        **FAST_PLANNING_CONF,
        "spark.sql.shuffle.partitions": 3,
        "spark.default.parallelism": 3,
        "spark.sql.codegen.cache.maxEntries": 5000,
        "spark.sql.artifact.isolation.enabled": False,
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": 10,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-Xms4g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=1g"
            " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+IgnoreUnrecognizedVMOptions"
        ),
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory that contains the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with hubs, hot keys, nulls and duplicates."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)
