"""Shared fixtures for the Spark session and input data directories."""

import os
import sys

import pytest

from kithgraph import build_session
from kithgraph.operators import adjacency
from tests.made_up import generate_edge_case_tables
from tests.support import settings, write_tables

# The tests run many jobs that are too short to benefit from the optimizing (C2) JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process for every local file it creates.
    JAVA_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force large-graph code paths on small graphs: disable auto-broadcast joins and shard high-degree vertices."""
    monkeypatch.setattr(adjacency, "EDGES_PER_PARTITION", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the smallest provided dataset."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a dataset large enough for sketches and samples to give approximate results."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory with small versions of all input tables, containing edge cases and invalid records."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with empty versions of all input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
