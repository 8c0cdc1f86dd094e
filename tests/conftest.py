"""Shared fixtures for the Spark session and the extract folders."""

from __future__ import annotations

import os

import pytest

from crewgauge.session import build_session
from crewgauge.workspace import Workspace
from tests.awkward import generate_edge_case_extracts
from tests.builders import NO_BROADCAST_CONF, settings, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "crewgauge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The inputs are so small that the JVM's optimising compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Tests that simulate shuffle output loss trigger far more stage retries than a real cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_extracts()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    empty_tables = {
        name: table.slice(0, 0) for name, table in generate_edge_case_extracts().items()
    }
    return write_extracts(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def workspace(spark):
    return Workspace.create(spark, "test")


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield
