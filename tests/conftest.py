"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample data sets."""

import os
from pathlib import Path

import pytest

from forecourt.runtime.session import session_builder
from tests.awkward_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Pacific/Honolulu")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))
