"""Shared fixtures for the Spark session and test data sets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from caremill.operators.joins import ROWS_PER_SLICE_SETTING
from caremill.session import build_session, session_settings
from caremill.sinks.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "caremill-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Deliberately not UTC, to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans: disable automatic broadcast joins and treat keys with 20 rows as hot keys."""
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_SLICE_SETTING: "20"},
    ):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a data set of about 1,000 patients with realistic data quality issues."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Return the path to a data set ten times the size of ``small_data``, enough to evaluate estimates and models."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
