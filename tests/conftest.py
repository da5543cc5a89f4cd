"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sondeline.session import get_local_session
from tests import odd_fleet
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """SparkSession with a non-UTC time zone, to verify that results do not depend on the session time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the provided sample dataset with 60 sensors."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to the provided sample dataset with 600 sensors."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to an edge-case dataset with ties, boundary cases and invalid values."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_fleet.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
