"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tabwright.session import local_session


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = local_session("tabwright tests", cores=min(os.cpu_count() or 2, 8))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the directory of tables with a few hundred rows."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of tables with a few thousand rows, enough to evaluate model quality."""
    return sample_data_dir("sf0.01")
