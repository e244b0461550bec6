"""Shared pytest fixtures for the Spark session and test configuration."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spanwise.plans.slices import SLICE_ROWS_SETTING
from tests.support import create_local_session, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slice size so that groups of a few dozen rows are treated as skewed."""
    with settings(spark, {SLICE_ROWS_SETTING: "12"}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default plan and the sliced plan for skewed groups."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
