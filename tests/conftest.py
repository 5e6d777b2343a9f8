"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.awkward_data import write_edge_case_data
from wardlens.session import build_session

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    max_examples=6,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "wardlens-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a dataset with about 2,000 visits."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a dataset with about 20,000 visits."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))
