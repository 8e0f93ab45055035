"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from propensa.plans.workspace import Workspace
from propensa.session import build_session
from tests.support import awkward


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, so fast C1 JIT compilation pays off and C2 does not.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Disable coalescing so that tiny inputs span multiple range partitions, as large ones do.
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def small_dir():
    """Directory of the smallest sample tables."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory of sample tables with enough labelled rows to train a model."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Directory of sample tables that are too large for a sketch to be exact."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of tables with a few hundred synthetic rows, mostly edge cases."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())
