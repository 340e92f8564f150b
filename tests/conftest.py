"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from rivalgauge.session import local_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a large, fractional UTC offset to catch jobs that depend on the session time zone.
    # Retry a failed task once, as a cluster would retry it.
    settings = {
        "spark.master": "local[*,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "4",
    }
    session = local_session("*", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory of the medium-sized sample tables (scale factor 0.01)."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_rows(spark, tmp_path_factory):
    """Write small edge-case tables with many nulls, ties, duplicates and malformed strings."""
    return write_tables(tmp_path_factory.mktemp("odd"), **awkward.tables())


@pytest.fixture(scope="module", params=["sample", "odd_rows"])
def inputs(request):
    """Parametrize a test over the sample and edge-case input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes rows as input tables and returns their directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "inputs", **rows_by_table)


@pytest.fixture
def output(tmp_path):
    """Return an output directory whose name Spark would interpret as a glob pattern."""
    return tmp_path / "out [1]"
