"""Shared fixtures.

The Spark session uses a non-UTC time zone to verify that results do not depend on it, and retries
a failed task once, as a cluster would.
"""

import os

import pytest

from sunledger.session import build_session
from tests.awkward import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "sunledger tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
            " -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def snapshot():
    """Return the path to a snapshot of a small fleet."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path to an edge-case snapshot with nulls, duplicates, ties and boundary values."""
    return write_snapshot(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session", params=["snapshot", "awkward"])
def tables(request):
    """Parametrise a test over the ``snapshot`` and ``awkward`` paths."""
    return request.getfixturevalue(request.param)
