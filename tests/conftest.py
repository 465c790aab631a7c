"""Shared fixtures for the Spark session and input tables."""

import os

import hypothesis
import pytest

from corate import build_session
from tests.odd_tables import write_edge_case_tables

# Every example runs slow Spark jobs, so use a few deterministic examples with no deadline.
hypothesis.settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            # Tiny inputs do not benefit from large memory pages or the optimizing JIT compiler.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "3",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark config options for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path of a dataset large enough for accuracy assertions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
