"""Shared fixtures for the Spark session and test data."""

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.helpers import TINY_LIMITS
from trackflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, so the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_limits(spark):
    for name, value in TINY_LIMITS.items():
        spark.conf.set(name, value)
    yield
    for name in TINY_LIMITS:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with the default limits and once with ``TINY_LIMITS``."""
    if request.param == "large":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)
