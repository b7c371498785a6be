"""Shared fixtures for the Spark session and source data directories."""

import pytest

from callweave.session import build_session
from callweave.storage.warehouse import Warehouse
from tests import small_world
from tests.support import get_env_folder_or_skip, write_sources

# The tests run thousands of tiny jobs, which favors fast JIT compilation and a simple garbage collector.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark():
    """A Spark session with a large UTC offset, to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling partition coalescing and automatic broadcast joins."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def sample_dir():
    """Path to generated tables with about a hundred companies."""
    return str(get_env_folder_or_skip("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Path to generated tables with about ten companies."""
    return str(get_env_folder_or_skip("TEST_DATA_DIR") / "sf0.001")


@pytest.fixture(scope="session")
def world_dir(tmp_path_factory):
    """Path to the hand-written ``small_world`` tables."""
    return write_sources(tmp_path_factory.mktemp("world"), small_world.TABLES)


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
