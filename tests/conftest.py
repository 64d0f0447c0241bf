"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from tallyhouse.scratch import CHECKPOINT_DIR_SETTING
from tallyhouse.session import session_builder
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.tables.warehouse import Warehouse
from tests.inputs import (
    LARGE_DATA_SETTINGS,
    generate_edge_case_tables,
    write_raw_tables,
)

# The tests run thousands of short queries, so compilation time outweighs execution time.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-Duser.timezone=UTC -Dderby.system.home={base_dir} {_FAST_STARTUP_JVM_OPTIONS}"
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Apply `LARGE_DATA_SETTINGS` for the duration of the test."""
    for name, value in LARGE_DATA_SETTINGS.items():
        configure(name, value)


@pytest.fixture
def warehouse(spark):
    """Create a warehouse backed by a new, empty scratch schema."""
    return Warehouse(spark)


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the directory of the sf0.01 sample tables."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of edge-case tables, each split across three files."""
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory in which every raw table exists but is empty."""
    return write_raw_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())
    )
