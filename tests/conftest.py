"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from pathlib import Path

import pytest

from fairskies.operators import ordering
from fairskies.session import get_session
from fairskies.sources.warehouse import Warehouse
from tests import awkward_tables

# The tables are small, so run time is dominated by compilation and by the process Hadoop spawns for every new file.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
if sys.platform == "linux":
    _FAST_STARTUP_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with DST, since results must not depend on the session time zone."""
    session = get_session(
        "fairskies-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge-case tables and return their directory."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(folder, awkward_tables.build())
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write every input table with no rows and return their directory."""
    folder = tmp_path_factory.mktemp("empty")
    awkward_tables.write(folder, {})
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse at a path that requires URI escaping."""
    return Warehouse(spark, str(tmp_path / "weather data"), city_buckets=4)


@pytest.fixture
def tiny_slices(monkeypatch) -> None:
    """Lower ``SLICE_SIZE`` so that small inputs exercise the sliced plans used for very large data."""
    monkeypatch.setattr(ordering, "SLICE_SIZE", 5)
