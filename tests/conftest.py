"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from shelfcast.session import start_session
from tests import shops

settings.register_profile(
    "spark", deadline=None, max_examples=6, database=None, derandomize=True
)
settings.load_profile("spark")

JVM_OPTIONS = (
    # Run the JVM and session in a time zone with daylight saving time to expose shifts in sale timestamps.
    "-Duser.timezone=America/Santiago",
    # On tiny inputs, startup time matters more than peak throughput.
    "-XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    # Without its native library, Hadoop spawns a process to set each file's permissions.
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = start_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop() -> Path:
    """Return the path to the smallest shared sample dataset."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def larger_sample_shop() -> Path:
    """Return the path to a shared sample dataset with enough history to test model accuracy."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def untidy_shop(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return shops.make_dirty_dataset().write(tmp_path_factory.mktemp("untidy"))


@pytest.fixture(scope="session")
def seasonal_shop(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return shops.make_seasonal_dataset().write(tmp_path_factory.mktemp("seasonal"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return shops.SalesDataBuilder().write(tmp_path_factory.mktemp("empty"))
