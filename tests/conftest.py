"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallyhouse.plans.store import Store
from tallyhouse.session import create_session
from tests.building import write_tables
from tests.hostile_data import generate_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving, to verify that results do not depend on it."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = create_session(min(os.cpu_count() or 2, 8), settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def extract_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample extracts sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample extract."""
    return extract_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to an extract large enough to test the accuracy of estimates."""
    return extract_dir("sf0.1")


@pytest.fixture(scope="session")
def hostile_rows() -> dict[str, list[dict]]:
    """Generate adversarial rows with nulls, duplicates, key collisions and boundary values."""
    return generate_adversarial_tables(seed=1)


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, hostile_rows) -> str:
    """Write the adversarial rows to a data directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("hostile"), **hostile_rows)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create a store backed by an empty output directory."""
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
