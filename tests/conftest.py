"""Shared pytest fixtures."""

from __future__ import annotations

from pathlib import Path

import pytest

from plumbline.session import build_session
from tests.awkward_tables import write_all
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared SparkSession. Its time zone observes daylight saving time, which must not affect results."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("plumbline tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_slices(spark):
    """Use more shuffle partitions and disable AQE coalescing, so that even small groups span several partitions."""
    overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size, so that even small groups span several record batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture(scope="session")
def tables():
    """Return the path to a test dataset large enough for model evaluation."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    """Return the path to the smallest test dataset."""
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    """Return the path to the test dataset with many nulls, duplicate rows and duplicate keys; skip if it is missing."""
    if not Path(folder := get_data_folder("odd")).is_dir():
        pytest.skip("There are no odd tables in TEST_DATA_DIR.")
    return folder


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    """Generate the synthetic edge-case tables and return their directory."""
    return write_all(tmp_path_factory.mktemp("awkward"))
