from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tidebook.session import build_session
from tidebook.warehouse import Warehouse

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # A time zone with a half-hour offset and DST exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Tuned for thousands of tiny jobs rather than a few large ones.
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=512m",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("tidebook-tests", "local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.create(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
