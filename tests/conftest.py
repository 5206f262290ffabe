"""Shared fixtures: a local Spark session and the datasets under TEST_DATA_DIR."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelfcast.session import build_session
from tests.planted import write_synthetic_data
from tests.rough_data import write_dirty_copy
from tests.support import LARGE_SCALE_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m -Dderby.stream.error.file={temp_dir}/derby.log"
    session = build_session(
        "shelfcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_data(small_data, tmp_path_factory) -> str:
    return write_dirty_copy(small_data, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def planted_data(tmp_path_factory) -> str:
    return write_synthetic_data(tmp_path_factory.mktemp("planted"))


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield
