from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stallbook.session import build_session
from stallbook.sources import rewrites
from tests.market import MarketBuilder, dirty_market
from tests.support import as_if_large, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks once, since a cluster would also retry them.
    session = build_session("local[*, 2]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory containing the sample tables at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return dirty_market().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return MarketBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large(spark) -> Iterator[None]:
    with as_if_large(spark):
        yield


@pytest.fixture
def file_by_file(spark, monkeypatch) -> Iterator[None]:
    """Split tables into many files and treat them as too large for a full rewrite."""
    monkeypatch.setattr(rewrites, "REWRITE_BYTES", 1)
    monkeypatch.setattr(rewrites, "SMALL_FILE_BYTES", 0)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 20}):
        yield
