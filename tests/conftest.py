"""Shared Spark session and lake fixtures."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from ourives.session import build_session
from ourives.storage.lake import Lake


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--inputs",
        default="sf0.01,awkward",
        help="what to compare jobs with their SQL on: awkward, empty or folders of TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[8]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, so favour fast start-up over peak throughput.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn768m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-input plans: no auto-broadcast or partition coalescing.

    Its time zone is far from UTC and has past DST transitions, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), f"test_{uuid4().hex[:8]}")


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    """Create and return the landing folder for the `lake` fixture."""
    folder = tmp_path / "lake" / "landing" / "files"
    folder.mkdir(parents=True)
    return folder
