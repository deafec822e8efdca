from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import JobHarness, write_tables
from wakeline.session import (
    MAX_BROADCAST_ROWS,
    MIN_HOT_KEY_ROWS,
    REWRITE_BELOW_BYTES,
    create_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    # Short jobs run faster with the optimising JIT compiler disabled.
    java_options = (
        f"-XX:TieredStopAtLevel=1 -Dderby.stream.error.file={scratch_dir}/derby.log"
    )
    session = create_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{java_options} -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale query plans on small test inputs."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_KEY_ROWS.key, 8)
    session.conf.set(MAX_BROADCAST_ROWS.key, 0)
    session.conf.set(REWRITE_BELOW_BYTES.key, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    # Daylight saving and a half-hour UTC offset expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session", params=["spark", "large_scale"])
def any_scale(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark: SparkSession, data_dir: Path) -> JobHarness:
    return JobHarness(spark, data_dir / "sf0.001")


@pytest.fixture(scope="session")
def large(spark: SparkSession, data_dir: Path) -> JobHarness:
    return JobHarness(spark, data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(
    large_scale: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> JobHarness:
    return JobHarness(
        large_scale,
        write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> JobHarness:
    return JobHarness(spark, write_tables(tmp_path_factory.mktemp("empty")))
