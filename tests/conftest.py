from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lapsewatch.session import build_session
from lapsewatch.sources.tables import Tables
from tests.awkward import write_edge_case_tables
from tests.helpers import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with a large UTC offset to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="session")
def small(spark, small_dir) -> Tables:
    return Tables(spark, small_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield
