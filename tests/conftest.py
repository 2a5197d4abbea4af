"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.graph import propagation
from footfall.operators import running
from footfall.runtime import build_session
from tests import odd_tables
from tests.topics import TopicProducer


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory of edge cases: ties, nulls, duplicates and malformed text."""
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with empty tables."""
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate a large dataset by making a few rows span many blocks and partitions."""
    monkeypatch.setattr(running, "BLOCK_BITS", 2)
    monkeypatch.setattr(propagation, "FEWEST_ARCS_PER_TASK", 10)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    if request.param == "odd":
        request.getfixturevalue("small_blocks")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def new_table() -> Callable[[], str]:
    """Return a factory for unique table names, each in a schema that does not exist yet."""
    return lambda: f"schema_{uuid.uuid4().hex}.target"


@pytest.fixture
def feed(tmp_path: Path) -> TopicProducer:
    """Return a producer for an empty topic."""
    return TopicProducer(tmp_path / "topic")
