"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_archive import write_edge_case_archive
from tracemill.operators import graph, skew
from tracemill.session import build_session
from tracemill.sources.stores import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(root / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # AQE would coalesce small inputs into a single partition and hide partition-boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", 3)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(graph, "MOST_EDGES_PER_TASK", 3)
