"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from bevmart.session import create_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    session = create_session(
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": warehouse_dir},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Sample tables at the smallest scale factor."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(data_dir) -> str:
    """Sample tables with enough customers to measure model accuracy."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Small synthetic tables with nulls, duplicates, ties and skewed keys."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """All input tables, with no rows."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    """Parametrize a test over the realistic sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that tiny inputs still span several tasks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
