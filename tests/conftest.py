"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from epimart.runtime import build_session
from epimart.storage.warehouse import Warehouse
from tests import samples

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Use four cores and allow one task retry for tests that inject failures.
    session = build_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write deliveries for a few districts that combine every kind of data quality issue."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "small_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the edge-case, generated and empty input tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_splits(spark):
    """Shrink input partitions so that even a small file is read by several tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def deliver(tmp_path_factory):
    """Return a function that writes rows to a new input directory; omitted tables are empty."""
    return lambda **tables: samples.write_tables(
        tmp_path_factory.mktemp("tables"), **tables
    )


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, warehouse_dir) -> Warehouse:
    return Warehouse(spark, warehouse_dir)
