"""Shared fixtures for the Spark session, data directories and warehouses."""

import os
from pathlib import Path

import pytest

from skyledger.plans.queries import build_scratch_warehouse
from skyledger.session import build_session
from skyledger.storage.warehouse import Warehouse
from tests.support.odd_tables import make_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to check that results are independent of the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # The tests run thousands of tiny, similar jobs, which do not benefit from large memory pages or
            # the optimising JIT compiler.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_data) -> Warehouse:
    """Build all models from the edge-case tables. Tests may add layers but must not modify the models."""
    return build_scratch_warehouse(spark, odd_data)
