"""Shared fixtures: a session-scoped SparkSession, a per-test lakehouse and test data directories."""

import os
from pathlib import Path

import pytest

from tests.sample_tables import write_empty_tables, write_edge_case_tables
from tests.support import arrow_table
from triagelake.session import build_session
from triagelake.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session with one retry per task and a non-UTC time zone, to catch time-zone-dependent results."""
    return build_session(
        "local[*,2]",
        {
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples, or from dicts with a subset of the columns."""
    return lambda rows, schema: spark.createDataFrame(arrow_table(rows, schema))


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse.under(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def tiny_tables():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(sample_tables, tmp_path_factory):
    return write_edge_case_tables(sample_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tiny_tables, tmp_path_factory):
    return write_empty_tables(tiny_tables, tmp_path_factory.mktemp("empty"))


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
