from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from courtledger.session import build_session
from courtledger.sources.catalog import Database
from tests.compare import StatementRunner
from tests.rough import write_dirty_landing_area


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def database(spark) -> Database:
    return Database.scratch(spark)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to a landing area with about 40,000 box scores."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_folder(tmp_path_factory) -> str:
    """Path to a small landing area with far more data quality issues and edge cases than the samples."""
    return write_dirty_landing_area(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        tmp_path_factory.mktemp("rough"),
    )


@pytest.fixture(scope="session")
def sample_sql(sample_folder) -> StatementRunner:
    return StatementRunner(sample_folder)


@pytest.fixture(scope="session")
def rough_sql(rough_folder) -> StatementRunner:
    return StatementRunner(rough_folder)
