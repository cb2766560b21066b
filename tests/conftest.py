import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kickstand.operators.skew import ROWS_PER_SALT_SETTING
from kickstand.session import build_session
from kickstand.storage.warehouse import Warehouse
from tests.awkward_network import generate_edge_case_tables
from tests.builders import DataFolder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("kickstand-tests", "local[4]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that runs small tables through the large-table code paths.

    Automatic broadcast joins and partition coalescing are disabled, and the salting threshold is
    low enough that a few rows make a hot key.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    session.conf.set(ROWS_PER_SALT_SETTING, "10")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset: about 70 stations over two months."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small edge-case dataset of ties, boundary values and malformed rows."""
    return (
        DataFolder(spark, tmp_path_factory.mktemp("awkward"))
        .add(**generate_edge_case_tables())
        .data_dir
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def data(spark: SparkSession, tmp_path: Path) -> DataFolder:
    """Return a data directory of empty tables for the test to populate."""
    return DataFolder(spark, tmp_path / "data")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
