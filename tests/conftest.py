import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rollbook.frames import create_local_dataframe
from rollbook.session import build_session, temporary_settings
from rollbook.store import Store
from tests.extracts import write_dirty_extract
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extract(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def extract(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough_extract(small_extract, tmp_path_factory) -> str:
    return write_dirty_extract(small_extract, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force skew handling, many tasks and no automatic broadcast joins, even on small inputs."""
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield
