import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from loanloom.session import create_session
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    SETTINGS_BY_DATASET,
    settings,
    write_tables,
)

hypothesis_settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local SparkSession that retries each failed task once, to mimic task retries on a cluster."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """A warehouse with the six tables, all empty."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.create_tables()
    return warehouse


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> TableFolder:
    return TableFolder(spark, awkward_dir)


@pytest.fixture(scope="session")
def data_dirs(sample_data, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(sample_data / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(params=SETTINGS_BY_DATASET)
def data_dir(request, spark, data_dirs) -> Iterator[str]:
    """Yield each dataset's directory with its Spark settings applied."""
    with settings(spark, SETTINGS_BY_DATASET[request.param]):
        yield data_dirs[request.param]
