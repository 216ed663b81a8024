import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from kerbline.models.scoring import Models
from kerbline.models.store import ModelFolder
from kerbline.operators import slices
from kerbline.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        # Four cores, with one retry for a failed task.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        # Far from UTC, to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("kerbline tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Split even small inputs into several slices, to exercise the large-table code path."""
    spark.conf.set(slices.SMALL_TABLE_SETTING, "1")
    yield
    spark.conf.unset(slices.SMALL_TABLE_SETTING)


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir, models_from=small_dir)
    return data_dir


@pytest.fixture(scope="session")
def models(spark: SparkSession, small_dir: str) -> Models:
    return ModelFolder(spark, small_dir).load()
