import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from slotrank.operators.ordered import SLICE_ROWS_SETTING
from slotrank.session import get_spark
from slotrank.sources.staging import scratch
from tests.made_up import write_inputs
from tests.support import spark_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        # Enlarge the code cache because one JVM compiles code for thousands of small jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.sql.ui.retainedExecutions": "50",
    }
    session = get_spark("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with scratch(session):
        yield session


def _sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def thin_slices(spark) -> Iterator[None]:
    """Treat groups of more than a few rows as oversized."""
    with spark_settings(spark, {SLICE_ROWS_SETTING: "3"}):
        yield
