"""Shared fixtures for the Spark session and raw test datasets."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import start_session
from tests.shops import generate_dirty_shop, make_clean_shop, write_shop

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session with a large UTC offset to expose time zone dependencies."""
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def conf(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a Spark config option for the duration of the test."""
    original_values = {}

    def set_option(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def tidy_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a four-user dataset that passes every check and can be verified by hand."""
    return write_shop(tmp_path_factory.mktemp("tidy"), make_clean_shop())


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with nulls, duplicates, ties, orphans and late-arriving rows."""
    return write_shop(tmp_path_factory.mktemp("messy"), generate_dirty_shop(seed=1))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every raw table is empty."""
    return write_shop(tmp_path_factory.mktemp("empty"), {})
