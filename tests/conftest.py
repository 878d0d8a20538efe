import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from kindred.operators.predictors import TrainingSet
from kindred.session import build_session
from tests.sample_data import (
    WORKED_TEST,
    WORKED_TRAIN,
    generate_edge_case_tables,
    create_df,
    write_warehouse,
)

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Days and quarters must be in UTC regardless of the session time zone, so test with a non-UTC zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # Tests run many tiny jobs, where the overhead of the JVM's optimising compiler outweighs the benefit.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample warehouse with about 1,000 users."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def worked(spark: SparkSession) -> TrainingSet:
    return TrainingSet(create_df(spark, WORKED_TRAIN))


@pytest.fixture(scope="session")
def worked_test(spark: SparkSession) -> DataFrame:
    return create_df(spark, WORKED_TEST)
