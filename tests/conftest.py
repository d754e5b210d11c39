import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterlake import Store, build_session
from meterlake.operators.sizing import TASK_ROWS_SETTING
from meterlake.operators.slices import SLICE_ROWS_SETTING

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session whose time zone is neither UTC nor local, as results must not depend on it."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "8g",
        # On small tables the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale_spark(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables by disabling auto-broadcast and slicing days."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(SLICE_ROWS_SETTING, "3")
    return session


@pytest.fixture(scope="session")
def small_task_spark(spark: SparkSession) -> SparkSession:
    """Return a session that targets ten rows per task."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "10")
    return session


@pytest.fixture(params=["spark", "large_scale_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    return _tables("sf0.01")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store.create(spark, tmp_path / "store")
