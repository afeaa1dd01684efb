"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from adlogs.session import build_session
from adlogs.sources.warehouse import Warehouse
from tests import odd_data

# Small test jobs finish too quickly to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[4]",
        {
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "3g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "1",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def far_from_utc(spark: SparkSession) -> None:
    """Use a large UTC offset to catch results that depend on the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing so small inputs span several tasks, like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_source() -> str:
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_data.write_source(
        tmp_path_factory.mktemp("odd"), odd_data.make_edge_case_inputs()
    )


@pytest.fixture(params=["medium_source", "odd_source"])
def either_source(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
