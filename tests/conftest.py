"""Shared fixtures for the Spark session and sample tables."""

import os
import uuid

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import Database

# Every example runs Spark jobs, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            # The JVM's optimising compiler costs more than it saves on inputs this small.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
            ),
            "spark.ui.showConsoleProgress": "false",
            # A zone with daylight saving exposes any dependence on the session's time zone.
            "spark.sql.session.timeZone": "America/Toronto",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def unmerged_spark(spark: SparkSession) -> SparkSession:
    """Return a session with AQE shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def database() -> Database:
    """Return a new, empty in-memory Derby database in the driver JVM."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2)
