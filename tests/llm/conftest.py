"""Use fewer shuffle partitions for the LLM tests, as each one costs a round trip to a Python worker."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
