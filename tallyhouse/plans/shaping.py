"""Hints and workarounds for cases where the optimizer lacks the information to pick a good plan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits in ``limit_bytes``; otherwise joins shuffle it.

    Adaptive query execution would make the same choice, but only after shuffling the large side.
    """
    return F.broadcast(df) if measure_size_bytes(df) <= limit_bytes else df


def measure_size_bytes(df: DataFrame) -> int:
    """Return the DataFrame's size in bytes when serialized as JSON. Triggers a full scan."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add new, expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse the same
    text for every reference. A generator acts as a barrier to that pushdown.
    """
    computed_df = df.withColumn(
        "_computed", F.struct(*[column.alias(name) for name, column in columns.items()])
    )
    return computed_df.select("*", F.inline(F.array("_computed"))).drop("_computed")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to the default parallelism. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
