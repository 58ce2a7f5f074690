"""Read input tables by name from Parquet, a catalog or a JDBC database."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.schemas import SCHEMAS, check_schema

_CATALOG_PREFIX = "catalog:"


def read_table(
    spark: SparkSession, source: str, table: str, *, check: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    ``source`` is a directory containing ``<table>.parquet``, ``catalog:<database>`` or a JDBC URL.
    Parquet is read with the declared schema, which skips schema inference but reads missing columns
    as null. Set ``check`` to validate the file schema against the declared schema first.
    """
    schema = SCHEMAS[table]
    if path := get_parquet_path(source, table):
        return (
            check_schema(spark.read.parquet(path), table)
            if check
            else spark.read.schema(schema).parquet(path)
        )
    if source.startswith(_CATALOG_PREFIX):
        return check_schema(
            spark.table(f"{source.removeprefix(_CATALOG_PREFIX)}.{table}"), table
        )
    df = Database.from_environment(source).read(spark, table, split_by=schema.names[0])
    return df.select(
        *[df[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def get_parquet_path(source: str, table: str) -> str | None:
    """Return the table's Parquet path, or None for a catalog or JDBC source."""
    return (
        None
        if source.startswith((_CATALOG_PREFIX, "jdbc:"))
        else f"{source}/{table}.parquet"
    )
