"""Read and replace relational database tables over JDBC."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.scratch import materialize, is_local_mode
from tallyhouse.sources.schemas import cast_to_schema, parse_varchar_length

# Environment variables for the JDBC URL and connection properties.
URL_ENV_VAR = "TALLYHOUSE_DB_URL"
CREDENTIAL_ENV_VARS = {
    "user": "TALLYHOUSE_DB_USER",
    "password": "TALLYHOUSE_DB_PASSWORD",
}

_EMBEDDED_DB_URL = "jdbc:derby:memory:tallyhouse;create=true"
_ROW_ID = "staged_row_id"
# Databases that measure VARCHAR length in UTF-16 code units rather than characters.
_UTF16_LENGTH_DATABASES = ("Apache Derby", "H2")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits how many tasks access the database concurrently."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_environment(cls, url: str, **settings: int) -> "Database":
        """Create settings for ``url``, using credentials from environment variables if set."""
        env_vars = CREDENTIAL_ENV_VARS.items()
        return cls(
            url,
            {key: os.environ[name] for key, name in env_vars if name in os.environ},
            **settings,
        )

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database configured in the environment, falling back to embedded Derby in local mode only."""
        if url := os.environ.get(URL_ENV_VAR):
            return cls.from_environment(url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_ENV_VAR} to a database that all executors can reach"
            )
        # Additional writers only increase contention in the embedded database.
        return cls(_EMBEDDED_DB_URL, connections=4)

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, using parallel range partitions on the integer column ``split_by`` if given."""
        reader = spark.read.format("jdbc").options(
            url=self.url,
            dbtable=table,
            fetchsize=self.batch_size,
            preferTimestampNTZ=True,
            **self.properties,
        )
        df = reader.load()
        if split_by is None:
            return df
        # Match case-insensitively because databases case-fold unquoted identifiers differently.
        partition_column = next(
            (name for name in df.columns if name.lower() == split_by.lower()), split_by
        )
        with self._connect(spark) as connection:
            lower_bound, upper_bound = connection.extremes(table, partition_column)
        partition_options = {
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }
        return reader.options(
            partitionColumn=partition_column, **partition_options
        ).load()

    def replace_table(
        self, df: DataFrame, table: str, column_types: Mapping[str, str]
    ) -> None:
        """Recreate ``table`` with the declared column types and load ``df`` into it.

        Every value is validated against its type before the database is modified. Executors then
        insert batches into a staging table, and a single transaction drops, recreates and populates the
        target. Where DDL is transactional, as in PostgreSQL, the replacement is atomic for readers.
        """
        df_with_ids = materialize(
            cast_to_schema(df, column_types).withColumn(
                _ROW_ID, F.monotonically_increasing_id()
            )
        )
        schema, dot, _ = table.rpartition(".")
        staging_table = f"{schema}{dot}staging_{uuid.uuid4().hex[:16]}"
        with self._connect(df.sparkSession) as connection:
            try:
                self._stage(df_with_ids, staging_table)
                has_duplicates = connection.count(staging_table) != df_with_ids.count()
                connection.swap_in(staging_table, table, column_types, has_duplicates)
            finally:
                connection.execute(*connection.drop_if_present(staging_table))

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, staging_table, properties=dict(self.properties))

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator["_Connection"]:
        java = spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        handle = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield _Connection(handle)
        finally:
            handle.close()


class _Connection:
    """Driver-side connection for statements that Spark's JDBC source cannot issue. It transfers no table rows."""

    def __init__(self, handle):
        self._handle = handle
        self._statement = handle.createStatement()
        self._quote_mark = handle.getMetaData().getIdentifierQuoteString()
        self._product = handle.getMetaData().getDatabaseProductName()

    def count(self, table: str) -> int:
        return self._number(f"SELECT COUNT(*) FROM {table}")

    def extremes(self, table: str, column: str) -> list[int]:
        """Return a column's minimum and maximum, or 0 for both if it has no non-null values."""
        return [
            self._number(f"SELECT {agg_func}({self._quoted(column)}) FROM {table}")
            for agg_func in ("MIN", "MAX")
        ]

    def drop_if_present(self, table: str) -> list[str]:
        """Return the statements to drop a table if it exists. Not all databases support ``DROP TABLE IF EXISTS``."""
        try:
            self._statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
        except Py4JJavaError:
            return []
        return [f"DROP TABLE {table}"]

    def swap_in(
        self,
        staging_table: str,
        table: str,
        column_types: Mapping[str, str],
        has_repeats: bool,
    ) -> None:
        columns = {
            self._quoted(name): self._declared(sql_type)
            for name, sql_type in column_types.items()
        }
        column_definitions = ", ".join(
            f"{name} {sql_type}" for name, sql_type in columns.items()
        )
        select_list = ", ".join(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in columns.items()
        )
        source_query = f"SELECT {select_list} FROM {staging_table}"
        if has_repeats:
            # Deduplicate by row ID: a task lost just after committing is retried and stages its rows twice.
            dedup_query = f"SELECT DISTINCT {self._quoted(_ROW_ID)}, {select_list} FROM {staging_table}"
            source_query = f"SELECT {', '.join(columns)} FROM ({dedup_query}) staged"
        self.execute(
            *self.drop_if_present(table),
            f"CREATE TABLE {table} ({column_definitions})",
            f"INSERT INTO {table} {source_query}",
        )

    def execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        self._handle.setAutoCommit(False)
        try:
            for statement in statements:
                self._statement.execute(statement)
            self._handle.commit()
        except BaseException:
            self._handle.rollback()
            raise
        finally:
            self._handle.setAutoCommit(True)

    def _number(self, query: str) -> int:
        result_set = self._statement.executeQuery(query)
        result_set.next()
        value = result_set.getLong(1)
        result_set.close()
        return value

    def _declared(self, sql_type: str) -> str:
        """Return the DDL type, doubling VARCHAR lengths measured in UTF-16 code units to avoid truncation."""
        length = parse_varchar_length(sql_type)
        return (
            f"VARCHAR({2 * length})"
            if length and self._product in _UTF16_LENGTH_DATABASES
            else sql_type
        )

    def _quoted(self, name: str) -> str:
        quote = self._quote_mark
        return f"{quote}{name.replace(quote, quote * 2)}{quote}"
