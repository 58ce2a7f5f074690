"""Streaming file sources, and backfills that replay existing tables through them."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans.shaping import measure_size_bytes
from tallyhouse.sources.files import Folder
from tallyhouse.sources.loads import ARRIVAL_COLUMN
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import get_parquet_path, read_table

BYTES_PER_BATCH = 32 << 30
MIN_BACKFILL_BATCHES = 3

# Ordering columns for tables whose arrival order is not given by an arrival timestamp.
_ARRIVAL_COLUMNS = {"salary_pages": "fetch_id"}
# Marker file containing the ID of a completed staging copy.
_COMPLETION_MARKER = "finished.txt"
# Each write task sorts its rows uncompressed, which takes many times their Parquet size.
_BYTES_PER_FILE = 16 << 20
_ROWS_PER_FILE = 1 << 19
# Small row groups keep read parallelism high even when few tasks wrote the batch.
_ROW_GROUP_BYTES = 2 << 20


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files in ``path``, oldest first, with the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


class Backfill:
    """Replay an existing table as a ``stream`` in arrival order, in batches of up to about ``batch_bytes``.

    Files that are small enough and were written in arrival order are read in place. Otherwise the
    table is staged in the job's ``output`` directory as one load per batch. Spark orders files by
    modification time, which writers cannot set on object stores, so ``advance`` releases the loads to
    the stream one at a time. A restarted job reuses the same staging copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        table: str,
        output: str,
        batch_bytes: int = BYTES_PER_BATCH,
    ):
        staging = Folder(spark, f"{output}/backfill/{table}")
        self._copy = None
        if _COMPLETION_MARKER not in staging.names():
            df = read_table(spark, source, table)
            path = get_parquet_path(source, table)
            arrival_col = _ARRIVAL_COLUMNS.get(table, ARRIVAL_COLUMN)
            size, max_size, in_order = (
                _inspect_files(df, arrival_col)
                if path
                else (measure_size_bytes(df), 0, False)
            )
            num_batches = max(MIN_BACKFILL_BATCHES, math.ceil(size / batch_bytes))
            if in_order and max_size <= size // num_batches:
                self.stream = read_parquet_stream(
                    spark, path, table, size // num_batches
                )
                return
            num_files = max(size // _BYTES_PER_FILE, df.count() // _ROWS_PER_FILE)
            copy_id = uuid.uuid4().hex
            files_per_load = 1 + num_files // num_batches
            _copy_in_loads(
                df,
                arrival_col,
                num_batches,
                files_per_load,
                staging.subfolder(f"{copy_id}/waiting"),
            )
            staging.publish_text(_COMPLETION_MARKER, copy_id)
        self._copy = staging.subfolder(staging.read_text(_COMPLETION_MARKER))
        if not self._copy.names("shown"):
            self.advance()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(
            f"{self._copy.location}/shown/*"
        )

    def advance(self) -> bool:
        """Release the next load, or return False if none remain. Call only after earlier loads are processed."""
        pending = self._copy.names("waiting") if self._copy else []
        if pending:
            self._copy.move(
                f"waiting/{pending[0]}", f"shown/{pending[0].removeprefix('load=')}"
            )
        return bool(pending)


def _inspect_files(df: DataFrame, arrival_col: str) -> tuple[int, int, bool]:
    """Return the total size, the largest file size, and whether modification times follow arrival order."""
    file_stats = df.groupBy(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).agg(F.min(arrival_col).alias("first"), F.max(arrival_col).alias("last"))
    # The unpartitioned window has one row per file, no more than the file listing already on the driver.
    mtime = F.col("file_modification_time")
    window = Window.orderBy("file_modification_time")
    follows_previous = (F.lag(mtime).over(window) < mtime) & (
        F.lag("last").over(window) <= F.col("first")
    )
    flagged = file_stats.withColumn(
        "follows", F.coalesce(follows_previous, F.lit(True))
    )
    size, max_size, in_order = flagged.agg(
        F.sum("file_size"), F.max("file_size"), F.bool_and("follows")
    ).first()
    return size or 0, max_size or 0, bool(in_order)


def _copy_in_loads(
    df: DataFrame, arrival_col: str, num_loads: int, files_per_load: int, target: Folder
) -> None:
    # The row hash spreads rows with the same arrival value across partitions to avoid skew.
    partitioned = df.repartitionByRange(
        num_loads * files_per_load, arrival_col, F.xxhash64(*df.columns)
    )
    loads = partitioned.withColumn(
        "load",
        F.format_string("%08d", F.floor(F.spark_partition_id() / files_per_load)),
    )
    loads.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        "load"
    ).parquet(target.location)
    if not target.names():
        # Even with empty input, a job needs one batch to create its tables.
        df.write.parquet(f"{target.location}/load=0")
