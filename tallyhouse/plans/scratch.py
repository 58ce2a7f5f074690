"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.shaping import measure_size_bytes
from tallyhouse.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_MIN_FILE_BYTES = 1 << 20
_MAX_FILE_BYTES = 64 << 20


def is_local_mode(spark: SparkSession) -> bool:
    """Return True in local mode, where tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Without it, local mode gets one for the life of the process."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint and return it with its lineage truncated."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_coalesced(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but coalesce by data size to avoid small files. Row order is not preserved."""
    with _coalesce_by_size(rows) as coalesced_df:
        return materialize(coalesced_df)


@contextmanager
def _coalesce_by_size(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the DataFrame coalesced according to its size, for writing inside the ``with`` block.

    A checkpoint writes a file for every partition, even an empty one, and on a mounted filesystem Hadoop may
    spawn a process per file. Adaptive query execution (AQE) coalesces small partitions when enabled.
    Otherwise the data is computed at full parallelism, persisted to executor disk, measured and coalesced.
    """
    spark = rows.sparkSession
    if all(spark.conf.get(key).lower() == "true" for key in _AQE_COALESCE_KEYS):
        yield rows
        return
    parallelism = spark.sparkContext.defaultParallelism
    was_cached = rows.storageLevel != StorageLevel.NONE
    cached_df = rows if was_cached else rows.persist(StorageLevel.DISK_ONLY)
    try:
        size = measure_size_bytes(cached_df.coalesce(parallelism))
        yield cached_df.coalesce(
            max(
                min(size // _MIN_FILE_BYTES, parallelism),
                math.ceil(size / _MAX_FILE_BYTES),
                1,
            )
        )
    finally:
        if not was_cached:
            cached_df.unpersist()


class Workspace(Folder):
    """A temporary directory for one job's intermediate files, removed when the ``with`` block exits.

    Unlike checkpoints, its tables use columnar compression and allow reads to skip unneeded data.
    Any result used after the block must be materialized inside it. For jobs with many small tables,
    set ``pack`` to coalesce their files by size, as ``materialize_coalesced`` does.
    """

    def __init__(self, spark: SparkSession, label: str, *, pack: bool = False):
        super().__init__(spark, make_scratch_path(spark, label))
        self._pack = pack

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove("")

    def table(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame as Parquet and read it back, truncating its lineage."""
        path = f"{self.location}/{uuid.uuid4().hex}"
        with _coalesce_by_size(rows) if self._pack else nullcontext(rows) as output_df:
            output_df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)
