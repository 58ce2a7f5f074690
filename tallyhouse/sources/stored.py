"""Parquet tables with atomic commits, so an interrupted job never leaves a partial write visible.

Spark's overwrite mode deletes the old files before the new ones exist, and cannot read from the
directory it is writing to. Each write therefore goes to a new directory, and a small commit file
then lists the directories that make up the table::

    <table>/data/<write_id>/slice=2022-08/*.parquet
    <table>/commits/00000002.json

The commit file also stores the job's progress, so data and progress are committed atomically. Writes
never delete files; ``unused_paths`` lists what a retention policy may remove. Concurrent writers are
not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder

MergeFunction = Callable[[DataFrame], DataFrame]

KEYS_PER_PARTITION = 1 << 18

_PARTITION_COLUMN = "slice"
_DEFAULT_PARTITION = "default"
# Up to this many partitions, every task writes a file per partition to avoid an extra shuffle.
_SMALL_PARTITION_COUNT = 16


@dataclass
class _Commit:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)


def partition_by_key_block(
    key: str, block_size: int = KEYS_PER_PARTITION, num_partitions: int = 4096
) -> Column:
    """Return a partition expression that co-locates adjacent keys, so loading recent keys touches few partitions.

    Block numbers wrap around, which bounds the partition count for any key distribution. Old and new
    keys then share partitions, so choose ``block_size`` for the full expected key range. It must not
    change during the lifetime of a table.
    """
    return F.pmod(F.floor(F.col(key) / block_size), F.lit(num_partitions))


def partition_by_month(timestamp: Column | str) -> Column:
    """Return a partition expression that truncates ``timestamp`` to the first day of its month."""
    return F.trunc(timestamp, "month")


def make_sum_merger(*keys: str) -> MergeFunction:
    """Return a merge function for additive totals that groups by ``keys`` and sums every other column."""

    def sum_by_key(rows: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in rows.columns if name not in keys
        ]
        return rows.groupBy(*keys).agg(*sum_exprs)

    return sum_by_key


class StoredTable:
    """A table at ``location``, partitioned by ``slice_by`` so that updates rewrite only affected partitions.

    ``slice_by`` must have low cardinality, such as months or key blocks. Readers can omit it.
    ``rows_per_file``, if set, caps the number of rows in each output file.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        slice_by: Column | None = None,
        rows_per_file: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._slice_by = slice_by
        self._write_options = (
            {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        )
        self._own_writes: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().number > 0

    def progress(self) -> dict:
        """Return the job progress recorded in the latest commit."""
        return self._latest().progress

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        commit = self._latest()
        if not commit.number:
            raise FileNotFoundError(
                f"no table has been written to {self._folder.location}"
            )
        schema = StructType.fromJson(commit.schema)
        if paths := self._paths(commit, partitions):
            return self._spark.read.schema(schema).parquet(*paths)
        return self._spark.range(0).select(
            *[F.lit(None).cast(c.dataType).alias(c.name) for c in schema]
        )

    def read_with_slice(self, column_name: str) -> DataFrame:
        """Read the table with the partition value as an extra column. Filtering on it prunes other partitions."""
        if not self.current_paths():
            return self.read().withColumn(column_name, F.lit(None).cast("string"))
        partition_value = F.regexp_extract(
            "_metadata.file_path", f"/{_PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
        )
        return self.read().withColumn(column_name, partition_value)

    def replace(self, rows: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(rows, progress, keeps=lambda partition: False)

    def replace_slices(
        self, partitions: Collection[str], rows: DataFrame, progress: dict | None = None
    ) -> None:
        """Overwrite only the given partitions. Every row must belong to one of them."""
        self._commit(
            rows,
            progress,
            keeps=lambda partition: partition not in partitions,
            within=partitions,
        )

    def append(self, rows: DataFrame, progress: dict | None = None) -> None:
        """Append ``rows`` to the table."""
        self._commit(rows, progress, keeps=lambda partition: True)

    def merge(
        self, updates: DataFrame, merge_fn: MergeFunction, progress: dict | None = None
    ) -> set[str]:
        """Merge ``updates`` into the table and return the affected partitions.

        Those partitions are rewritten by applying ``merge_fn`` to the union of their rows and ``updates``.
        ``updates`` may omit columns that ``merge_fn`` derives. Its partitioning columns are read twice.
        """
        affected_partitions = self.slices_of(updates)
        df = (
            self.read(affected_partitions).unionByName(
                updates, allowMissingColumns=True
            )
            if self.exists()
            else updates
        )
        self.replace_slices(affected_partitions, merge_fn(df), progress)
        return affected_partitions

    def compact(
        self, max_writes: int = 64, merge_fn: MergeFunction = lambda rows: rows
    ) -> None:
        """Compact partitions that span more than ``max_writes`` directories, applying ``merge_fn`` to their rows."""
        commit = self._latest()
        if fragmented := {
            name
            for name, folders in commit.folders.items()
            if len(folders) > max_writes
        }:
            self._commit(
                merge_fn(self.read(fragmented)),
                commit.progress,
                keeps=lambda name: name not in fragmented,
            )

    def slices_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        if self._slice_by is None:
            return {_DEFAULT_PARTITION}
        return {row[0] for row in rows.select(self._slice_name()).distinct().collect()}

    def current_paths(self) -> list[str]:
        """Return the Parquet directories of the current snapshot, for external readers."""
        return self._paths(self._latest())

    def unused_paths(self) -> list[str]:
        """List old commit files and superseded or uncommitted directories. Call only while no job is writing."""
        referenced = {
            folder for folders in self._latest().folders.values() for folder in folders
        }
        unused = [f"commits/{name}" for name in self._folder.names("commits")[:-1]]
        for write_dir in (f"data/{name}" for name in self._folder.names("data")):
            partition_dirs = set(self._slice_folders(write_dir).values())
            if partition_dirs & referenced:
                unused += sorted(partition_dirs - referenced)
            elif write_dir not in referenced:
                unused.append(write_dir)
        return [f"{self._folder.location}/{path}" for path in unused]

    def clear_own_replaced(self) -> None:
        """Delete unreferenced directories written by this instance. Reads of older snapshots will then fail."""
        for path in self.unused_paths():
            relative_path = path.removeprefix(f"{self._folder.location}/")
            if "/".join(relative_path.split("/")[:2]) in self._own_writes:
                self._folder.remove(relative_path)

    def _latest(self) -> _Commit:
        names = self._folder.names("commits")
        return (
            _Commit(**json.loads(self._folder.read_text(f"commits/{names[-1]}")))
            if names
            else _Commit()
        )

    def _paths(
        self, commit: _Commit, partitions: Collection[str] | None = None
    ) -> list[str]:
        selected = (
            folders
            for name, folders in commit.folders.items()
            if partitions is None or name in partitions
        )
        return [
            f"{self._folder.location}/{folder}"
            for folders in selected
            for folder in folders
        ]

    def _commit(
        self,
        rows: DataFrame,
        progress: dict | None,
        keeps: Callable[[str], bool],
        within: Collection[str] | None = None,
    ) -> None:
        previous = self._latest()
        new_dirs = self._write(
            rows,
            has_few_slices=within is not None and len(within) <= _SMALL_PARTITION_COUNT,
        )
        if within is not None and (
            unexpected_partitions := sorted(new_dirs.keys() - set(within))
        ):
            raise ValueError(
                f"rows lie outside the slices being replaced: {unexpected_partitions}"
            )
        folders = {
            partition: dirs
            for partition, dirs in previous.folders.items()
            if keeps(partition)
        }
        for partition, folder in new_dirs.items():
            folders.setdefault(partition, []).append(folder)
        commit = _Commit(
            previous.number + 1, rows.schema.jsonValue(), folders, progress or {}
        )
        self._folder.publish_text(
            f"commits/{commit.number:08d}.json", json.dumps(asdict(commit))
        )

    def _write(self, rows: DataFrame, has_few_slices: bool) -> dict[str, str]:
        """Write ``rows`` to a new directory and return a mapping from partition value to directory."""
        write_dir = f"data/{uuid.uuid4().hex}"
        self._own_writes.add(write_dir)
        path = f"{self._folder.location}/{write_dir}"
        if self._slice_by is None:
            rows.write.options(**self._write_options).parquet(path)
            return {_DEFAULT_PARTITION: write_dir}
        partitioned = rows.withColumn(_PARTITION_COLUMN, self._slice_name())
        if not has_few_slices:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            partitioned = partitioned.hint("rebalance", _PARTITION_COLUMN)
        partitioned.write.options(**self._write_options).partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        return self._slice_folders(write_dir)

    def _slice_folders(self, write_dir: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        names = (
            name for name in self._folder.names(write_dir) if name.startswith(prefix)
        )
        return {
            unquote(name.removeprefix(prefix)): f"{write_dir}/{name}" for name in names
        }

    def _slice_name(self) -> Column:
        partition_value = F.lit(self._slice_by).cast("string")
        return F.when(partition_value != "", partition_value).otherwise(
            _DEFAULT_PARTITION
        )
