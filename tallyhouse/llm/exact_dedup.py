"""Exact text deduplication using an extendible hash index on shared storage.

A load has three stages. Each input task pre-aggregates its duplicates into one batch per text, so even
a text that makes up a third of the corpus is shuffled once per task. Index tasks, one per key range,
insert the batches into their buckets, comparing text bytes to resolve hash collisions. The results
are then read from the buckets and joined back to the rows of each batch.

The index can be persisted to deduplicate later loads against all earlier ones. A load rewrites only
the buckets that it touches, and commits atomically when its directory is published.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.frames import as_utf8_bytes, select_retained_rows, row_key
from tallyhouse.llm.hash_buckets import KEY_BITS, Bucket, read_pages, update_range
from tallyhouse.llm.tasks import map_rows, batch_text_rows
from tallyhouse.plans.scratch import Workspace, materialize_coalesced
from tallyhouse.plans.shaping import get_shuffle_partitions
from tallyhouse.sources.files import Folder

_DIRECTORY_SCHEMA = (
    "first_key long, depth int, file string, row_group int, touched boolean"
)
_DEDUP_RESULT_SCHEMA = (
    "sha256 binary, copies long, keep_id long, keep_ticket long, tickets array<long>"
)
_AGGREGATION_BATCH_BYTES = 32 << 20
_BYTES_PER_PARTITION = 256 << 20


class TextIndex:
    """An index of the distinct texts from all loads, stored at ``location``. Supports one writer at a time.

    ``fold_case`` lowercases A-Z before texts are compared. ``key_bits`` truncates the hash keys, which
    lengthens collision chains without affecting results. Both are fixed by the first load. A bucket
    is split when its size exceeds ``bucket_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        fold_case: bool = True,
        bucket_bytes: int = 1 << 20,
        key_bits: int = KEY_BITS,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._bucket_bytes = bucket_bytes
        self._settings = {"fold_case": fold_case, "key_bits": key_bits}

    def directory(self) -> DataFrame:
        """Return one row per bucket with its first key, depth, location and whether the last load touched it."""
        loads = self._folder.names("loads")
        if not loads:
            return self._spark.createDataFrame([], _DIRECTORY_SCHEMA).limit(0)
        manifest = json.loads(self._folder.read_text(f"loads/{loads[-1]}"))
        if manifest["settings"] != self._settings:
            raise ValueError(f"the index was built with {manifest['settings']}")
        return self._read_directory(manifest["directory"])

    def add(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Insert the documents and return per-row results as in ``find_exact_duplicates``, counted over all loads.

        A failed load leaves the index unchanged.
        """
        rows = documents.select(
            row_key(id_column, text_column).alias("row"),
            as_utf8_bytes(text_column).alias("text"),
        )
        load_id = len(self._folder.names("loads"))
        path = f"directories/{uuid.uuid4().hex}"
        with Workspace(self._spark, "text-batches") as workspace:
            batches = workspace.table(_preaggregate_duplicates(rows, **self._settings))
            self._insert(batches).write.parquet(f"{self._folder.location}/{path}")
            entries = self._entries(self._read_directory(path).filter("touched"))
            dedup_results = materialize_coalesced(
                _expand_to_row_results(batches, entries)
            )
        self._folder.publish_text(
            f"loads/{load_id:010d}",
            json.dumps({"directory": path, "settings": self._settings}),
        )
        return dedup_results

    def _read_directory(self, path: str) -> DataFrame:
        return self._spark.read.schema(_DIRECTORY_SCHEMA).parquet(
            f"{self._folder.location}/{path}"
        )

    def _insert(self, batches: DataFrame) -> DataFrame:
        """Upsert the batches and return the new directory. Each partition gets its directory rows, then texts by key."""
        current_directory = self.directory()
        # A bucket must not span two partitions, so the widest bucket determines the key ranges.
        depth = current_directory.agg(F.min("depth")).first()[0]
        if depth is None:
            total_bytes = batches.agg(F.sum("bytes")).first()[0] or 0
            depth = (
                max(
                    get_shuffle_partitions(self._spark),
                    math.ceil(total_bytes / _BYTES_PER_PARTITION),
                )
                - 1
            ).bit_length()
        incoming = batches.select(
            "key",
            "text",
            "ticket",
            F.size("rows").alias("copies"),
            F.array_max("rows.id").alias("largest_id"),
        )
        bucket_pointers = current_directory.select(
            F.col("first_key").alias("key"), "depth", "file", "row_group"
        )
        partitioned = (
            incoming.unionByName(bucket_pointers, allowMissingColumns=True)
            .withColumn("owner", F.shiftright("key", KEY_BITS - depth).cast("int"))
            .repartitionById(1 << depth, "owner")
            .sortWithinPartitions("owner", F.col("depth").isNull(), "key", "ticket")
        )
        folder_uri = self._folder.uri
        bucket_bytes = self._bucket_bytes

        def update_partitions(rows: Iterator[tuple]) -> Iterator[tuple]:
            for partition_id, partition_rows in groupby(rows, itemgetter(-1)):
                yield from _update_index_partition(
                    folder_uri,
                    Bucket(partition_id << (KEY_BITS - depth), depth),
                    partition_rows,
                    bucket_bytes,
                )

        return map_rows(partitioned, update_partitions, _DIRECTORY_SCHEMA)

    def _entries(self, buckets: DataFrame) -> DataFrame:
        """Read the entries of the given buckets, excluding their texts."""
        folder_uri = self._folder.uri
        columns = [field.split()[0] for field in _DEDUP_RESULT_SCHEMA.split(",")]

        def read_entries(pages: Iterator[tuple]) -> Iterator[tuple]:
            for filename, file_pages in groupby(pages, itemgetter(0)):
                yield from read_pages(
                    folder_uri, filename, map(itemgetter(1), file_pages), columns
                )

        return map_rows(
            buckets.select("file", "row_group"), read_entries, _DEDUP_RESULT_SCHEMA
        )


def find_exact_duplicates(
    documents: DataFrame,
    *,
    fold_case: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each input row.

    Texts are compared byte for byte, after lowercasing A-Z if ``fold_case`` is set. Null text is treated
    as empty. Each duplicate group keeps exactly one row, even on ties: the one with the largest id, with
    nulls ranked lowest. Duplicate rows are counted separately. Empty input produces empty output.
    """
    with Workspace(documents.sparkSession, "text-index") as workspace:
        index = TextIndex(
            documents.sparkSession, workspace.location, fold_case=fold_case
        )
        return index.add(documents, id_column=id_column, text_column=text_column)


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    fold_case: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their original columns."""
    dedup_results = find_exact_duplicates(
        documents, fold_case=fold_case, id_column=id_column, text_column=text_column
    )
    return select_retained_rows(documents, dedup_results, id_column, text_column)


def _preaggregate_duplicates(
    rows: DataFrame, fold_case: bool, key_bits: int
) -> DataFrame:
    """Return one row per distinct text in each input chunk, with its row keys and a batch id in ``ticket``."""

    def aggregate_partition(partition_rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in batch_text_rows(partition_rows, _AGGREGATION_BATCH_BYTES):
            rows_by_text = defaultdict(list)
            while chunk:
                row, text = chunk.pop()
                rows_by_text[text.lower() if fold_case else text].append(row)
            for text, row_keys in rows_by_text.items():
                yield xxh3_64_intdigest(text) >> (64 - key_bits) << (
                    KEY_BITS - key_bits
                ), text, len(text), row_keys

    batches = map_rows(
        rows,
        aggregate_partition,
        "key long, text binary, bytes long, rows array<struct<id: long, text_hash: long>>",
    )
    return batches.withColumn("ticket", F.monotonically_increasing_id())


def _update_index_partition(
    folder_uri: str, key_range: Bucket, rows: Iterator[tuple], bucket_bytes: int
) -> Iterator[tuple]:
    """Read a partition's leading directory rows and upsert the rest. Nothing is written if there are no texts."""
    buckets = []
    for row in rows:
        key, *_, depth, filename, row_group, _ = row
        if depth is None:
            incoming = (record[:5] for record in chain([row], rows))
            yield from update_range(
                folder_uri, key_range, buckets, incoming, bucket_bytes
            )
            return
        buckets.append(Bucket(key, depth, (filename, row_group) if filename else None))
    yield from (
        (bucket.first_key, bucket.depth, *(bucket.page or (None, None)), False)
        for bucket in buckets
    )


def _expand_to_row_results(batches: DataFrame, entries: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark estimates the entries' size from the small directory and would broadcast them.
    batch_entries = entries.withColumn("ticket", F.explode("tickets")).hint("merge")
    batch_results = batches.select("ticket", "rows").join(batch_entries, "ticket")
    row_results = batch_results.select(
        "*", F.posexplode(F.sort_array("rows", asc=False)).alias("place", "row_key")
    )
    return row_results.select(
        F.col("row_key.id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        (
            F.col("ticket").eqNullSafe(F.col("keep_ticket")) & (F.col("place") == 0)
        ).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "row_key",
    )
