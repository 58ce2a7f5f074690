"""A single task's partition of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979).

Keys are hashes of ``KEY_BITS`` bits. A bucket of depth ``d`` holds the keys that share a ``d``-bit
prefix, and is stored as one row group of a Parquet file. Updates are copy-on-write: a bucket that
a load touches is written to a new file, and the directory is updated to point to it.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.llm.storage import create_file, make_unique_filename, open_file

KEY_BITS = 63
# A partition's directory stops doubling at this many bits. Buckets then exceed their size limit instead.
MAX_DIRECTORY_BITS = 20

_ENTRY_BYTES = 128
_PAGE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.large_binary(),
        "sha256": pa.binary(),
        "copies": pa.int64(),
        "keep_id": pa.int64(),
        "keep_ticket": pa.int64(),
        "tickets": pa.list_(pa.int64()),
    }
)


@dataclass
class Entry:
    """An index entry for one distinct text. ``tickets`` holds the ids of its batches in the current load."""

    key: int
    text: bytes
    sha256: bytes
    copies: int = 0
    keep_id: int | None = None
    keep_ticket: int | None = None
    tickets: list[int] = field(default_factory=list)

    def count(self, batch_id: int, row_count: int, max_id: int | None) -> None:
        """Record a batch of duplicates. Keep the largest id, ranking nulls lowest; ties go to the earlier batch."""
        if not self.copies or (
            max_id is not None and (self.keep_id is None or max_id > self.keep_id)
        ):
            self.keep_id, self.keep_ticket = max_id, batch_id
        self.copies += row_count
        self.tickets.append(batch_id)


@dataclass
class Bucket:
    """Entries sharing a ``depth``-bit key prefix, from ``first_key``. ``page`` is their file location until loaded."""

    first_key: int
    depth: int
    page: tuple[str, int] | None = None
    chains: dict[int, list[Entry]] = field(default_factory=dict)
    size: int = 0

    @property
    def end_key(self) -> int:
        """The exclusive upper bound of the bucket's key range."""
        return self.first_key + (1 << (KEY_BITS - self.depth))

    def entries(self) -> Iterator[Entry]:
        """Iterate over all in-memory entries."""
        return (entry for chain in self.chains.values() for entry in chain)

    def append(self, entry: Entry) -> Entry:
        """Append an entry to its key's collision chain."""
        self.chains.setdefault(entry.key, []).append(entry)
        self.size += len(entry.text) + _ENTRY_BYTES
        return entry

    def find_or_add(self, key: int, text: bytes) -> Entry:
        """Return the entry for exactly these bytes, creating it if needed. Hash collisions are resolved by chaining."""
        for entry in self.chains.get(key, ()):
            if entry.text == text:
                return entry
        return self.append(Entry(key, text, hashlib.sha256(text).digest()))


class Directory:
    """Maps keys to buckets within a partition, which covers all keys sharing a ``partition_depth``-bit prefix."""

    def __init__(
        self, first_key: int, partition_depth: int, stored_buckets: list[Bucket]
    ):
        buckets = sorted(stored_buckets, key=lambda bucket: bucket.first_key) or [
            Bucket(first_key, partition_depth)
        ]
        self._first_key = first_key
        self._max_depth = min(KEY_BITS, partition_depth + MAX_DIRECTORY_BITS)
        self.depth = max(bucket.depth for bucket in buckets)
        self._slots = [
            bucket
            for bucket in buckets
            for _ in range(1 << (self.depth - bucket.depth))
        ]

    def bucket_of(self, key: int) -> Bucket:
        """Return the bucket whose range contains ``key``."""
        return self._slots[self._slot(key)]

    def buckets(self, start_key: int, end_key: int) -> Iterator[Bucket]:
        """Yield the buckets between two bucket boundaries in key order. ``end_key`` is exclusive."""
        while start_key < end_key:
            bucket = self.bucket_of(start_key)
            yield bucket
            start_key = bucket.end_key

    def split_overfull(self, bucket: Bucket, max_bytes: int) -> None:
        """Split on the next key bit until every bucket fits. A single chain cannot split and may exceed the limit."""
        if (
            bucket.size <= max_bytes
            or len(bucket.chains) < 2
            or bucket.depth >= self._max_depth
        ):
            return
        if bucket.depth == self.depth:
            self._slots = [slot for slot in self._slots for _ in range(2)]
            self.depth += 1
        lower = Bucket(bucket.first_key, bucket.depth + 1)
        upper = Bucket(lower.end_key, bucket.depth + 1)
        for entry in bucket.entries():
            (lower if entry.key < upper.first_key else upper).append(entry)
        for child in (lower, upper):
            start = self._slot(child.first_key)
            end = self._slot(child.end_key)
            self._slots[start:end] = [child] * (end - start)
        for child in (lower, upper):
            self.split_overfull(child, max_bytes)

    def _slot(self, key: int) -> int:
        return (key - self._first_key) >> (KEY_BITS - self.depth)


def update_range(
    folder_uri: str,
    key_range: Bucket,
    stored_buckets: list[Bucket],
    records: Iterable[tuple],
    bucket_bytes: int,
) -> Iterator[tuple]:
    """Upsert ``(key, text, batch_id, row_count, max_id)`` records, sorted by key, into ``key_range``.

    Yields the range's new directory as ``(first_key, depth, file, row_group, touched)``. Each bucket is
    flushed and evicted once the input moves past it, so only about one bucket is in memory at a time.
    """
    directory = Directory(key_range.first_key, key_range.depth, stored_buckets)
    filename = make_unique_filename("buckets/range", ".parquet")
    options = {
        "compression": "zstd",
        "use_dictionary": False,
        "write_statistics": False,
        "write_batch_size": 64,
    }
    with create_file(folder_uri, filename) as file, pq.ParquetWriter(
        file, _PAGE_SCHEMA, **options
    ) as writer:
        next_row_group, flushed_until = 0, key_range.first_key

        def flush_until(key: int) -> Iterator[tuple]:
            nonlocal next_row_group, flushed_until
            for completed in directory.buckets(flushed_until, key):
                if touched := bool(completed.chains):
                    page = pa.Table.from_pylist(
                        [vars(entry) for entry in completed.entries()], _PAGE_SCHEMA
                    )
                    writer.write_table(page, row_group_size=page.num_rows)
                    completed.page, completed.chains = (filename, next_row_group), {}
                    next_row_group += 1
                yield completed.first_key, completed.depth, *(
                    completed.page or (None, None)
                ), touched
            flushed_until = key

        for key, text, batch_id, row_count, max_id in records:
            bucket = directory.bucket_of(key)
            if bucket.first_key > flushed_until:
                yield from flush_until(bucket.first_key)
            if bucket.page:
                for row in read_pages(
                    folder_uri, bucket.page[0], [bucket.page[1]], _PAGE_SCHEMA.names[:5]
                ):
                    bucket.append(Entry(*row))
                bucket.page = None
            bucket.find_or_add(key, text).count(batch_id, row_count, max_id)
            directory.split_overfull(bucket, bucket_bytes)
        yield from flush_until(key_range.end_key)


def read_pages(
    folder_uri: str, filename: str, row_groups: Iterable[int], columns: list[str]
) -> Iterator[tuple]:
    """Yield the selected columns of each entry in the given row groups of a bucket file."""
    with open_file(folder_uri, filename) as file:
        parquet_file = pq.ParquetFile(file)
        for row_group in row_groups:
            page = parquet_file.read_row_group(row_group, columns, use_threads=False)
            yield from zip(*[page[column].to_pylist() for column in columns])
