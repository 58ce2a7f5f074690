"""Helpers for streaming rows through Python code in Spark tasks, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

_UNPACK_BATCH_ROWS = 512
_OUTPUT_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 128


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's row tuples, exchanging data with the JVM as Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_weight(
            transform(iter_tuples(batches)), _OUTPUT_BATCH_BYTES, _estimate_row_bytes
        ):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*rows), arrow_schema)
                ],
                arrow_schema,
            )

    return df.mapInArrow(map_partition, schema)


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of plain Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, _UNPACK_BATCH_ROWS):
            yield from zip(
                *[
                    column.to_pylist()
                    for column in batch.slice(start, _UNPACK_BATCH_ROWS).columns
                ]
            )


def batch_by_weight(
    items: Iterable[Item], max_weight: int, weight_fn: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Group consecutive items into batches of at most ``max_weight``. An oversized item gets its own batch."""
    batch, batch_weight = [], 0
    for item in items:
        weight = weight_fn(item)
        if batch and batch_weight + weight > max_weight:
            yield batch
            batch, batch_weight = [], 0
        batch.append(item)
        batch_weight += weight
    if batch:
        yield batch


def batch_text_rows(
    rows: Iterable[tuple], limit_bytes: int = 1 << 19
) -> Iterator[list[tuple]]:
    """Group rows into batches large enough to benefit from vectorisation and small enough to fit in CPU cache."""
    return batch_by_weight(rows, limit_bytes, _estimate_row_bytes)


def slices_of(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Item], *args
) -> Callable[[], Item]:
    """Return a getter for use in tasks that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain values of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Item:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def _estimate_row_bytes(row: tuple) -> int:
    return _BYTES_PER_ROW + sum(
        len(value) for value in row if isinstance(value, (bytes, str, list, np.ndarray))
    )
