"""Base classes for streaming jobs: output layout, query startup and exactly-once commits."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.stored import MergeFunction, StoredTable
from tallyhouse.streaming.arrivals import BYTES_PER_BATCH, Backfill

# Appended data is compacted after this many batches.
COMPACT_AFTER_BATCHES = 32


class IdempotentSink(StoredTable):
    """A table that commits each micro-batch exactly once, even if Spark replays the last one on restart.

    The batch ID is committed atomically with the batch's rows.
    """

    def merge_batch(
        self, batch_id: int, updates: DataFrame, merge_fn: MergeFunction
    ) -> set[str]:
        """Merge ``updates`` unless the batch is already committed. Return the affected partitions either way."""
        if self._lacks(batch_id):
            return self.merge(updates, merge_fn, {"batch_id": batch_id})
        return self.slices_of(updates)

    def append_batch(
        self, batch_id: int, df: DataFrame, merge_fn: MergeFunction = lambda df: df
    ) -> None:
        """Append ``df`` unless the batch is already committed, periodically compacting with ``merge_fn``."""
        if self._lacks(batch_id):
            self.append(df, {"batch_id": batch_id})
            self.compact(COMPACT_AFTER_BATCHES, merge_fn)

    def _lacks(self, batch_id: int) -> bool:
        return self.progress().get("batch_id", -1) < batch_id


class StreamJob(ABC):
    """A streaming job that owns the ``output`` directory, which holds its tables and checkpoint.

    Keep the two together: the batch IDs recorded in the tables are valid only for that checkpoint.
    """

    # The input tables that the job streams from.
    sources: tuple[str, ...]
    # The columns that the job reads. Spark cannot prune columns through foreachBatch.
    columns: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self._tables: list[IdempotentSink] = []

    @classmethod
    def interleave(cls, *streams: DataFrame) -> DataFrame:
        """Combine the streams of ``sources`` into the job's single input stream."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Replaying the latest batch is idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        *,
        clear_replaced: bool = False,
    ) -> StreamingQuery:
        """Resume from the checkpoint and trigger every ``interval``, or process the backlog and stop if it is unset.

        With ``clear_replaced``, files written and then superseded by this run are deleted before each
        batch. Readers must then finish before the batch after next.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            for table in self._tables if clear_replaced else ():
                table.clear_own_replaced()
            self.apply(batch, batch_id)

        writer = stream.select(*self.columns).writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    def backfill(
        self,
        source: str,
        batch_bytes: int = BYTES_PER_BATCH,
        *,
        clear_replaced: bool = False,
    ) -> DataFrame:
        """Stream the existing tables of ``source`` through the job, and return the result."""
        backfills = [
            Backfill(self.spark, source, table, self.output, batch_bytes)
            for table in self.sources
        ]
        stream = self.interleave(*[backfill.stream for backfill in backfills])
        while True:
            self.start(stream, clear_replaced=clear_replaced).awaitTermination()
            advanced = [backfill.advance() for backfill in backfills]
            if not any(advanced):
                return self.result()

    def _table(self, name: str, partition_by: Column | None = None) -> IdempotentSink:
        self._tables.append(
            IdempotentSink(self.spark, f"{self.output}/{name}", partition_by)
        )
        return self._tables[-1]
