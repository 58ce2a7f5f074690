"""Streaming ingestion of fetched salary disclosure pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import bloom_filter_rows
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import ensure_min_partitions
from tallyhouse.salary.jobs import (
    accepted_records,
    judge_records,
    quarantined_rows,
    record_slice,
)
from tallyhouse.salary.pages import decode_pages
from tallyhouse.streaming.job import StreamJob


class DisclosureVersions(StreamJob):
    """Append each distinct cleaned version of a disclosure record exactly once.

    A refetched page adds only its changed records, with no time limit on deduplication.
    Malformed pages and invalid records are quarantined with a reason.
    """

    sources = ("salary_pages",)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.versions = self._table("versions", record_slice())
        self.quarantine = self._table("quarantine")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        validated = materialize(
            judge_records(decode_pages(ensure_min_partitions(batch)))
        )
        run_concurrently(
            self.spark,
            lambda: self.versions.append_batch(
                batch_id, self._unseen(accepted_records(validated))
            ),
            lambda: self.quarantine.append_batch(batch_id, quarantined_rows(validated)),
        )

    def result(self) -> DataFrame:
        return self.versions.read()

    def _unseen(self, records: DataFrame) -> DataFrame:
        """Return distinct records not yet in the table. Stored rows are Bloom-filtered by key to limit the shuffle."""
        if not self.versions.exists():
            return records.distinct()
        existing = self.versions.read(self.versions.slices_of(records))
        existing = bloom_filter_rows(existing, records, ["resource_id", "record_id"])
        unioned = records.withColumn("is_new", F.lit(True)).union(
            existing.withColumn("is_new", F.lit(False))
        )
        return (
            unioned.groupBy(records.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
