"""Star schema for the disclosure archive: a pay fact table and dimensions with stable surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_groups, bloom_filter_rows
from tallyhouse.operators.running import with_range_band, with_running_totals
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import Workspace
from tallyhouse.salary.fields import AMOUNT_COLUMNS
from tallyhouse.salary.pay import deduplicate_records
from tallyhouse.sources.schemas import check_schema
from tallyhouse.sources.stored import StoredTable, partition_by_key_block

DIMENSIONS = ("sector", "employer", "job_title")

_MEASURES = ("pay_year", *AMOUNT_COLUMNS)


class PayWarehouse:
    """The ``fact_pay`` and ``dim_<name>`` tables stored under ``location``.

    A dimension has one row per distinct value (exact match), including null. Its surrogate keys start
    at 1 and never change.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.facts = StoredTable(
            spark, f"{location}/fact_pay", slice_by=partition_by_key_block("record_id")
        )
        self.dimensions = {
            name: StoredTable(spark, f"{location}/dim_{name}") for name in DIMENSIONS
        }

    def load(self, records: DataFrame) -> None:
        """Insert the raw records that are not already stored.

        Dimension members are committed before the facts that reference them, and only missing rows are
        appended. The load is therefore idempotent and can be rerun after an interruption at any point.
        """
        spark = records.sparkSession
        records = check_schema(records, "salary_records")
        with Workspace(spark, "pay-warehouse") as workspace:
            facts = batch = workspace.table(
                deduplicate_records(records, *DIMENSIONS, *_MEASURES)
            )
            run_concurrently(
                spark, *[partial(self._add_members, name, batch) for name in DIMENSIONS]
            )
            if self.facts.exists():
                existing_facts = bloom_filter_rows(
                    self.facts.read(self.facts.slices_of(batch)), batch, ["record_id"]
                )
                facts = batch.join(existing_facts, "record_id", "anti")
            for name, dimension in self.dimensions.items():
                facts = join_groups(facts, dimension.read(), [name])
            self.facts.append(
                facts.select(
                    "record_id", *[f"sk_{name}" for name in DIMENSIONS], *_MEASURES
                )
            )

    def joined_facts(self) -> DataFrame:
        """Return all stored facts with the surrogate key and value of each dimension."""
        facts = self.facts.read()
        for name, dimension in self.dimensions.items():
            facts = facts.join(dimension.read(), f"sk_{name}")
        dimension_columns = [
            column for name in DIMENSIONS for column in (f"sk_{name}", name)
        ]
        return facts.select("record_id", *dimension_columns, *_MEASURES)

    def _add_members(self, name: str, batch: DataFrame) -> None:
        dimension = self.dimensions[name]
        members = batch.select(name).distinct()
        max_key = 0
        if dimension.exists():
            members = join_groups(members, dimension.read(), [name], "anti")
            max_key = dimension.read().count()
        banded = with_range_band(members, [F.col(name)], "band")
        numbered = with_running_totals(
            banded, [], ["band"], [F.col(name)], {"members": F.lit(1)}
        )
        dimension.append(
            numbered.select(
                (F.col("members_through") + max_key).alias(f"sk_{name}"), name
            )
        )
