"""Streaming jobs for bakery sales lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import hour_start
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.sales.lines import (
    MONTH_COLUMNS,
    month_label,
    monthly_totals,
    drop_null_sale_times,
    total_revenue,
)
from tallyhouse.sales.reports import monthly_leaders
from tallyhouse.sources.stored import (
    KEYS_PER_PARTITION,
    partition_by_key_block,
    partition_by_month,
    make_sum_merger,
)
from tallyhouse.streaming.job import StreamJob

LATENESS_THRESHOLD = timedelta(hours=24)


class HourlySales(StreamJob):
    """Aggregate line count, units, revenue and late-arriving line count per article and hour.

    Lines with a null sale time cannot be assigned to an hour and are quarantined.
    """

    sources = ("bakery_sales",)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = self._table("hourly_sales", partition_by_month("hour_start"))
        self.quarantine = self._table("quarantine")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        grouped = drop_null_sale_times(batch).groupBy(
            hour_start("sale_datetime").alias("hour_start"), "article"
        )
        updates = grouped.agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            total_revenue().alias("revenue"),
            F.count_if(
                F.col("loaded_at") > F.col("sale_datetime") + LATENESS_THRESHOLD
            ).alias("late_lines"),
        )
        invalid_lines = batch.filter(F.col("sale_datetime").isNull()).withColumn(
            "reason", F.lit("no_sale_time")
        )
        run_concurrently(
            self.spark,
            lambda: self.totals.merge_batch(
                batch_id, materialize(updates), make_sum_merger("hour_start", "article")
            ),
            lambda: self.quarantine.append_batch(batch_id, invalid_lines),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class MonthlyTopSellers(StreamJob):
    """Maintain the ``k`` best-selling articles per month.

    Totals are stored for all articles, because refunds can move any of them into the top ``k``.
    Only the months present in a batch are re-ranked.
    """

    sources = ("bakery_sales",)
    columns = ("article", "quantity", "unit_price", "sale_datetime")

    def __init__(self, spark: SparkSession, output: str, k: int = 3):
        super().__init__(spark, output)
        self.k = k
        self.totals = self._table("monthly_totals", month_label())
        self.leaderboard = self._table("leaderboard", month_label())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(monthly_totals(drop_null_sale_times(batch)))
        months = self.totals.merge_batch(
            batch_id, updates, make_sum_merger("article", *MONTH_COLUMNS)
        )
        self.leaderboard.replace_slices(
            months, monthly_leaders(self.totals.read(months), self.k)
        )

    def result(self) -> DataFrame:
        return self.leaderboard.read()


class LargeVisits(StreamJob):
    """Sessionize each ticket's lines into visits and report those with at least ``min_lines`` article
    lines. A gap longer than ``gap_minutes`` starts a new visit.

    Every visit is stored as a time interval with its totals, because a late-arriving line may still
    push a small visit over the threshold or merge two visits.
    """

    sources = ("bakery_sales",)
    columns = ("ticket_number", "article", "quantity", "unit_price", "sale_datetime")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_lines: int = 5,
        gap_minutes: int = 10,
        keys_per_partition: int = KEYS_PER_PARTITION,
    ):
        super().__init__(spark, output)
        self.min_lines = min_lines
        self.gap_minutes = gap_minutes
        self.visits = self._table(
            "visits", partition_by_key_block("ticket_number", keys_per_partition)
        )
        self.large_visits = self._table(
            "large_visits", partition_by_key_block("ticket_number", keys_per_partition)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_partitions = self.visits.merge_batch(
            batch_id, self._spans(batch), self._joined
        )
        large_visits = self.visits.read(affected_partitions).filter(
            F.col("number_of_article") >= self.min_lines
        )
        self.large_visits.replace_slices(affected_partitions, large_visits)

    def result(self) -> DataFrame:
        return self.large_visits.read()

    def _spans(self, lines: DataFrame) -> DataFrame:
        """Pre-aggregate each ticket's lines into time buckets of ``gap_minutes``. Lines in a bucket always
        belong to the same visit, so even a heavily skewed ticket number reduces to one row per bucket.
        """
        sale_time = F.col("sale_datetime")
        time_bucket = F.floor(
            (F.hour(sale_time) * 60 + F.minute(sale_time)) / self.gap_minutes
        )
        return (
            drop_null_sale_times(lines)
            .groupBy(
                "ticket_number",
                sale_time.cast("date").alias("day"),
                time_bucket.alias("period"),
            )
            .agg(
                F.min(sale_time).alias("first_line_at"),
                F.max(sale_time).alias("last_line_at"),
                F.count("article").alias("number_of_article"),
                total_revenue().alias("revenue"),
            )
            .drop("day", "period")
        )

    def _joined(self, intervals: DataFrame) -> DataFrame:
        """Merge a ticket's intervals that overlap or are at most ``gap_minutes`` apart."""
        window = Window.partitionBy("ticket_number").orderBy("first_line_at")
        max_previous_end = F.max("last_line_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_visit = F.col("first_line_at") > max_previous_end + timedelta(
            minutes=self.gap_minutes
        )
        return (
            intervals.withColumn("follows_pause", is_new_visit)
            .withColumn("visit_no", F.count_if("follows_pause").over(window))
            .groupBy("ticket_number", "visit_no")
            .agg(
                F.min("first_line_at").alias("first_line_at"),
                F.max("last_line_at").alias("last_line_at"),
                F.sum("number_of_article").alias("number_of_article"),
                F.sum("revenue").alias("revenue"),
            )
            .drop("visit_no")
        )
