"""Streaming jobs for orders and conversions. Dimensions are static."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.customers.lifecycle import order_totals
from tallyhouse.customers.star import Star
from tallyhouse.functions.numbers import money_sum, zero_if_null
from tallyhouse.operators.intervals import longest_run_length
from tallyhouse.operators.joins import bloom_semi_join
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.weeks import Calendar
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import broadcast_if_small
from tallyhouse.sources.stored import partition_by_month, make_sum_merger
from tallyhouse.streaming.job import StreamJob


class WeeklyOrders(StreamJob):
    """Aggregate order row counts and totals per customer and week. Only the dimensions of ``star`` are used.

    Orders with an unknown customer or date are quarantined.
    """

    sources = ("fact_orders",)

    def __init__(self, spark: SparkSession, output: str, star: Star):
        super().__init__(spark, output)
        self.star = star
        self.totals = self._table("weekly_orders", F.col("order_week"))
        self.quarantine = self._table("quarantine")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        has_customer = F.col("customer_id").isNotNull()
        has_date = F.col("year_week").isNotNull()
        reason = F.when(~has_customer, "unknown_customer").when(
            ~has_date, "unknown_date"
        )
        orders = materialize(self.star.around(batch).resolved_orders(how="left"))
        grouped = orders.filter(reason.isNull()).groupBy(
            "customer_id", F.col("year_week").alias("order_week")
        )
        updates = grouped.agg(F.count("*").alias("order_rows"), *order_totals())
        unresolved = orders.filter(reason.isNotNull()).select(
            *batch.columns, reason.alias("reason")
        )
        run_concurrently(
            self.spark,
            lambda: self.totals.merge_batch(
                batch_id, updates, make_sum_merger("customer_id", "order_week")
            ),
            lambda: self.quarantine.append_batch(batch_id, unresolved),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class CustomerLoyalty(StreamJob):
    """Track each customer's revenue, active weeks and longest streak. Only the dimensions of ``star`` are used.

    The table stores each customer's active week numbers, bounded by the calendar size, so a late
    order can still connect two streaks. Between runs, the date dimension may only gain later dates.

    A batch's customers are spread across the whole table, so new row versions are appended instead of
    rewriting files. Compaction drops the older versions.
    """

    sources = ("fact_orders",)
    columns = ("fk_customer", "fk_order_date", "price_paid")

    def __init__(self, spark: SparkSession, output: str, star: Star):
        super().__init__(spark, output)
        self.star = star
        self.calendar = Calendar.whole(star.dates)
        self.versions = self._table("loyalty")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        orders = self.star.around(batch).resolved_orders(self.calendar)
        customer_totals = materialize(
            orders.groupBy("customer_id").agg(
                money_sum("price_paid").alias("lifetime_revenue"),
                F.collect_set("week_no").alias("weeks"),
            )
        )
        if self.versions.exists():
            existing = _get_latest_versions(
                bloom_semi_join(self.versions.read(), customer_totals, ["customer_id"])
            )
            customer_totals = customer_totals.union(
                existing.select(*customer_totals.columns)
            )
        updated = self._combined(customer_totals).withColumn("version", F.lit(batch_id))
        self.versions.append_batch(batch_id, updated, _get_latest_versions)

    def result(self) -> DataFrame:
        return _get_latest_versions(self.versions.read()).drop("weeks", "version")

    def _combined(self, rows: DataFrame) -> DataFrame:
        """Compute loyalty metrics from at most two rows per customer: one stored and one from the batch."""
        customers = rows.groupBy("customer_id").agg(
            zero_if_null(money_sum("lifetime_revenue")).alias("lifetime_revenue"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("weeks")))).alias(
                "weeks"
            ),
        )
        return customers.withColumns(
            {
                "active_weeks": F.size("weeks"),
                "first_order_week": self.calendar.label(F.array_min("weeks")),
                "last_order_week": self.calendar.label(F.array_max("weeks")),
                "longest_streak": longest_run_length(F.col("weeks")),
            }
        )


class ConversionOrders(StreamJob):
    """Left-join conversions to orders on order number, where they arrived within ``max_days`` of each other.

    A conversion is written on arrival, with null order columns until it is matched, so the table is
    always complete and no output waits for a watermark. Each batch reads only the monthly partitions
    within ``max_days`` of its own rows.
    """

    sources = ("fact_conversions", "fact_orders")
    conversion_columns = ("conversion_id", "order_number", "loaded_at")
    order_columns = ("order_number", "loaded_at", "order_date", "price_paid")

    def __init__(self, spark: SparkSession, output: str, max_days: int = 30):
        super().__init__(spark, output)
        self.max_days = max_days
        self.orders = self._table("orders_seen", partition_by_month("order_loaded_at"))
        self.matches = self._table(
            "conversion_orders", partition_by_month("conversion_loaded_at")
        )

    @classmethod
    def interleave(cls, conversions: DataFrame, orders: DataFrame) -> DataFrame:
        """Union conversions and orders into one stream. Order rows have a null ``conversion_id``."""
        conversions = conversions.select(*cls.conversion_columns)
        orders = orders.select(*cls.order_columns)
        return conversions.unionByName(orders, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_order = F.col("conversion_id").isNull()
        loaded_at = F.col("loaded_at")
        conversions = batch.filter(~is_order).select(
            "conversion_id", "order_number", loaded_at.alias("conversion_loaded_at")
        )
        orders = batch.filter(is_order).select(
            F.col("order_number").alias("number"),
            loaded_at.alias("order_loaded_at"),
            F.col("order_date").alias("first_order_date"),
            F.col("price_paid").alias("first_order_price_paid"),
        )
        _, months = run_concurrently(
            self.spark,
            lambda: self.orders.append_batch(batch_id, orders),
            lambda: self._months_in_reach(batch),
        )
        # Every new conversion gets a placeholder row with null order columns, dropped once it is matched.
        matched = self._matched(
            broadcast_if_small(conversions), self.orders.read(months)
        )
        updates = matched.unionByName(conversions, allowMissingColumns=True)
        if self.matches.exists():
            existing_conversions = (
                self.matches.read(months).select(*conversions.columns).distinct()
            )
            updates = updates.unionByName(self._matched(existing_conversions, orders))
        self.matches.merge_batch(
            batch_id, materialize(updates), _drop_matched_placeholders
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _months_in_reach(self, batch: DataFrame) -> set[str]:
        day = F.col("day")
        load_dates = batch.select(
            F.col("loaded_at").cast("date").alias("day")
        ).distinct()
        candidate_date = F.explode(F.sequence(day - self.max_days, day + self.max_days))
        return self.orders.slices_of(
            load_dates.select(candidate_date.alias("order_loaded_at"))
        )

    def _matched(self, conversions: DataFrame, orders: DataFrame) -> DataFrame:
        loaded_at = F.col("conversion_loaded_at")
        tolerance = timedelta(days=self.max_days)
        in_range = F.col("order_loaded_at").between(
            loaded_at - tolerance, loaded_at + tolerance
        )
        return conversions.join(
            orders, (F.col("order_number") == F.col("number")) & in_range
        ).drop("number")


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["customer_id"], [F.desc("version")])


def _drop_matched_placeholders(rows: DataFrame) -> DataFrame:
    is_match = F.col("order_loaded_at").isNotNull()
    matched = rows.filter(is_match)
    unmatched = rows.filter(~is_match).join(
        matched.select("conversion_id").distinct(), "conversion_id", "anti"
    )
    return matched.unionByName(unmatched)
