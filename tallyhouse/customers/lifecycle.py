"""Building blocks for the weekly lifecycle table: conversions, their first orders and weekly totals."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.customers.star import Star
from tallyhouse.functions.numbers import money_sum, zero_if_null
from tallyhouse.operators.intervals import expand_range
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.weeks import Calendar
from tallyhouse.plans.scratch import materialize

HISTORY_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "conversion_id",
    "conversion_date",
    "recurrence",
    "conversion_type",
    "conversion_channel",
    "next_conversion_date",
    "conversion_week",
    "next_conversion_week",
    "order_number",
    "sk_customer",
)
FIRST_ORDER_COLUMNS = (
    "first_order_number",
    "first_order_date",
    "first_order_week",
    "first_order_product",
    "first_order_unit_price",
    "first_order_discount",
    "first_order_price_paid",
)

# Conversion ids are unique, so the id block size also bounds the number of rows per block.
_ID_BLOCK_SIZE = 1 << 18
_BUCKET_KEYS = ("customer_id", "conversion_date", "block")
_RESOLVED_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "conversion_id",
    "conversion_date",
    "conversion_type",
    "conversion_channel",
    "order_number",
    "year_week",
    "fk_customer",
)


def build_conversion_history(star: Star) -> DataFrame:
    """Number each customer's conversions by date and add the date and week of the next conversion.

    ``recurrence`` and ``next_conversion_date`` are ordered by (date, id), and ``next_conversion_week`` by
    (week, date, id), with null dates last. The orderings differ when a date does not match its date key.
    """
    conversions = materialize(
        _rank_within_buckets(star.resolved_conversions().select(*_RESOLVED_COLUMNS))
    )
    join_keys = [*_BUCKET_KEYS, "conversion_week"]
    boundaries = _get_bucket_boundaries(conversions).select(
        *join_keys, "earlier", "next_conversion_date", "next_conversion_week"
    )

    def next_value(name: str) -> Column:
        return F.when(F.col("is_last"), F.col(f"next_{name}")).otherwise(F.col(name))

    next_cols = {
        f"next_{name}": next_value(name)
        for name in ("conversion_date", "conversion_week")
    }
    history = join_groups(conversions, boundaries, join_keys).withColumns(
        {**next_cols, "recurrence": _conversion_number()}
    )
    return history.select(*HISTORY_COLUMNS)


def get_last_conversion_per_week(conversions: DataFrame) -> DataFrame:
    """Return the last resolved conversion per customer and week, numbered as in ``build_conversion_history``."""
    boundaries = _get_bucket_boundaries(_rank_within_buckets(conversions)).withColumn(
        "recurrence", _conversion_number()
    )
    return boundaries.filter(
        ~F.col("next_conversion_week").eqNullSafe(F.col("conversion_week"))
    )


def _rank_within_buckets(conversions: DataFrame) -> DataFrame:
    """Add the row number within each bucket (``in_cell``) and flag the last row per bucket and week (``is_last``).

    Partitioning by customer alone would sort all of a customer's conversions in one task. A bucket
    covers a single date and id block, and only its last rows need the customer-level window: every
    other row is followed by a conversion with the same date and week.
    """
    conversion_id = F.col("conversion_id")
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    return (
        conversions.withColumnsRenamed(
            {"year_week": "conversion_week", "fk_customer": "sk_customer"}
        )
        .withColumn("block", F.floor(conversion_id / _ID_BLOCK_SIZE))
        .withColumn(
            "in_cell", F.row_number().over(bucket_window.orderBy(conversion_id))
        )
        .withColumn(
            "is_last",
            conversion_id
            == F.max(conversion_id).over(
                Window.partitionBy(*_BUCKET_KEYS, "conversion_week")
            ),
        )
    )


def _get_bucket_boundaries(conversions: DataFrame) -> DataFrame:
    """Return each bucket's last rows, with the next conversion date and week and the count in ``earlier`` buckets."""
    customer_window = Window.partitionBy("customer_id")
    date_order = F.asc_nulls_last("conversion_date")
    date_window = customer_window.orderBy(date_order, "conversion_id")
    is_bucket_end = (
        ~F.lead(F.struct(*_BUCKET_KEYS))
        .over(date_window)
        .eqNullSafe(F.struct(*_BUCKET_KEYS))
    )
    return (
        conversions.filter("is_last")
        .withColumn("cell_size", F.when(is_bucket_end, F.col("in_cell")))
        .withColumns(
            {
                "earlier": zero_if_null(
                    F.sum("cell_size").over(
                        date_window.rowsBetween(Window.unboundedPreceding, -1)
                    )
                ),
                "next_conversion_date": F.lead("conversion_date").over(date_window),
                "next_conversion_week": F.lead("conversion_week").over(
                    customer_window.orderBy(
                        "conversion_week", date_order, "conversion_id"
                    )
                ),
            }
        )
    )


def _conversion_number() -> Column:
    return (F.col("earlier") + F.col("in_cell")).cast("int")


def build_order_details(star: Star) -> DataFrame:
    """Join orders to the customer, product and date dimensions, dropping unmatched orders."""
    return star.with_product(star.resolved_orders()).select(
        "customer_id",
        "order_number",
        "order_date",
        F.col("year_week").alias("order_week"),
        F.col("product_name").alias("order_product"),
        F.col("unit_price").alias("order_unit_price"),
        F.col("discount").alias("order_discount"),
        F.col("price_paid").alias("order_price_paid"),
        "fk_customer",
    )


def get_first_orders(star: Star) -> DataFrame:
    """Return details of the order rows referenced by a conversion.

    Few orders have a conversion, so the rest are filtered out before joining the dimensions.
    """
    order_keys = star.conversions.select("order_number").distinct()
    details = build_order_details(
        replace(
            star, orders=join_groups(star.orders, order_keys, ["order_number"], "semi")
        )
    )
    return details.select(
        *[
            F.col(name.removeprefix("first_")).alias(name)
            for name in FIRST_ORDER_COLUMNS
        ]
    )


def join_conversions_to_first_orders(star: Star) -> DataFrame:
    """Left join the conversion history to the order that each conversion references.

    Duplicate rows for an order number fan out its conversion; ``upsert_orders`` prevents this.
    """
    join_condition = F.col("order_number") == F.col("first_order_number")
    return build_conversion_history(star).join(
        get_first_orders(star), join_condition, "left"
    )


def order_totals() -> list[Column]:
    """Return sums of list price, discount and amount paid; each is null if it has no non-null inputs."""
    return [
        money_sum("unit_price").alias("grand_total"),
        money_sum("discount").alias("total_discount"),
        money_sum("price_paid").alias("total_paid"),
    ]


def weekly_orders(star: Star) -> DataFrame:
    """Aggregate order totals per customer and week, including orders with an unknown product."""
    by_customer_week = star.resolved_orders().groupBy(
        "customer_id", F.col("year_week").alias("order_week")
    )
    return by_customer_week.agg(F.lit(1).alias("had_delivery"), *order_totals())


def build_week_spine(dates: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the sorted weeks that start on or before ``as_of`` (default: today)."""
    past_days = dates.filter(F.col("calendar_date") <= (as_of or date.today()))
    return past_days.select("year_week").distinct().orderBy("year_week")


def build_conversion_weeks(star: Star, as_of: date | None = None) -> DataFrame:
    """Return the conversion in effect for each customer and week up to ``as_of``.

    A conversion is in effect from its own week until the next conversion's week (exclusive), so only the
    last one in a week is kept. A customer's window partition therefore holds at most one row per week.
    """
    calendar = Calendar.until(star.dates, as_of)
    latest_first = [F.desc_nulls_first("conversion_date"), F.desc("conversion_id")]
    week_window = Window.partitionBy("customer_id").orderBy("year_week")
    intervals = first_per_key(
        star.resolved_conversions(calendar), ["customer_id", "year_week"], latest_first
    ).select(
        "customer_id",
        "conversion_id",
        F.col("year_week").alias("conversion_week"),
        F.lead("year_week").over(week_window).alias("next_conversion_week"),
        F.col("week_no").alias("first_no"),
        F.coalesce(
            F.lead("week_no").over(week_window) - 1, F.lit(calendar.last_week_no)
        ).alias("last_no"),
    )
    return (
        expand_range(intervals, F.col("first_no"), F.col("last_no"), "week_no")
        .withColumn("delivery_week", calendar.label("week_no"))
        .drop("first_no", "last_no", "week_no")
    )
