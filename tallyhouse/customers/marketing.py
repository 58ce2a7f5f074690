"""Marketing metrics: revenue attribution by channel and repeat rate by first-order product."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.customers.star import Star, conversion_sort_key
from tallyhouse.functions.numbers import money_sum, zero_if_null, safe_divide
from tallyhouse.operators.joins import as_of_join, join_groups
from tallyhouse.operators.weeks import Calendar

_ATTRIBUTION_KEYS = ("conversion_channel", "conversion_type")


def attribute_revenue_to_channels(star: Star, as_of: date | None = None) -> DataFrame:
    """Aggregate conversions, customers and attributed revenue by marketing channel and conversion type.

    Attribution is last-touch: each order goes to its customer's latest conversion in or before the order's week.
    """
    calendar = Calendar.until(star.dates, as_of)
    conversions = star.resolved_conversions(calendar).filter("reported")
    latest_conversions = conversions.groupBy("customer_id", "week_no").agg(
        *[
            F.max_by(name, conversion_sort_key()).alias(name)
            for name in _ATTRIBUTION_KEYS
        ]
    )
    attributed_revenue = (
        as_of_join(
            star.weekly_spend(calendar), latest_conversions, ["customer_id"], "week_no"
        )
        .groupBy(*_ATTRIBUTION_KEYS)
        .agg(
            F.sum("order_rows").alias("order_rows"),
            money_sum("revenue").alias("revenue"),
        )
    )
    conversion_counts = conversions.groupBy(*_ATTRIBUTION_KEYS).agg(
        F.count("*").alias("conversions"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return (
        join_groups(conversion_counts, attributed_revenue, _ATTRIBUTION_KEYS, "left")
        .withColumns({name: zero_if_null(name) for name in ("order_rows", "revenue")})
        .withColumn("revenue_per_conversion", safe_divide("revenue", "conversions"))
    )


def compute_first_order_repeat_rate(
    star: Star, first_order_cutoff: date, within_days: int = 28
) -> DataFrame:
    """Compute the share of conversion orders followed by a repeat order, by first-order product and discount.

    First orders after ``first_order_cutoff`` are excluded because their observation window is incomplete.
    Both sides are aggregated to sets of dates before the join, so neither a high-volume account nor a
    heavily duplicated order number causes fan-out.
    """
    conversions = (
        star.with_customer(star.conversions)
        .groupBy("customer_id", "order_number")
        .count()
    )
    conversion_order_numbers = star.conversions.select("order_number").distinct()
    eligible_orders = star.orders.filter(F.col("order_date") <= first_order_cutoff)
    first_orders = (
        join_groups(eligible_orders, conversion_order_numbers, ["order_number"], "semi")
        .groupBy(
            "order_number",
            "fk_product",
            (zero_if_null("discount") > 0).alias("discounted"),
        )
        .agg(F.collect_set("order_date").alias("first_days"))
    )
    order_days = (
        star.with_customer(star.orders)
        .groupBy("customer_id", F.col("order_date").alias("day"))
        .agg(
            F.min("order_number").alias("lowest"),
            F.max("order_number").alias("highest"),
        )
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("day", "lowest", "highest")).alias("order_days"))
    )

    def is_repeat(orders: Column, first_day: Column) -> Column:
        order_number = F.col("order_number")
        has_other_order = (orders["lowest"] != order_number) | (
            orders["highest"] != order_number
        )
        return (
            F.date_diff(orders["day"], first_day).between(1, within_days)
            & has_other_order
        )

    has_repeat = F.exists(
        "first_days",
        lambda day: F.exists("order_days", lambda orders: is_repeat(orders, day)),
    )
    repeat_counts = (
        join_groups(conversions, first_orders, ["order_number"])
        .transform(join_groups, order_days, ["customer_id"], "left")
        .groupBy("fk_product", "discounted")
        .agg(
            F.sum("count").alias("conversions"),
            F.sum(F.when(has_repeat, F.col("count")).otherwise(0)).alias("repeaters"),
        )
    )
    return star.with_product(repeat_counts).select(
        "sk_product",
        "product_name",
        "discounted",
        "conversions",
        "repeaters",
        safe_divide("repeaters", "conversions").alias("repeat_rate"),
    )
