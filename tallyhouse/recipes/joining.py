"""Joining tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.customers.star import Star
from tallyhouse.functions.numbers import money_sum, safe_divide
from tallyhouse.operators.intervals import expand_range
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.weeks import Calendar
from tallyhouse.sources.tables import read_table

_CUSTOMER_WEEK = ["customer_id", "year_week"]


def _count_by_customer_week(fact_df: DataFrame, count_col: str) -> DataFrame:
    return fact_df.groupBy(_CUSTOMER_WEEK).agg(F.count("*").alias(count_col))


def weekly_product_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Compute buyers and revenue per week and product name. Joining to the dimensions drops orphaned facts."""
    star = Star.read(spark, source)
    by_week_product = star.with_product(star.resolved_orders()).groupBy(
        "year_week", "product_name"
    )
    return by_week_product.agg(
        F.count_distinct("customer_id").alias("buyers"),
        money_sum("price_paid").alias("revenue"),
    )


def weeks_with_conversion_and_order(spark: SparkSession, source: str) -> DataFrame:
    """Join two aggregates on a composite key to find the weeks in which a customer both converted and ordered."""
    star = Star.read(spark, source)
    conversion_counts_df = _count_by_customer_week(
        star.resolved_conversions(), "conversions"
    )
    return conversion_counts_df.join(
        _count_by_customer_week(star.resolved_orders(), "order_rows"), _CUSTOMER_WEEK
    )


def conversion_payments(spark: SparkSession, source: str) -> DataFrame:
    """Left join conversions to the total paid per order number, keeping unmatched conversions."""
    star = Star.read(spark, source)
    payments_df = star.orders.groupBy("order_number").agg(
        money_sum("price_paid").alias("paid")
    )
    return join_groups(
        star.conversions.select("conversion_id", "order_number"),
        payments_df,
        ["order_number"],
        "left",
    )


def customer_ordering_weeks(spark: SparkSession, source: str) -> DataFrame:
    """List every week from each customer's first order to their last, expanding intervals to avoid a range join."""
    star = Star.read(spark, source)
    calendar = Calendar.whole(star.dates)
    by_customer = star.resolved_orders(calendar).groupBy("customer_id")
    intervals_df = by_customer.agg(
        F.min("week_no").alias("first_no"), F.max("week_no").alias("last_no")
    )
    weeks_df = expand_range(
        intervals_df, F.col("first_no"), F.col("last_no"), "week_no"
    )
    return weeks_df.select("customer_id", calendar.label("week_no").alias("year_week"))


def same_week_last_orders(spark: SparkSession, source: str) -> DataFrame:
    """Left join each conversion to its customer's last order date that week, unless it precedes the conversion.
    The date predicate is part of the join condition, so conversions that fail it are kept.
    """
    star = Star.read(spark, source)
    conversions_df = star.resolved_conversions().alias("conversion")
    last_orders_df = (
        star.resolved_orders()
        .groupBy(_CUSTOMER_WEEK)
        .agg(F.max("calendar_date").alias("last_order_day"))
    )
    key_conditions = [
        F.col(f"conversion.{key}").eqNullSafe(F.col(f"week.{key}"))
        for key in _CUSTOMER_WEEK
    ]
    on_or_after_conversion = F.col("last_order_day") >= F.col("calendar_date")
    joined_df = conversions_df.join(
        last_orders_df.alias("week"), [*key_conditions, on_or_after_conversion], "left"
    )
    return joined_df.select("conversion_id", "conversion.year_week", "last_order_day")


def product_revenue_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product key's share of revenue, using a scalar subquery for the grand total."""
    orders_df = read_table(spark, source, "fact_orders")
    revenue_df = orders_df.groupBy("fk_product").agg(
        money_sum("price_paid").alias("revenue")
    )
    return revenue_df.withColumn(
        "revenue_share",
        safe_divide("revenue", revenue_df.agg(F.sum("revenue")).scalar()),
    )
