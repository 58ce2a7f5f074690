"""Selecting columns and filtering rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, zero_if_null
from tallyhouse.sales.lines import sale_month, total_revenue
from tallyhouse.sources.tables import read_table


def marketing_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Select conversion columns and alias them to the names that marketing uses."""
    return read_table(spark, source, "fact_conversions").select(
        "conversion_id",
        F.col("conversion_date").alias("signed_up_on"),
        F.col("conversion_channel").alias("channel"),
        F.col("order_number").alias("first_order_number"),
    )


def orders_with_amount_due(spark: SparkSession, source: str) -> DataFrame:
    """Add ``amount_due`` to the orders and negate ``discount`` to show it as a credit."""
    derived_cols = {
        "amount_due": F.col("unit_price") - F.col("discount"),
        "discount": -F.col("discount"),
    }
    return read_table(spark, source, "fact_orders").withColumns(derived_cols)


def unbalanced_orders(spark: SparkSession, source: str) -> DataFrame:
    """Filter to orders whose amounts do not reconcile. The comparison drops rows with a null amount."""
    orders_df = read_table(spark, source, "fact_orders")
    return orders_df.filter(
        F.col("price_paid") != F.col("unit_price") - F.col("discount")
    )


def payout_lines(spark: SparkSession, source: str) -> DataFrame:
    """Filter to refund and rebate lines by combining conditions, each in its own parentheses."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    is_refund = (quantity < 0) & (price > 0)
    is_rebate = (quantity > 0) & (price < 0)
    return read_table(spark, source, "bakery_sales").filter(is_refund | is_rebate)


def january_lines(spark: SparkSession, source: str) -> DataFrame:
    """Filter to sales lines booked in January 2022 using ``between``, which includes both bounds."""
    sales_df = read_table(spark, source, "bakery_sales")
    return sales_df.filter(
        F.col("sale_date").between(date(2022, 1, 1), date(2022, 1, 31))
    )


def baguette_lines(spark: SparkSession, source: str) -> DataFrame:
    """Filter to sales lines for any kind of baguette using a case-sensitive ``like`` pattern."""
    return read_table(spark, source, "bakery_sales").filter(
        F.col("article").like("%BAGUETTE%")
    )


def conversions_without_order(spark: SparkSession, source: str) -> DataFrame:
    """Filter to conversions with a null order number."""
    return read_table(spark, source, "fact_conversions").filter(
        F.col("order_number").isNull()
    )


def order_kinds(spark: SparkSession, source: str) -> DataFrame:
    """Use ``when`` to classify each order and add a 0/1 discount flag."""
    price_paid = F.col("price_paid")
    return read_table(spark, source, "fact_orders").select(
        "order_number",
        F.when(price_paid < 0, "refund")
        .when(price_paid == 0, "free")
        .when(price_paid > 0, "sale")
        .alias("kind"),
        F.when(F.col("discount") > 0, 1).otherwise(0).alias("had_discount"),
    )


def zero_filled_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Fill nulls with zero in each order's discount and amount paid."""
    amounts = [zero_if_null(name).alias(name) for name in ("discount", "price_paid")]
    return read_table(spark, source, "fact_orders").select("order_number", *amounts)


def monthly_ticket_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Compute ticket count and revenue by month and ticket size, chaining DataFrames like SQL CTEs."""
    sales_df = read_table(spark, source, "bakery_sales")
    tickets_df = sales_df.groupBy("ticket_number", *sale_month()).agg(
        F.count("*").alias("ticket_lines"), total_revenue().alias("revenue")
    )
    by_month_and_size = tickets_df.groupBy("sale_year", "sale_month", "ticket_lines")
    return by_month_and_size.agg(
        F.count("*").alias("tickets"), money_sum("revenue").alias("revenue")
    )


def resent_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate order numbers by filtering on an aggregate, like SQL's ``HAVING``."""
    by_order = read_table(spark, source, "fact_orders").groupBy("order_number")
    return by_order.agg(F.count("*").alias("order_rows")).filter(
        F.col("order_rows") > 1
    )
