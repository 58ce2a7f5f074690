"""Grouped aggregations and table profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators import profiling
from tallyhouse.sales.lines import total_revenue
from tallyhouse.sources.tables import read_table


def article_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum units and revenue per article. Nulls are ignored, and an all-null group sums to null."""
    by_article = read_table(spark, source, "bakery_sales").groupBy("article")
    return by_article.agg(
        F.sum("quantity").alias("units"), total_revenue().alias("revenue")
    )


def article_sale_date_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Find each article's first and last sale date with ``min`` and ``max``."""
    by_article = read_table(spark, source, "bakery_sales").groupBy("article")
    return by_article.agg(
        F.min("sale_date").alias("first_sold"), F.max("sale_date").alias("last_sold")
    )


def daily_line_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each day's sales lines, both in total and with a non-null article."""
    by_day = read_table(spark, source, "bakery_sales").groupBy("sale_date")
    return by_day.agg(
        F.count("*").alias("line_count"), F.count("article").alias("named_lines")
    )


def mean_paid_per_product(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean amount paid per product key, avoiding the six-place rounding of a decimal ``avg``."""
    by_product = read_table(spark, source, "fact_orders").groupBy("fk_product")
    return by_product.agg(
        safe_divide(F.sum("price_paid"), F.count("price_paid")).alias("mean_paid")
    )


def lines_by_days_late(spark: SparkSession, source: str) -> DataFrame:
    """Group by an expression to count sales lines by the number of days between sale and load."""
    days_late = F.date_diff("loaded_at", "sale_datetime").alias("days_late")
    return (
        read_table(spark, source, "bakery_sales")
        .groupBy(days_late)
        .agg(F.count("*").alias("line_count"))
    )


def article_prices(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct article and unit price pairs."""
    return (
        read_table(spark, source, "bakery_sales")
        .select("article", "unit_price")
        .distinct()
    )


def order_amount_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the order amounts like pandas' ``describe``, with interpolated quartiles."""
    orders_df = read_table(spark, source, "fact_orders")
    return profiling.profile_numeric(
        orders_df, ["unit_price", "discount", "price_paid"]
    )


def conversion_text_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the conversion type and channel like pandas' ``describe`` for string columns."""
    conversions_df = read_table(spark, source, "fact_conversions")
    return profiling.profile_categorical(
        conversions_df, ["conversion_type", "conversion_channel"]
    )


def till_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """List the column types and non-null counts of the sales lines, like pandas' ``info``."""
    return profiling.profile_schema(read_table(spark, source, "bakery_sales"))
