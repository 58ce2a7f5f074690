"""Named streaming queries: each backfills a job from the tables in ``source`` and returns its result."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.star import Star
from tallyhouse.plans.scratch import make_scratch_path
from tallyhouse.streaming.orders import ConversionOrders, CustomerLoyalty, WeeklyOrders
from tallyhouse.streaming.salary import DisclosureVersions
from tallyhouse.streaming.sales import HourlySales, LargeVisits, MonthlyTopSellers


def stream_hourly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Stream all sales lines and return hourly totals per article."""
    job = HourlySales(spark, make_scratch_path(spark, "hourly-sales"))
    return job.backfill(source)


def stream_monthly_top_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Stream all sales lines and return the top three articles per month."""
    job = MonthlyTopSellers(spark, make_scratch_path(spark, "top-sellers"))
    return job.backfill(source)


def stream_large_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Stream all sales lines and return visits with five or more article lines."""
    job = LargeVisits(spark, make_scratch_path(spark, "large-visits"))
    return job.backfill(source)


def stream_weekly_orders(spark: SparkSession, source: str) -> DataFrame:
    """Stream all orders and return weekly totals per customer."""
    job = WeeklyOrders(
        spark, make_scratch_path(spark, "weekly-orders"), Star.read(spark, source)
    )
    return job.backfill(source)


def stream_customer_loyalty(spark: SparkSession, source: str) -> DataFrame:
    """Stream all orders and return each customer's revenue, active weeks and longest streak."""
    job = CustomerLoyalty(
        spark, make_scratch_path(spark, "loyalty"), Star.read(spark, source)
    )
    return job.backfill(source)


def stream_conversion_orders(spark: SparkSession, source: str) -> DataFrame:
    """Stream all conversions and orders, and return conversions with matching orders loaded within 30 days."""
    job = ConversionOrders(spark, make_scratch_path(spark, "conversion-orders"))
    return job.backfill(source)


def stream_salary_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Stream all salary pages and return every distinct cleaned record version."""
    job = DisclosureVersions(spark, make_scratch_path(spark, "disclosure-versions"))
    return job.backfill(source)
