"""Named customer queries: each reads its tables from ``source`` and applies the standard parameters."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers import (
    activity,
    audit,
    jobs,
    lifecycle,
    marketing,
    outlook,
    recommendations,
    retention,
    segments,
    weekly_view,
)
from tallyhouse.customers.lifecycle_table import LifecycleTable
from tallyhouse.customers.star import Star
from tallyhouse.operators.profiling import write_profile
from tallyhouse.operators.regression import LogisticModel
from tallyhouse.plans.scratch import make_scratch_path
from tallyhouse.sources.loads import split_into_loads
from tallyhouse.sources.tables import read_table

AS_OF = date(2023, 6, 28)
FOUR_WEEKS_EARLIER = date(2023, 5, 31)
TABLE_FIRST_BUILT = datetime(2023, 6, 1)
MODELS_AS_OF = date(2023, 4, 30)
PROFILED_TABLES = (
    "bakery_sales",
    "fact_orders",
    "fact_conversions",
    "dim_customer",
    "dim_product",
    "dim_date",
)


def conversion_history(spark: SparkSession, source: str) -> DataFrame:
    """Return conversions numbered per customer, each with the next conversion's date and week."""
    return lifecycle.build_conversion_history(Star.read(spark, source))


def order_details(spark: SparkSession, source: str) -> DataFrame:
    """Return orders enriched with customer, product name and week."""
    return lifecycle.build_order_details(Star.read(spark, source))


def conversion_first_order(spark: SparkSession, source: str) -> DataFrame:
    """Join each conversion to the order it references."""
    return lifecycle.join_conversions_to_first_orders(Star.read(spark, source))


def weekly_orders(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate list price, discount and amount paid by customer and week."""
    return lifecycle.weekly_orders(Star.read(spark, source))


def week_spine(spark: SparkSession, source: str) -> DataFrame:
    """Return the weeks starting on or before 28 June 2023."""
    return lifecycle.build_week_spine(read_table(spark, source, "dim_date"), AS_OF)


def conversion_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Return the conversion in effect for each customer and week."""
    return lifecycle.build_conversion_weeks(Star.read(spark, source), AS_OF)


def customer_360_view(spark: SparkSession, source: str) -> DataFrame:
    """Compute the weekly lifecycle rows as of 28 June 2023 without writing the table."""
    return weekly_view.customer_360(Star.read(spark, source), AS_OF)


def customer_360(spark: SparkSession, source: str) -> DataFrame:
    """Write the weekly lifecycle table as of 28 June 2023 and return its rows in sorted order."""
    table = LifecycleTable(spark, make_scratch_path(spark, "customer-360"))
    return table.build(Star.read(spark, source, check=True), AS_OF)


def customer_360_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Build the lifecycle table as of the end of May 2023, then refresh it with four more weeks."""
    star = Star.read(spark, source)
    table = LifecycleTable(spark, make_scratch_path(spark, "customer-360"))
    table.build(star, FOUR_WEEKS_EARLIER, until=TABLE_FIRST_BUILT)
    return table.refresh(star, AS_OF)


def orders_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert all order rows in three batches and return the current row for each order."""
    location = make_scratch_path(spark, "current-orders")
    for batch in split_into_loads(read_table(spark, source, "fact_orders")):
        current_orders = jobs.upsert_orders(batch, location)
    return current_orders


def star_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit orders and conversions for orphaned foreign keys, duplicates and inconsistent values."""
    return audit.audit_integrity(Star.read(spark, source))


def order_revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile weekly order revenue with the lifecycle table, breaking down excluded revenue by reason."""
    return audit.reconcile_revenue(Star.read(spark, source), AS_OF)


def order_revenue_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Report how late-arriving and corrected orders changed each month's revenue between monthly closes."""
    return audit.compute_revenue_restatements(read_table(spark, source, "fact_orders"))


def warehouse_profile(spark: SparkSession, source: str) -> DataFrame:
    """Write a profile of every column in the point-of-sale and star schema tables, plus an order discount flag."""
    tables = {name: read_table(spark, source, name) for name in PROFILED_TABLES}
    tables["fact_orders"] = tables["fact_orders"].withColumn(
        "discounted", tables["fact_orders"].discount > 0
    )
    return write_profile(tables, make_scratch_path(spark, "warehouse-profile"))


def customer_lifetime_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return tenure, active weeks, revenue and latest channel for each converted customer."""
    return retention.summarize_customer_lifetimes(Star.read(spark, source), AS_OF)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention and revenue curves for the weekly conversion cohorts."""
    return retention.compute_cohort_retention(Star.read(spark, source), AS_OF)


def customer_idle_spells(spark: SparkSession, source: str) -> DataFrame:
    """Find each customer's inactive periods of four weeks or more."""
    return retention.find_inactive_periods(Star.read(spark, source), AS_OF)


def customer_survival(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each channel's customers with no four-week lapse yet, by weeks since conversion."""
    return retention.compute_survival_curves(Star.read(spark, source), AS_OF)


def conversion_channel_value(spark: SparkSession, source: str) -> DataFrame:
    """Return the revenue attributed to each marketing channel and conversion type."""
    return marketing.attribute_revenue_to_channels(Star.read(spark, source), AS_OF)


def first_order_repeat_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of first orders followed by a repeat order within four weeks, by product and discount."""
    return marketing.compute_first_order_repeat_rate(
        Star.read(spark, source), FOUR_WEEKS_EARLIER
    )


def weekly_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per week."""
    return activity.compute_growth_accounting(Star.read(spark, source), AS_OF)


def active_customers_approx(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate distinct counts of active customers over 1, 4 and 13 weeks."""
    return activity.active_customers(Star.read(spark, source))


def customer_activity_projection(spark: SparkSession, source: str) -> DataFrame:
    """Forecast active and inactive customer counts for each of the next thirteen weeks."""
    return activity.forecast_activity(Star.read(spark, source), AS_OF)


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return segments.compute_rfm_scores(Star.read(spark, source), AS_OF)


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers into five segments with k-means."""
    return segments.assign_rfm_segments(Star.read(spark, source), AS_OF)


def customer_churn_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit, save and apply the churn model as of 30 April 2023."""
    star = Star.read(spark, source)
    location = make_scratch_path(spark, "churn-model")
    outlook.fit_churn_model(star, MODELS_AS_OF).save(spark, location)
    return outlook.churn_scores(star, MODELS_AS_OF, LogisticModel.load(spark, location))


def customer_revenue_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Fit, save and apply the twelve-week revenue model as of 30 April 2023."""
    star = Star.read(spark, source)
    location = make_scratch_path(spark, "revenue-model")
    outlook.fit_revenue_model(star, MODELS_AS_OF).save(spark, location)
    return outlook.revenue_forecast(
        star, MODELS_AS_OF, LogisticModel.load(spark, location)
    )


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend five new products to each customer, based on orders up to 30 April 2023."""
    return recommendations.recommend(Star.read(spark, source), MODELS_AS_OF)
