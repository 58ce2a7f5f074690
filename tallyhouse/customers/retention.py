"""Post-conversion retention analysis: lifetime metrics, cohorts, inactive periods and survival curves."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.customers.star import Star, conversion_sort_key
from tallyhouse.functions.numbers import money_sum, zero_if_null, safe_divide
from tallyhouse.operators.intervals import expand_range, find_gaps
from tallyhouse.operators.weeks import Calendar


def _get_converted_customers(star: Star, calendar: Calendar) -> DataFrame:
    conversions = star.resolved_conversions(calendar).filter("reported")
    return conversions.groupBy("customer_id").agg(
        F.min("week_no").alias("first_no"),
        F.count("*").alias("conversions"),
        F.min_by("conversion_channel", conversion_sort_key()).alias("first_channel"),
        F.max_by("conversion_channel", conversion_sort_key()).alias("latest_channel"),
    )


def _join_spend_since_conversion(
    customers: DataFrame, star: Star, calendar: Calendar, how: str
) -> DataFrame:
    spend = star.weekly_spend(calendar).withColumnRenamed("customer_id", "buyer_id")
    same_customer = F.col("customer_id") == F.col("buyer_id")
    return customers.join(
        spend, same_customer & (F.col("week_no") >= F.col("first_no")), how
    )


def summarize_customer_lifetimes(star: Star, as_of: date | None = None) -> DataFrame:
    """Return one row per converted customer, counting only orders in or after the week of their first conversion."""
    calendar = Calendar.until(star.dates, as_of)
    customers = _get_converted_customers(star, calendar)
    return (
        _join_spend_since_conversion(customers, star, calendar, "left")
        .groupBy(
            "customer_id",
            "conversions",
            calendar.label("first_no").alias("first_conversion_week"),
            "latest_channel",
            (calendar.last_week_no + 1 - F.col("first_no")).alias("weeks_observed"),
        )
        .agg(
            F.count("week_no").cast("int").alias("active_weeks"),
            calendar.label(F.max("week_no")).alias("last_order_week"),
            zero_if_null(money_sum("revenue")).alias("lifetime_revenue"),
        )
    )


def compute_cohort_retention(star: Star, as_of: date | None = None) -> DataFrame:
    """Compute weekly retention and revenue for each cohort of customers who first converted in the same week."""
    calendar = Calendar.until(star.dates, as_of)
    customers = _get_converted_customers(star, calendar)
    activity = (
        _join_spend_since_conversion(customers, star, calendar, "inner")
        .groupBy("first_no", "week_no")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
    )
    cohort_weeks = (
        customers.groupBy("first_no")
        .agg(F.count("*").alias("cohort_size"))
        .transform(
            expand_range, F.col("first_no"), F.lit(calendar.last_week_no), "week_no"
        )
        .join(activity, ["first_no", "week_no"], "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("active_customers", "revenue")}
        )
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("first_no").orderBy("week_no")
    )
    return cohort_weeks.select(
        calendar.label("first_no").alias("cohort_week"),
        (F.col("week_no") - F.col("first_no") + 1).alias("week_counter"),
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "revenue",
        safe_divide(cumulative_revenue, "cohort_size").alias(
            "cum_revenue_per_customer"
        ),
    )


def find_inactive_periods(
    star: Star, as_of: date | None = None, min_weeks: int = 4
) -> DataFrame:
    """Find periods of at least ``min_weeks`` weeks without an order, starting from each customer's first conversion."""
    calendar = Calendar.until(star.dates, as_of)
    return _find_activity_gaps(star, calendar, min_weeks).select(
        "customer_id",
        calendar.label("first").alias("first_idle_week"),
        calendar.label("last").alias("last_idle_week"),
        "idle_weeks",
        (F.col("last") < calendar.last_week_no).alias("came_back"),
    )


def compute_survival_curves(
    star: Star, as_of: date | None = None, lapse_weeks: int = 4
) -> DataFrame:
    """Compute Kaplan-Meier estimates of the share of customers not yet lapsed, by first conversion channel.

    A customer lapses in the first week of their first inactive period of at least ``lapse_weeks``. Others are
    right-censored at the last week in which a lapse would be detectable by ``as_of``, so recent cohorts do not
    inflate a channel's survival. There is one row for each duration at which a customer lapses or is censored.
    """
    calendar = Calendar.until(star.dates, as_of)
    censoring_week = calendar.last_week_no - lapse_weeks + 1
    customers = _get_converted_customers(star, calendar).filter(
        F.col("first_no") <= censoring_week
    )
    lapses = (
        _find_activity_gaps(star, calendar, lapse_weeks)
        .groupBy("customer_id")
        .agg(F.min("first").alias("lapse_no"))
    )
    duration = (
        F.coalesce("lapse_no", F.lit(censoring_week)) - F.col("first_no")
    ).alias("weeks_since_conversion")
    exits = (
        customers.join(lapses, "customer_id", "left")
        .groupBy(F.col("first_channel").alias("conversion_channel"), duration)
        .agg(F.count("*").alias("exits"), F.count("lapse_no").alias("lapsed"))
    )
    channel_window = Window.partitionBy("conversion_channel")
    at_risk = F.sum("exits").over(
        channel_window.orderBy(F.desc("weeks_since_conversion"))
    )
    survival = F.product(1 - safe_divide("lapsed", "at_risk")).over(
        channel_window.orderBy("weeks_since_conversion")
    )
    return exits.withColumn("at_risk", at_risk).select(
        "conversion_channel",
        "weeks_since_conversion",
        "at_risk",
        "lapsed",
        survival.alias("survival"),
    )


def _find_activity_gaps(star: Star, calendar: Calendar, min_weeks: int) -> DataFrame:
    """Return ``(customer_id, first, last, idle_weeks)`` with the start and end week numbers of each inactive period.

    Each customer's active weeks are collected into a set whose size is bounded by the calendar. Inactive periods
    are the gaps in that set, using the weeks just before the first conversion and just after the cut-off as sentinels.
    """
    conversions = star.resolved_conversions(calendar).select(
        "customer_id", F.col("week_no").alias("first_no")
    )
    orders = (
        star.resolved_orders(calendar)
        .filter("reported")
        .select("customer_id", "week_no")
    )
    customers = (
        orders.unionByName(conversions, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.min("first_no").alias("first_no"),
            F.sort_array(F.collect_set("week_no")).alias("active"),
        )
        .filter(F.col("first_no").isNotNull())
    )
    active_weeks = F.filter("active", lambda week_no: week_no >= F.col("first_no"))
    boundaries = F.concat(
        F.array(F.col("first_no") - 1),
        active_weeks,
        F.array(F.lit(calendar.last_week_no + 1)),
    )
    return (
        customers.select("customer_id", boundaries.alias("posts"))
        .select("customer_id", F.inline(find_gaps(F.col("posts"))))
        .withColumn("idle_weeks", F.col("last") - F.col("first") + 1)
        .filter(F.col("idle_weeks") >= min_weeks)
    )
