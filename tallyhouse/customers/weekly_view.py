"""The customer 360 table: one row per converted customer and week, with cumulative revenue and loyalty.

The table is many times larger than its inputs, because most weeks have no activity, so it is never
shuffled. All joins, windows and the final sort operate on *week ranges*: an active week plus the
inactive weeks that follow it, over which the running totals are constant. Only the last step
explodes the ranges into weekly rows.

A *conversion period* is the time during which a conversion is the customer's latest. If its first
order has several rows, each week of the period is repeated once per row, and the running totals
count every repeat. Week ranges carry the repeat count as a weight, so a customer's window partition
holds at most two rows per calendar week, regardless of the number of orders, conversions or repeats.
"""

import math
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.customers.lifecycle import (
    FIRST_ORDER_COLUMNS,
    get_first_orders,
    get_last_conversion_per_week,
    order_totals,
)
from tallyhouse.customers.star import Star
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.intervals import expand_range
from tallyhouse.operators.running import with_running_totals
from tallyhouse.operators.weeks import MAX_WEEKS, Calendar
from tallyhouse.plans.scratch import materialize

_CONVERSION_PERIOD_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "conversion_id",
    "recurrence",
    "conversion_type",
    "conversion_date",
    "conversion_week",
    "conversion_channel",
    "next_conversion_week",
    *FIRST_ORDER_COLUMNS,
)
_CUMULATIVE_COLUMNS = (
    "cum_revenue",
    "cum_revenue_lifetime",
    "loyalty",
    "loyalty_lifetime",
)
_NULL_SAFE_CUSTOMER_KEYS = ["owner_id", "is_anonymous"]

# Duplicate first-order rows are collapsed into counts. Each row represents at most this many duplicates.
_REPEATS_PER_ROW = 1024


def customer_360(star: Star, as_of: date | None = None) -> DataFrame:
    """Build the table through the week of ``as_of`` (default today), sorted by customer, conversion date and week.

    ``cum_revenue`` and ``loyalty`` (the number of weeks with an order) reset on each conversion date;
    their ``_lifetime`` counterparts do not. All four are null until there is a value to accumulate.
    """
    calendar = Calendar.until(star.dates, as_of)
    return explode_week_ranges(
        sort_week_ranges(build_week_ranges(star, calendar)), calendar
    )


def build_week_ranges(
    star: Star, calendar: Calendar, customer_filter: DataFrame | None = None
) -> DataFrame:
    """Build week ranges with their conversion period columns, split so that sorting them also sorts their weeks.

    ``customer_filter`` has rows ``(customer_id, since_no)`` and restricts the result to those
    customers, each from week ``since_no`` onward.
    """
    filtered_star = star
    conversions = star.conversions
    if customer_filter is not None:
        filtered_star = replace(
            star, customers=star.customers.join(customer_filter, "customer_id", "semi")
        )
        conversions = filtered_star.with_customer(conversions)
    # A first order may belong to another customer, so the lookup uses the unfiltered customers.
    periods = _build_conversion_periods(
        filtered_star,
        _number_first_orders(replace(star, conversions=conversions)),
        calendar,
    )
    periods = materialize(
        periods.withColumn("since_no", F.lit(0))
        if customer_filter is None
        else periods.join(customer_filter, "customer_id")
    )
    # All repeats of a week must sort before the next week, so split repeated ranges into single weeks.
    step = F.when(F.col("repeats") > 1, 1).otherwise(MAX_WEEKS)
    # The windows leave the ranges sorted by customer. An equality would add a join key and force another shuffle.
    matches_period = F.col("conversion_id").between(F.col("term_id"), F.col("term_id"))
    return (
        _compute_running_totals(periods, filtered_star, calendar)
        .join(_with_null_safe_customer_keys(periods), _NULL_SAFE_CUSTOMER_KEYS)
        .filter(matches_period)
        .filter(F.col("end_no") >= F.col("since_no"))
        .withColumn(
            "from_week_no",
            F.explode(F.sequence(F.greatest("start_no", "since_no"), "end_no", step)),
        )
        .withColumn("to_week_no", F.least(F.col("from_week_no") + step - 1, "end_no"))
    )


def sort_week_ranges(
    week_ranges: DataFrame, rows_per_task: int | None = None
) -> DataFrame:
    """Sort week ranges so that their exploded rows are ordered by customer, conversion date and week.

    By default, Spark sizes partitions by the byte size of the ranges. With ``rows_per_task``, the
    partition count is based on the exploded row count instead, rounded up to a multiple of the core
    count. Counting those rows takes an extra pass over the ranges.
    """
    sort_keys = [
        "customer_id",
        F.asc_nulls_last("conversion_date"),
        "from_week_no",
        "first_repeat",
    ]
    if rows_per_task is None:
        return week_ranges.orderBy(*sort_keys)
    num_weeks = F.col("to_week_no") - F.col("from_week_no") + 1
    num_repeats = F.col("last_repeat") - F.col("first_repeat") + 1
    num_rows = week_ranges.agg(F.sum(num_weeks * num_repeats)).first()[0]
    num_cores = week_ranges.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(
        (num_rows or 1) / (num_cores * rows_per_task)
    )
    return week_ranges.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)


def explode_week_ranges(week_ranges: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode week ranges into weekly rows, preserving order. Only the first week of a range has amounts."""
    weekly_df = expand_range(
        week_ranges, F.col("from_week_no"), F.col("to_week_no"), "week_no"
    )
    weekly_df = expand_range(
        weekly_df, F.col("first_repeat"), F.col("last_repeat"), "repeat"
    )
    week_offset = F.col("week_no") - F.col("start_no")
    week_counter = (
        F.col("rows_before") + week_offset * F.col("repeats") + F.col("repeat")
    )
    amounts = F.when(week_offset == 0, F.col("amounts"))
    return weekly_df.select(
        *_CONVERSION_PERIOD_COLUMNS,
        week_counter.cast("int").alias("week_counter"),
        calendar.label("week_no").alias("order_week"),
        amounts["grand_total"].alias("grand_total"),
        amounts["total_discount"].alias("total_discount"),
        zero_if_null(amounts["total_paid"]).alias("total_paid"),
        *_CUMULATIVE_COLUMNS,
    )


def _number_first_orders(star: Star) -> DataFrame:
    """Number each first order's rows. An output row represents rows ``first_repeat`` to ``last_repeat``."""
    order_key, *bucket_columns = FIRST_ORDER_COLUMNS[:4]
    amount_sort_keys = [F.asc_nulls_last(name) for name in FIRST_ORDER_COLUMNS[4:]]
    duplicate_counts = (
        materialize(get_first_orders(star)).groupBy(*FIRST_ORDER_COLUMNS).count()
    )
    running_counts = with_running_totals(
        duplicate_counts,
        [order_key],
        bucket_columns,
        amount_sort_keys,
        {"rows": F.col("count")},
    )
    cumulative_count = F.col("rows_through")
    chunk_starts = F.sequence(
        cumulative_count - F.col("count") + 1, cumulative_count, F.lit(_REPEATS_PER_ROW)
    )
    return running_counts.withColumn("first_repeat", F.explode(chunk_starts)).select(
        *FIRST_ORDER_COLUMNS,
        "first_repeat",
        F.least(F.col("first_repeat") + _REPEATS_PER_ROW - 1, cumulative_count).alias(
            "last_repeat"
        ),
        F.col("rows_total").alias("repeats"),
    )


def _build_conversion_periods(
    star: Star, numbered_first_orders: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the last conversion per customer and week, joined to its first order."""
    repeat_columns = [
        F.coalesce(name, F.lit(1)).alias(name)
        for name in ("first_repeat", "last_repeat", "repeats")
    ]
    return (
        get_last_conversion_per_week(star.resolved_conversions(calendar))
        .filter(F.col("week_no") <= calendar.last_week_no)
        .join(
            numbered_first_orders,
            F.col("order_number") == F.col("first_order_number"),
            "left",
        )
        .select(
            *_CONVERSION_PERIOD_COLUMNS,
            F.col("week_no").alias("term_start_no"),
            *repeat_columns,
        )
    )


def _with_null_safe_customer_keys(df: DataFrame) -> DataFrame:
    """Add non-null customer keys, so joins match null customer IDs the same way windows group them."""
    return df.withColumns(
        {
            "owner_id": zero_if_null("customer_id"),
            "is_anonymous": F.col("customer_id").isNull(),
        }
    )


def _compute_running_totals(
    periods: DataFrame, star: Star, calendar: Calendar
) -> DataFrame:
    """Return one row per week range (``start_no`` to ``end_no``) with its order ``amounts`` and running totals."""
    period_starts = periods.filter(F.col("first_repeat") == 1).select(
        "customer_id",
        F.col("term_start_no").alias("start_no"),
        F.struct(
            F.col("conversion_id").alias("term_id"), "conversion_date", "repeats"
        ).alias("term"),
    )
    weekly_orders = (
        star.resolved_orders(calendar)
        .filter("reported")
        .groupBy("customer_id", F.col("week_no").alias("start_no"))
        .agg(F.lit(1).alias("had_delivery"), F.struct(*order_totals()).alias("amounts"))
    )
    # A period start sorts before orders in the same week, which leaves it with an empty range.
    customer_window = Window.partitionBy(*_NULL_SAFE_CUSTOMER_KEYS).orderBy(
        "start_no", F.asc_nulls_first("had_delivery")
    )
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    lifetime_window = customer_window.rowsBetween(*cumulative_frame)
    conversion_window = (
        Window.partitionBy(*_NULL_SAFE_CUSTOMER_KEYS, "conversion_date")
        .orderBy("start_no")
        .rowsBetween(*cumulative_frame)
    )
    repeats = F.col("repeats")
    return (
        _with_null_safe_customer_keys(
            weekly_orders.unionByName(period_starts, allowMissingColumns=True)
        )
        .withColumns(
            {
                "term": F.last("term", ignorenulls=True).over(lifetime_window),
                "end_no": F.lead("start_no", 1, calendar.last_week_no + 1).over(
                    customer_window
                )
                - 1,
            }
        )
        .filter(F.col("term").isNotNull() & (F.col("start_no") <= F.col("end_no")))
        .select("*", "term.*")
        .withColumns(
            {
                "rows": (F.col("end_no") - F.col("start_no") + 1) * repeats,
                "paid": F.col("amounts.total_paid") * repeats,
                "deliveries": F.col("had_delivery") * repeats,
            }
        )
        .select(
            *_NULL_SAFE_CUSTOMER_KEYS,
            "term_id",
            "start_no",
            "end_no",
            "amounts",
            F.sum("paid").over(lifetime_window).alias("cum_revenue_lifetime"),
            F.sum("deliveries").over(lifetime_window).alias("loyalty_lifetime"),
            F.sum("paid").over(conversion_window).alias("cum_revenue"),
            F.sum("deliveries").over(conversion_window).alias("loyalty"),
            (F.sum("rows").over(conversion_window) - F.col("rows")).alias(
                "rows_before"
            ),
        )
    )
