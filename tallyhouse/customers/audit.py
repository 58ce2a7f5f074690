"""Audits of revenue restatements and of rows that lifecycle joins silently drop, duplicate or misattribute."""

from dataclasses import replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.customers.star import Star
from tallyhouse.functions.numbers import money_sum, zero_if_null
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.weeks import Calendar


def audit_integrity(star: Star) -> DataFrame:
    """Return the failing row count for each failed check, per order number or conversion."""
    return _unpivot_violations("fact_orders", _count_order_violations(star)).union(
        _unpivot_violations("fact_conversions", _count_conversion_violations(star))
    )


def _build_foreign_key_checks(fact_date_col: str) -> dict[str, Column]:
    calendar_date = F.col("calendar_date")
    return {
        "unknown_customer": F.col("customer_id").isNull(),
        "unknown_date": calendar_date.isNull(),
        "date_mismatch": calendar_date.isNotNull()
        & ~calendar_date.eqNullSafe(F.col(fact_date_col)),
    }


def _count_order_violations(star: Star) -> DataFrame:
    checks = _build_foreign_key_checks("order_date") | {
        "unknown_product": F.col("sk_product").isNull(),
        "amount_mismatch": F.col("unit_price") - F.col("discount")
        != F.col("price_paid"),
    }
    orders = star.with_product(star.resolved_orders(how="left"), how="left")
    return orders.groupBy(F.col("order_number").alias("fact_id")).agg(
        *[
            F.count_if(is_violation).alias(name)
            for name, is_violation in checks.items()
        ],
        F.when(F.count("*") > 1, F.count("*")).alias("repeated_order"),
    )


def _count_conversion_violations(star: Star) -> DataFrame:
    order_keys = star.conversions.select("order_number").distinct()
    buyers = (
        star.with_customer(
            join_groups(star.orders, order_keys, ["order_number"], "semi"), how="left"
        )
        .groupBy("order_number")
        .agg(
            F.count("*").alias("order_rows"),
            F.min("customer_id").alias("lowest_buyer"),
            F.max("customer_id").alias("highest_buyer"),
        )
    )
    customer_id = F.col("customer_id")
    checks = _build_foreign_key_checks("conversion_date") | {
        "unknown_order": F.col("order_number").isNotNull()
        & F.col("order_rows").isNull(),
        "foreign_order": (F.col("lowest_buyer") != customer_id)
        | (F.col("highest_buyer") != customer_id),
    }
    return join_groups(
        star.resolved_conversions(how="left"), buyers, ["order_number"], "left"
    ).select(
        F.col("conversion_id").alias("fact_id"),
        *[
            is_violation.cast("bigint").alias(name)
            for name, is_violation in checks.items()
        ],
    )


def _unpivot_violations(table_name: str, violation_counts: DataFrame) -> DataFrame:
    """Unpivot the per-check count columns into one row per fact and failed check."""
    check_cols = [name for name in violation_counts.columns if name != "fact_id"]
    return (
        violation_counts.filter(reduce(or_, [F.col(name) > 0 for name in check_cols]))
        .withColumn("table_name", F.lit(table_name))
        .unpivot(["table_name", "fact_id"], check_cols, "problem", "failing_rows")
        .filter(F.col("failing_rows") > 0)
    )


def compute_revenue_restatements(orders: DataFrame) -> DataFrame:
    """Return each month's order count and revenue, with deltas, at every monthly close that changed them.

    A close uses the latest version of each order loaded by month end. Instead of recomputing every
    close, each version is booked when it is loaded and reversed when it is superseded. An order's
    window partition therefore holds at most one row per month.
    """
    month_cols = {
        "order_month": F.trunc("order_date", "month"),
        "close_month": F.trunc("loaded_at", "month"),
    }
    latest_first = [
        F.desc("loaded_at"),
        *map(F.asc_nulls_last, ("price_paid", "discount", "unit_price", "order_date")),
    ]
    versions = first_per_key(
        orders.withColumns(month_cols), ["order_number", "close_month"], latest_first
    ).withColumn(
        "replaced_in",
        F.lead("close_month").over(
            Window.partitionBy("order_number").orderBy("close_month")
        ),
    )
    ledger_entries = F.stack(
        F.lit(2), "close_month", F.lit(1), "replaced_in", F.lit(-1)
    ).alias("close_month", "sign")
    cumulative_window = Window.partitionBy("order_month").orderBy("close_month")
    return (
        versions.select("order_month", "price_paid", ledger_entries)
        .filter(F.col("close_month").isNotNull())
        .groupBy(*month_cols)
        .agg(
            F.sum("sign").alias("orders_change"),
            zero_if_null(money_sum(F.col("sign") * F.col("price_paid"))).alias(
                "revenue_change"
            ),
        )
        .filter((F.col("orders_change") != 0) | (F.col("revenue_change") != 0))
        .select(
            *month_cols,
            F.sum("orders_change").over(cumulative_window).alias("orders"),
            F.sum("revenue_change").over(cumulative_window).alias("revenue"),
            "orders_change",
            "revenue_change",
        )
    )


def reconcile_revenue(star: Star, as_of: date | None = None) -> DataFrame:
    """Bucket weekly order rows and revenue as included in the lifecycle table, or by the first matching
    exclusion reason. The buckets sum to the full orders table."""
    calendar = Calendar.until(star.dates, as_of)
    conversions_by_customer = star.resolved_conversions().groupBy("customer_id")
    first_weeks = conversions_by_customer.agg(F.min("year_week").alias("first_week"))
    star = replace(
        star,
        customers=join_groups(star.customers, first_weeks, ["customer_id"], "left"),
    )
    orders = star.orders.join(
        calendar.days, F.col("fk_order_date") == F.col("sk_date"), "left"
    )
    bucket = (
        F.when(F.col("year_week").isNull(), "unknown_date")
        .when(F.col("customer_id").isNull(), "unknown_customer")
        .when(~F.col("reported"), "after_cutoff")
        .when(F.col("first_week").isNull(), "never_converted")
        .when(F.col("year_week") < F.col("first_week"), "before_conversion")
        .otherwise("counted")
    )
    return (
        star.with_customer(orders, "first_week", how="left")
        .groupBy(F.col("year_week").alias("order_week"), bucket.alias("bucket"))
        .agg(
            F.count("*").alias("order_rows"),
            zero_if_null(money_sum("price_paid")).alias("total_paid"),
        )
    )
