"""Per-customer churn and revenue prediction over a twelve-week horizon.

Both models are trained on the shop's own history, using point-in-time feature snapshots from several
earlier dates. Each snapshot's twelve-week label window is fully observed by the as-of date.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.customers.star import Star
from tallyhouse.functions.numbers import money_sum, zero_if_null, safe_divide
from tallyhouse.operators.regression import LogisticModel

HORIZON_DAYS = 84
NUM_TRAINING_DATES = 4


def fit_churn_model(star: Star, as_of: date) -> LogisticModel:
    """Fit a logistic model of whether a recently active customer places no order in the next twelve weeks."""
    training_data = _build_feature_snapshots(star, _get_training_dates(as_of)).filter(
        _is_recently_active()
    )
    return LogisticModel.fit(
        training_data, list(_build_feature_columns()), _is_churned()
    )


def churn_scores(star: Star, as_of: date, model: LogisticModel) -> DataFrame:
    """Predict the churn probability of each customer who ordered in the twelve weeks up to ``as_of``.

    ``churned`` is the outcome observed so far in orders after ``as_of``, included for backtesting.
    """
    customers = _build_feature_snapshots(star, [as_of]).filter(_is_recently_active())
    probability = model.prediction().alias("churn_probability")
    return customers.select("customer_id", probability, _is_churned().alias("churned"))


def fit_revenue_model(star: Star, as_of: date) -> LogisticModel:
    """Fit a model of spend over the next twelve weeks, as a fraction of a per-customer revenue cap.

    Normalising by the cap puts marketplace accounts and occasional buyers on the same scale, so neither
    dominates the fit, and keeps each prediction bounded relative to the customer's past spend.
    """
    training_data = _build_feature_snapshots(star, _get_training_dates(as_of)).filter(
        _revenue_cap() > 0
    )
    label = F.least(
        safe_divide(F.greatest("later_revenue", F.lit(0)), _revenue_cap()), F.lit(1.0)
    )
    return LogisticModel.fit(training_data, list(_build_feature_columns()), label)


def revenue_forecast(star: Star, as_of: date, model: LogisticModel) -> DataFrame:
    """Return predicted and actual revenue for each customer with an order on or before ``as_of``."""
    return _build_feature_snapshots(star, [as_of]).select(
        "customer_id",
        (model.prediction() * _revenue_cap()).alias("predicted_revenue"),
        F.col("later_revenue").alias("actual_revenue"),
    )


def _get_training_dates(as_of: date) -> list[date]:
    return [
        as_of - timedelta(HORIZON_DAYS * steps)
        for steps in range(1, NUM_TRAINING_DATES + 1)
    ]


def _is_recently_active() -> Column:
    return F.col("recency") < HORIZON_DAYS


def _is_churned() -> Column:
    return F.col("later_orders") == 0


def _smoothed_order_span_days() -> Column:
    """Return the days between the first and latest order, plus 14 to smooth very short histories."""
    return F.col("tenure") - F.col("recency") + 14


def _revenue_cap() -> Column:
    """Return twice the customer's twelve-week revenue at their average or recent rate, whichever is higher."""
    baseline_revenue = (
        safe_divide("revenue", _smoothed_order_span_days()) * HORIZON_DAYS
    )
    return 2 * F.greatest(baseline_revenue, "recent_revenue", F.lit(0.0))


def _build_feature_columns() -> dict[str, Column]:
    recency = F.col("recency")
    tenure = F.col("tenure")
    order_rate = F.col("orders") / _smoothed_order_span_days()
    return {
        "log_recency": F.log1p(recency),
        "capped_recency": F.least(recency / HORIZON_DAYS, F.lit(1.0)),
        "log_tenure": F.log1p(tenure),
        "log_orders": F.log1p("orders"),
        "log_orders_4w": F.log1p("orders_4w"),
        "log_orders_12w": F.log1p("orders_12w"),
        "log_orders_52w": F.log1p("orders_52w"),
        "log_order_value": F.log1p(
            F.greatest(safe_divide("revenue", "orders"), F.lit(0.0))
        ),
        "log_pace": F.log(order_rate),
        "log_orders_overdue": F.log1p(recency * order_rate),
        "log_conversions": F.log1p(zero_if_null("conversions")),
        "log_conversion_age": F.log1p(F.coalesce("conversion_age", tenure)),
    }


def _build_feature_snapshots(star: Star, snapshot_dates: Sequence[date]) -> DataFrame:
    """Build features and twelve-week outcomes for each snapshot date and customer with an order by that date."""
    age = F.col("age")

    def with_snapshot_age(facts: DataFrame, date_col: str) -> DataFrame:
        exploded = star.with_customer(facts).withColumn(
            "day", F.explode(F.lit(list(snapshot_dates)))
        )
        return exploded.withColumn("age", F.date_diff("day", date_col))

    is_past = age >= 0
    orders = (
        with_snapshot_age(star.orders, "order_date")
        .filter(age >= -HORIZON_DAYS)
        .groupBy("customer_id", "day")
        .agg(
            F.min(F.when(is_past, age)).alias("recency"),
            F.max(age).alias("tenure"),
            F.count_if(is_past).alias("orders"),
            *[
                F.count_if(is_past & (age < 7 * weeks)).alias(f"orders_{weeks}w")
                for weeks in (4, 12, 52)
            ],
            F.sum(F.when(is_past, F.col("price_paid"))).alias("revenue"),
            F.sum(F.when(is_past & (age < HORIZON_DAYS), F.col("price_paid"))).alias(
                "recent_revenue"
            ),
            F.count_if(~is_past).alias("later_orders"),
            zero_if_null(money_sum(F.when(~is_past, F.col("price_paid")))).alias(
                "later_revenue"
            ),
        )
        .filter(F.col("orders") > 0)
    )
    conversions = (
        with_snapshot_age(star.conversions, "conversion_date")
        .filter(is_past)
        .groupBy("customer_id", "day")
        .agg(F.count("*").alias("conversions"), F.min(age).alias("conversion_age"))
    )
    return orders.join(conversions, ["customer_id", "day"], "left").withColumns(
        _build_feature_columns()
    )
