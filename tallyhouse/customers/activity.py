"""Weekly active customer metrics and forecasts, based on orders and independent of conversions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.customers.star import Star
from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.operators.intervals import expand_range
from tallyhouse.operators.weeks import Calendar
from tallyhouse.plans.scratch import materialize

TRAILING_WEEKS = (1, 4, 13)

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _get_active_weeks(star: Star, calendar: Calendar) -> DataFrame:
    """Return one row per customer and active week, with ``week_no``, ``is_first`` and a nullable ``next_no``.

    Requires a single shuffle, of one set of week numbers per customer and task.
    """
    return (
        star.resolved_orders(calendar)
        .filter("reported")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("week_no")).alias("weeks"))
        .select("weeks", F.posexplode("weeks").alias("position", "week_no"))
        .select(
            "week_no",
            (F.col("position") == 0).alias("is_first"),
            F.get("weeks", F.col("position") + 1).alias("next_no"),
        )
    )


def compute_growth_accounting(star: Star, as_of: date | None = None) -> DataFrame:
    """Count active customers (split into new, retained and returned) and lapsed customers per week."""
    calendar = Calendar.until(star.dates, as_of)
    weekly_counts = (
        _get_active_weeks(star, calendar)
        .groupBy("week_no")
        .agg(
            F.count("*").alias("active"),
            F.count_if("is_first").alias("new"),
            F.count_if(F.col("next_no") == F.col("week_no") + 1).alias("staying"),
        )
    )

    def lagged_count(name: str, weeks_ago: int) -> Column:
        return zero_if_null(
            F.sum(
                F.when(F.col("report_no") - F.col("week_no") == weeks_ago, F.col(name))
            )
        )

    active = lagged_count("active", 0)
    new = lagged_count("new", 0)
    retained = lagged_count("staying", 1)
    # Explode each week's single row of counts across all later weeks, which also fills in inactive weeks.
    return (
        expand_range(
            weekly_counts, F.col("week_no"), F.lit(calendar.last_week_no), "report_no"
        )
        .groupBy(calendar.label("report_no").alias("year_week"))
        .agg(
            active.alias("active_customers"),
            new.alias("new_customers"),
            retained.alias("retained_customers"),
            (active - new - retained).alias("returned_customers"),
            (lagged_count("active", 1) - retained).alias("lapsed_customers"),
        )
    )


def active_customers(star: Star) -> DataFrame:
    """Estimate distinct customers with an order in each week and over the trailing 4 and 13 weeks.

    Orders are scanned once to build a HyperLogLog sketch per week; trailing metrics merge the sketches.
    """
    calendar = Calendar.whole(star.dates)
    weekly_sketches = materialize(
        star.resolved_orders(calendar)
        .groupBy("week_no")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    week_no = F.col("week_no")
    weeks_ago = F.col("report_no") - F.col("week_no")
    metrics = {"order_rows": F.sum(F.when(weeks_ago == 0, F.col("rows")))} | {
        f"active_{weeks}w": F.hll_sketch_estimate(
            F.hll_union_agg(F.when(weeks_ago < weeks, F.col("sketch")))
        )
        for weeks in TRAILING_WEEKS
    }
    trailing_metrics = (
        expand_range(
            weekly_sketches, week_no, week_no + max(TRAILING_WEEKS) - 1, "report_no"
        )
        .groupBy("report_no")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return (
        weekly_sketches.select(
            F.explode(F.sequence(F.min(week_no), F.max(week_no))).alias("report_no")
        )
        .join(trailing_metrics, "report_no", "left")
        .select(
            calendar.label("report_no").alias("year_week"),
            *[zero_if_null(name).alias(name) for name in metrics],
        )
    )


def forecast_activity(
    star: Star, as_of: date | None = None, weeks_ahead: int = 13, max_idle: int = 8
) -> DataFrame:
    """Forecast weekly counts of existing customers, grouped by weeks since their last order.

    Uses a Markov chain whose state is the weeks since the last order, capped at ``max_idle``. Each week
    a customer either orders or stays idle, with probabilities estimated from history; states with no
    observed transitions are absorbing. Transitions are counted from idle run lengths, not week by week.
    """
    calendar = Calendar.until(star.dates, as_of)
    states = range(max_idle + 1)
    has_next_order = F.col("next_no").isNotNull()
    idle_weeks = (
        F.coalesce("next_no", F.lit(calendar.last_week_no + 1)) - F.col("week_no") - 1
    )
    end_state = F.least(idle_weeks, F.lit(max_idle))
    state_counts = _get_active_weeks(star, calendar).agg(
        F.array(
            *[F.count_if(~has_next_order & (end_state == state)) for state in states]
        ).alias("now"),
        F.array(
            *[F.count_if(has_next_order & (end_state == state)) for state in states]
        ).alias("ordered"),
        F.array(
            *[F.count_if(end_state > state) for state in states[:-1]],
            zero_if_null(F.sum(idle_weeks - end_state)),
        ).alias("idled"),
    )

    def transition_probability(source: Column, target: Column) -> Column:
        order_count = F.get("ordered", source)
        idle_count = F.get("idled", source)
        next_idle_state = F.least(source + 1, F.lit(max_idle))
        transitions = (target == 0).cast("int") * order_count + (
            target == next_idle_state
        ).cast("int") * idle_count
        return F.coalesce(
            safe_divide(transitions, order_count + idle_count),
            (target == source).cast("double"),
        )

    def expected_count(customer_counts: Column, target: Column) -> Column:
        inflows = F.transform(
            customer_counts,
            lambda count, source: count * transition_probability(source, target),
        )
        return F.aggregate(inflows, F.lit(0.0), lambda acc, x: acc + x)

    def append_next_week(weekly_counts: Column, step: Column) -> Column:
        latest = F.get(weekly_counts, step)
        return F.array_append(
            weekly_counts,
            F.transform(latest, lambda _, target: expected_count(latest, target)),
        )

    steps = F.lit(list(range(weeks_ahead))).cast("array<int>")
    forecast = F.aggregate(
        steps, F.array(F.col("now").cast("array<double>")), append_next_week
    )
    return state_counts.select(
        F.posexplode(forecast).alias("weeks_ahead", "customers")
    ).select(
        "weeks_ahead",
        F.posexplode("customers").alias("idle_weeks", "expected_customers"),
    )
