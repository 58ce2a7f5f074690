"""Daily demand forecast per article.

An article's daily forecast is the product of three components:

* level: mean daily units over the four weeks before the forecast starts, smoothed using the
  article's share of shop units in the same weeks of prior years;
* seasonal factor: the relative change in its units over the same weeks of all prior years, shrunk
  towards the shop-wide factor for low-volume articles;
* weekday factor: the shop's day-of-week pattern over its full history.

Outlier days with many times the usual units, such as a backlog entered in bulk, are first scaled
down to the median daily total.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import broadcast_if_small
from tallyhouse.sales.lines import named_lines

LEVEL_DAYS = 28
YEAR_DAYS = 364

# Daily units at which the article's and the shop's seasonal factors have equal weight.
_SEASON_PRIOR_UNITS = 20.0
# Larger changes are treated as the shop opening or closing rather than as seasonality.
_MAX_SHOP_SEASONAL_FACTOR = 3.0
# Days above this multiple of the median daily total do not reflect real demand.
_OUTLIER_DAY_FACTOR = 10


@dataclass(frozen=True)
class _ShopSeasonality:
    weekdays: list[float]
    season: float
    # The ``years_back`` offsets of the seasons in which the shop traded normally.
    usable_years: list[int]


def forecast_demand(sales: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return daily forecast and actual units from ``start`` for articles sold in the preceding four weeks.

    The forecast uses all lines booked before ``start`` and no others. Actual units are 0 on days
    without sales.
    """
    if not 0 < days <= YEAR_DAYS - LEVEL_DAYS:
        raise ValueError(f"days must lie between 1 and {YEAR_DAYS - LEVEL_DAYS}")
    last_day = start + timedelta(days - 1)
    daily_units = materialize(
        named_lines(sales)
        .filter(F.col("sale_date") <= last_day)
        .groupBy("article", "sale_date")
        .agg(zero_if_null(F.sum("quantity")).alias("units"))
    )
    history = _with_seasonal_windows(
        _rescale_outlier_days(daily_units.filter(F.col("sale_date") < start)),
        start,
        days,
    )
    shop_seasonality = _estimate_shop_seasonality(history, start)

    yearly_means = history.groupBy("article", "years_back").agg(
        _non_negative_sum("before"), _non_negative_sum("after")
    )
    is_comparable = F.col("years_back").isin(shop_seasonality.usable_years) & (
        F.col("before") > 0
    )
    before, after = (
        zero_if_null(F.sum(F.when(is_comparable, F.col(name))))
        for name in ("before", "after")
    )
    article_stats = yearly_means.groupBy("article").agg(
        F.max(F.when(F.col("years_back") == 0, F.col("before"))).alias("recent"),
        F.nullif(before, F.lit(0)).alias("earlier"),
        (
            (after + _SEASON_PRIOR_UNITS * shop_seasonality.season)
            / (before + _SEASON_PRIOR_UNITS)
        ).alias("season"),
    )
    (growth,) = (
        article_stats.dropna()
        .agg(safe_divide(F.sum("recent"), F.sum("earlier")))
        .first()
    )
    level = F.coalesce((F.col("recent") + F.col("earlier") * growth) / 2, "recent")
    weekday_factor = F.get(F.lit(shop_seasonality.weekdays), F.weekday("sale_date"))
    return (
        article_stats.filter(F.col("recent").isNotNull())
        .withColumn("sale_date", F.explode(F.sequence(F.lit(start), F.lit(last_day))))
        .join(
            daily_units.filter(F.col("sale_date") >= start),
            ["article", "sale_date"],
            "left",
        )
        .select(
            "article",
            "sale_date",
            (level * F.col("season") * weekday_factor).alias("forecast_units"),
            zero_if_null("units").alias("actual_units"),
        )
    )


def _rescale_outlier_days(history: DataFrame) -> DataFrame:
    """Scale the units of outlier days down to the median daily total."""
    totals = materialize(
        history.groupBy("sale_date")
        .agg(F.sum("units").alias("total"))
        .filter(F.col("total") > 0)
    )
    median_total = totals.agg(F.median("total")).first()[0] or 0
    outlier_days = broadcast_if_small(
        totals.filter(F.col("total") > median_total * _OUTLIER_DAY_FACTOR)
    )
    scale = F.coalesce(median_total / F.col("total"), F.lit(1.0))
    return history.join(outlier_days, "sale_date", "left").withColumn(
        "units", F.col("units") * scale
    )


def _with_seasonal_windows(history: DataFrame, start: date, days: int) -> DataFrame:
    """Add ``years_back`` and each day's contribution to mean units ``before`` and ``after`` that anniversary of ``start``."""
    days_since_level_start = F.date_diff(
        "sale_date", F.lit(start - timedelta(LEVEL_DAYS))
    )
    day_offset = F.pmod(days_since_level_start, F.lit(YEAR_DAYS)) - LEVEL_DAYS
    return history.withColumns(
        {
            "years_back": -F.floor(days_since_level_start / YEAR_DAYS),
            "before": F.when(day_offset < 0, F.col("units") / LEVEL_DAYS),
            "after": F.when(day_offset.between(0, days - 1), F.col("units") / days),
        }
    )


def _non_negative_sum(name: str) -> Column:
    return F.greatest(F.sum(name), F.lit(0.0)).alias(name)


def _estimate_shop_seasonality(history: DataFrame, start: date) -> _ShopSeasonality:
    weekday_totals = (
        history.groupBy(F.weekday("sale_date"))
        .agg(_non_negative_sum("units"), F.min("sale_date"))
        .collect()
    )
    history_start = min(
        (first_day for _, _, first_day in weekday_totals), default=start
    )
    # The history may include a partial week, so some weekdays can occur once more than others.
    occurrences = [
        len(range((day - history_start.weekday()) % 7, (start - history_start).days, 7))
        for day in range(7)
    ]
    weekday_means = {day: units / occurrences[day] for day, units, _ in weekday_totals}
    overall_mean = sum(weekday_means.values()) / 7
    weekday_factors = [
        weekday_means.get(day, 0.0) / overall_mean if overall_mean else 1.0
        for day in range(7)
    ]
    yearly_means = history.groupBy("years_back").agg(
        _non_negative_sum("before"), _non_negative_sum("after")
    )
    usable_years = yearly_means.filter(
        safe_divide("after", "before").between(
            1 / _MAX_SHOP_SEASONAL_FACTOR, _MAX_SHOP_SEASONAL_FACTOR
        )
    ).collect()
    seasonal_factor = (
        sum(year.after for year in usable_years)
        / sum(year.before for year in usable_years)
        if usable_years
        else 1.0
    )
    return _ShopSeasonality(
        weekday_factors, seasonal_factor, [year.years_back for year in usable_years]
    )
