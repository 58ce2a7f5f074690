"""Estimate the expected salary for a position from prior years' data.

Log salary is modelled as the yearly mean plus additive effects for role, sector, employer and full
job title. Effects are fitted sequentially in that order, each as the mean residual after the previous
factors, shrunk towards 0 for levels with few records. Unseen levels have an effect of 0.
"""

import math
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.text import normalize_name
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import broadcast_if_small
from tallyhouse.salary.pay import deduplicate_records

# Factors in fitting order, each mapped to the record count at which its effect is shrunk by half.
_SHRINKAGE_PRIOR_COUNTS = {"role": 1, "sector": 5, "employer": 5, "title": 5}
_BASE_FACTOR = "base"
# Clip salaries to these quantiles to limit the influence of one-off payouts and data entry errors.
_CLIP_QUANTILES = {"low": 0.01, "high": 0.99}
# The disclosure threshold, used as the fallback estimate when there is no training data.
_DEFAULT_SALARY = 100_000.0


def _build_factor_columns() -> dict[str, Column]:
    title = normalize_name("job_title")
    return {
        "role": F.trim(F.substring_index(title, ",", 1)),
        "sector": normalize_name("sector"),
        "employer": normalize_name("employer"),
        "title": title,
    }


def fit_salary_model(records: DataFrame, year: int) -> DataFrame:
    """Fit a salary model for ``year`` on the positive salaries of prior years.

    The model is a ``(factor, level, effect)`` table that can be persisted and is joined at scoring time,
    so it scales to any number of employers and titles.
    """
    training_df = materialize(
        deduplicate_records(
            records, "sector", "employer", "job_title", "pay_year", "salary"
        )
        .filter((F.col("pay_year") < year) & (F.col("salary") > 0))
        .withColumns({**_build_factor_columns(), "age": year - F.col("pay_year")})
        .select(*_SHRINKAGE_PRIOR_COUNTS, "age", "salary")
    )
    clip_bounds = exact_quantiles(training_df, [], "salary", _CLIP_QUANTILES).first()
    low, high = (
        (float(clip_bounds.low), float(clip_bounds.high))
        if clip_bounds
        else (_DEFAULT_SALARY, _DEFAULT_SALARY)
    )
    log_salary = F.log(F.least(F.greatest("salary", F.lit(low)), F.lit(high)))
    yearly_stats = materialize(
        training_df.groupBy("age").agg(
            F.avg(log_salary).alias("mean"), F.count("*").alias("weight")
        )
    )
    intercept = _project_mean_log_salary(sorted(yearly_stats.collect()))

    residuals_df = materialize(
        training_df.join(broadcast_if_small(yearly_stats), "age")
        .groupBy(*_SHRINKAGE_PRIOR_COUNTS)
        .agg(
            F.count("*").alias("records"),
            F.sum(log_salary - F.col("mean")).alias("unexplained"),
        )
    )
    model = records.sparkSession.range(1).select(
        F.lit(_BASE_FACTOR).alias("factor"),
        F.lit(None).cast("string").alias("level"),
        F.lit(intercept).alias("effect"),
    )
    for factor, prior_count in _SHRINKAGE_PRIOR_COUNTS.items():
        effect = (F.sum("unexplained") / (F.sum("records") + prior_count)).alias(
            "effect"
        )
        effects = materialize(residuals_df.groupBy(factor).agg(effect))
        model = model.union(effects.select(F.lit(factor), factor, "effect"))
        residual = F.col("unexplained") - F.col("records") * F.col("effect")
        residuals_df = (
            join_groups(residuals_df, effects, [factor])
            .withColumn("unexplained", residual)
            .drop("effect")
        )
    return model


def estimate_salaries(records: DataFrame, year: int, model: DataFrame) -> DataFrame:
    """Return the actual and estimated salary for each record in ``year``, scored on sector, employer and title."""
    intercept = model.filter(F.col("factor") == _BASE_FACTOR).select("effect").scalar()
    scored_df = (
        deduplicate_records(
            records, "sector", "employer", "job_title", "pay_year", "salary"
        )
        .filter(F.col("pay_year") == year)
        .withColumns({**_build_factor_columns(), "log_estimate": intercept})
    )
    for factor in _SHRINKAGE_PRIOR_COUNTS:
        effects = model.filter(F.col("factor") == factor).select(
            F.col("level").alias(factor), "effect"
        )
        scored_df = join_groups(scored_df, effects, [factor], "left")
        scored_df = scored_df.withColumn(
            "log_estimate", F.col("log_estimate") + zero_if_null("effect")
        ).drop("effect")
    return scored_df.select(
        "record_id", "salary", F.exp("log_estimate").alias("estimated_salary")
    )


def _project_mean_log_salary(yearly_stats: list[tuple[int, float, int]]) -> float:
    """Extrapolate mean log salary to the target year (age 0) from each prior year's ``(age, mean, count)``.

    Medians weighted by record count use every year without letting a mistyped year skew the trend.
    """
    if not yearly_stats:
        return math.log(_DEFAULT_SALARY)
    slopes = [
        ((mean - older_mean) / (older_age - age), min(count, older_count))
        for (age, mean, count), (older_age, older_mean, older_count) in pairwise(
            yearly_stats
        )
    ]
    slope = _weighted_median(slopes) if slopes else 0.0
    return _weighted_median(
        [(mean + slope * age, count) for age, mean, count in yearly_stats]
    )


def _weighted_median(weighted_values: list[tuple[float, int]]) -> float:
    values, weights = zip(*sorted(weighted_values))
    return next(
        value
        for value, cum_weight in zip(values, accumulate(weights))
        if 2 * cum_weight >= sum(weights)
    )
