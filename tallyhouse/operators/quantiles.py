"""Exact and approximate quantiles per group.

Spark's exact ``percentile`` keeps all of a group's distinct values in one task's memory. The exact
operators here instead count values per band (a logarithmic bucket), filter to the bands that contain
a target rank, and search only those. They shuffle counts rather than rows, at the cost of
scanning their input at least twice, so materialize an input that is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from itertools import zip_longest
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TYPE, log_bucket
from tallyhouse.operators.joins import join_groups
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import broadcast_if_small

# A band with more values than this is subdivided before being sorted in a single task.
MAX_BAND_VALUES = 1_000_000

# The initial bands are 1.6% wide, and each refinement splits a band into 4,096.
_RESOLUTIONS = (1 << 6, 1 << 18, 1 << 30, 1 << 42)


def count_by_band(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Count values per group and band, plus any ``extra_aggs``. This is the first pass of ``order_statistics``."""
    band = log_bucket(value_col, _RESOLUTIONS[0]).alias("_band")
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, band)
        .agg(*_build_band_aggregates(value_col, weight), *extra_aggs)
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], Mapping[str, Column]],
    *,
    weight: str | None = None,
    bands: DataFrame | None = None,
    max_band_values: int = MAX_BAND_VALUES,
) -> DataFrame:
    """Return each group's ``value_count`` and its values at the requested ranks. Nulls are ignored.

    ``ranks_fn`` maps a group's value count to named ranks, 1-based in ascending order. ``weight`` names
    a frequency weight column. Pass ``bands`` from ``count_by_band`` to skip the first pass.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    target_ranks = ranks_fn(F.col("value_count"))
    # ``_before`` is the offset of a band or value: the number of values that precede it in its group.
    partition_cols = [*keys, "value_count", "_before"]
    offset = F.col("_before")
    end_rank = F.col("_before") + F.col("_count")
    band_aggs = _build_band_aggregates(value_col, weight)

    def with_band(values_df: DataFrame, resolution: int) -> DataFrame:
        return values_df.withColumn("_band", log_bucket(value_col, resolution))

    def filter_to_target_ranks(counts_df: DataFrame, order_col: str) -> DataFrame:
        window = Window.partitionBy(partition_cols).orderBy(order_col)
        offsets_df = counts_df.withColumn(
            "_before", offset + F.sum("_count").over(window) - F.col("_count")
        )
        return offsets_df.filter(
            reduce(
                or_,
                [
                    (offset < rank) & (rank <= end_rank)
                    for rank in target_ranks.values()
                ],
            )
        )

    if bands is None:
        bands = count_by_band(df, keys, value_col, weight=weight)
    bands = bands.withColumns(
        {
            "value_count": F.sum("_count").over(Window.partitionBy(*keys)),
            "_before": F.lit(0),
        }
    )
    for resolution, next_resolution in zip_longest(_RESOLUTIONS, _RESOLUTIONS[1:]):
        target_bands_df = materialize(filter_to_target_ranks(bands, "_band"))
        lookup_df = broadcast_if_small(target_bands_df.select(*partition_cols, "_band"))
        candidates_df = join_groups(
            with_band(non_null_df, resolution), lookup_df, [*keys, "_band"]
        )
        if (
            not next_resolution
            or target_bands_df.filter(
                F.col("_varies") & (F.col("_count") > max_band_values)
            ).isEmpty()
        ):
            break
        bands = (
            with_band(candidates_df, next_resolution)
            .groupBy(*partition_cols, "_band")
            .agg(*band_aggs)
        )

    matched_df = filter_to_target_ranks(
        candidates_df.groupBy(*partition_cols, value_col).agg(*band_aggs), value_col
    )
    return matched_df.groupBy(*keys, "value_count").agg(
        *[
            F.min(F.when(rank <= end_rank, F.col(value_col))).alias(name)
            for name, rank in target_ranks.items()
        ]
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *,
    weight: str | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` n and named quantiles, interpolated at ``probability * (n - 1)``.

    Decimal values give exact decimal quantiles. Groups with no non-null values are omitted.
    """

    def get_position(count: Column, probability: float) -> Column:
        return (count - 1) * Decimal(str(probability)) + 1

    def get_bounding_ranks(count: Column) -> dict[str, Column]:
        lower_ranks = {
            f"{name}_below": F.floor(get_position(count, p))
            for name, p in probabilities.items()
        }
        upper_ranks = {
            f"{name}_above": F.ceil(get_position(count, p))
            for name, p in probabilities.items()
        }
        return lower_ranks | upper_ranks

    def interpolate(name: str) -> Column:
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        return (
            lower
            + (upper - lower)
            * (get_position(F.col("value_count"), probabilities[name]) % 1)
        ).alias(name)

    bounds_df = order_statistics(
        df, keys, value_col, get_bounding_ranks, weight=weight, bands=bands
    )
    return bounds_df.select(*keys, "value_count", *map(interpolate, probabilities))


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    probabilities: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return each group's exact count, min and max, and approximate quantiles from a mergeable sketch.

    Runs in one pass and shuffles only sketches. The rank error of a quantile is about ``n / accuracy``.
    """
    stats_df = df.groupBy(*keys).agg(
        F.count(amount_col).alias("value_count"),
        F.min(amount_col).alias("min_value"),
        F.percentile_approx(
            F.col(amount_col).cast("double"), list(probabilities.values()), accuracy
        ).alias("estimates"),
        F.max(amount_col).alias("max_value"),
    )
    amount_type = df.schema[amount_col].dataType

    def clamp_estimate(index: int) -> Column:
        # The sketch stores doubles, so estimates for very large amounts can fall just outside [min, max].
        estimate = F.col("estimates")[index].cast(MONEY_TYPE)
        return F.least(F.greatest(estimate, "min_value"), "max_value").cast(amount_type)

    estimates = [
        clamp_estimate(index).alias(name) for index, name in enumerate(probabilities)
    ]
    non_empty_df = stats_df.filter(F.col("value_count") > 0)
    return non_empty_df.select(
        *keys, "value_count", "min_value", *estimates, "max_value"
    )


def _build_band_aggregates(value_col: str, weight: str | None) -> tuple[Column, Column]:
    return F.sum(weight or F.lit(1)).alias("_count"), (
        F.min(value_col) < F.max(value_col)
    ).alias("_varies")
