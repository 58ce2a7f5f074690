"""Column profiling for any DataFrame: scalable equivalents of pandas' ``info`` and ``describe``.

Every profile has one row per requested column, even if the column is all null or the table is empty.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import from_epoch_seconds, to_epoch_seconds
from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.operators.quantiles import count_by_band, exact_quantiles
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.stored import StoredTable

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2^14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%. Tracking 10,000
# frequent values estimates each one's count to within 0.03% of the total count.
_DISTINCT_SKETCH_BITS = 14
_TRACKED_VALUES = 10_000

_REPORT_SCHEMA = (
    "table_name string, column_name string, value_count bigint, null_count bigint, "
    "unique_count bigint, top_value string, top_count bigint, "
    "mean double, std double, min_value double, p25 double, p50 double, p75 double, max_value double, "
    "mean_time timestamp_ntz, min_time timestamp_ntz, p25_time timestamp_ntz, p50_time timestamp_ntz, "
    "p75_time timestamp_ntz, max_time timestamp_ntz"
)


def profile_schema(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, along with the table's row count."""
    return profile_stages(rows.select(F.struct("*").alias("table"))).drop("stage")


def profile_stages(stages: DataFrame) -> DataFrame:
    """Compute ``profile_schema`` for several stages of the same rows in one pass.

    Each input column is a struct named after its stage.
    """
    profiles = [
        F.struct(
            F.lit(stage.name).alias("stage"),
            F.lit(position).alias("column_position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(named(stage.name)[field.name]).alias("non_null"),
            F.count("*").alias("row_count"),
        )
        for stage in stages.schema
        for position, field in enumerate(stage.dataType)
    ]
    return stages.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def profile_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles of numeric columns.

    NaN is treated as missing. The input is scanned twice and never shuffled: the pass that counts values
    per band for the quartiles also computes each band's moments.
    """
    numeric_rows = rows.select(
        *[
            F.nanvl(named(name).cast("double"), F.lit(None)).alias(name)
            for name in columns
        ]
    )
    unpivoted = _unpivot_non_null(numeric_rows, columns)
    agg_funcs = {
        "n": F.count,
        "total": F.sum,
        "variance": F.var_pop,
        "least": F.min,
        "most": F.max,
    }
    band_aggs = [agg_func("value").alias(name) for name, agg_func in agg_funcs.items()]
    bands = materialize(count_by_band(unpivoted, ["column_name"], "value", *band_aggs))

    n = F.col("n")
    column_window = Window.partitionBy("column_name")
    squared_deviations = n * (
        F.col("variance") + (F.col("total") / n - F.col("mean")) ** 2
    )
    moments = (
        bands.unionByName(
            _build_column_names_df(rows, columns), allowMissingColumns=True
        )
        .withColumn(
            "mean", F.sum("total").over(column_window) / F.sum(n).over(column_window)
        )
        .groupBy("column_name", "mean")
        .agg(
            zero_if_null(F.sum(n)).alias("value_count"),
            F.sqrt(safe_divide(F.sum(squared_deviations), F.sum(n) - 1)).alias("std"),
            F.min("least").alias("min_value"),
            F.max("most").alias("max_value"),
        )
    )
    quartiles = exact_quantiles(
        unpivoted, ["column_name"], "value", QUARTILES, bands=bands
    ).drop("value_count")
    profile = moments.join(quartiles, "column_name", "left")
    return profile.select(
        "column_name",
        "value_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def profile_temporal(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, min, max and interpolated quartiles of date and timestamp columns, exact to the second.

    Dates are treated as midnight. The session time zone applies only to timezone-aware timestamps.
    """

    def build_aggs(name: str) -> dict[str, Column]:
        total = F.floor(F.sum(named(name)))
        count = F.nullif(F.count(named(name)), F.lit(0))
        return {
            "value_count": F.count(named(name)),
            "mean_time": from_epoch_seconds(
                F.call_function("div", total - F.pmod(total, count), count)
            ),
            "min_time": from_epoch_seconds(F.min(named(name))),
            "max_time": from_epoch_seconds(F.max(named(name))),
        }

    epoch_seconds = rows.select(
        *[to_epoch_seconds(named(name)).alias(name) for name in columns]
    )
    quartiles = exact_quantiles(
        _unpivot_non_null(epoch_seconds, columns), ["column_name"], "value", QUARTILES
    )
    quartile_times = [
        from_epoch_seconds(F.col(name)).alias(f"{name}_time") for name in QUARTILES
    ]
    return (
        _aggregate_per_column(epoch_seconds, columns, build_aggs)
        .join(quartiles.drop("value_count"), "column_name", "left")
        .select(
            "column_name",
            "value_count",
            "mean_time",
            "min_time",
            *quartile_times,
            "max_time",
        )
    )


def profile_categorical(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, distinct count and mode (smallest value on ties) of string and boolean columns."""
    string_rows = rows.select(
        *[named(name).cast("string").alias(name) for name in columns]
    )
    counts = (
        _unpivot_non_null(string_rows, columns).groupBy("column_name", "value").count()
    )
    mode_sort_key = F.when(
        F.col("count").isNotNull(), F.struct(-F.col("count"), "value")
    )
    return (
        counts.unionByName(
            _build_column_names_df(rows, columns), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            zero_if_null(F.sum("count")).alias("value_count"),
            F.count("value").alias("unique_count"),
            F.min(mode_sort_key)["value"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def sketch_categorical(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate ``profile_categorical`` in one pass that shuffles only fixed-size sketches."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = named(name)
        # Hash the values first, because the HLL sketch ignores empty strings.
        hll_sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_SKETCH_BITS
        )
        # The top-k result may include null. If no count exceeds the error bound, any value is acceptable.
        top_k = F.call_function("approx_top_k", value, F.lit(2), F.lit(_TRACKED_VALUES))
        top_entry = F.get(F.filter(top_k, lambda entry: entry["item"].isNotNull()), 0)
        return {
            "value_count": F.count(value),
            "unique_estimate": F.least(
                F.hll_sketch_estimate(hll_sketch), F.count(value)
            ),
            "top_value": F.coalesce(top_entry["item"], F.min(value)),
            "top_estimate": F.coalesce(
                top_entry["count"], F.when(F.count(value) > 0, 1)
            ),
        }

    return _aggregate_per_column(rows, columns, build_aggs)


def describe(rows: DataFrame) -> DataFrame:
    """Join all exact profiles into one row per column. Statistics that do not apply to a column's type are null."""
    profile = profile_schema(rows)
    profilers_by_type = {
        (StringType, BooleanType): profile_categorical,
        NumericType: profile_numeric,
        (DateType, TimestampNTZType, TimestampType): profile_temporal,
    }
    for data_types, profiler in profilers_by_type.items():
        if columns := [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, data_types)
        ]:
            profile = profile.join(
                profiler(rows, columns).drop("value_count"), "column_name", "left"
            )
    return profile


def write_profile(tables: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Profile every column of the given tables, overwrite the report at ``location``, and return it."""

    def build_report(name: str) -> DataFrame:
        profile = describe(tables[name])
        counts = F.col("non_null").alias("value_count"), (
            F.col("row_count") - F.col("non_null")
        ).alias("null_count")
        stat_columns = profile.drop(
            "column_name", "column_position", "data_type", "non_null", "row_count"
        ).columns
        return materialize(
            profile.select(
                F.lit(name).alias("table_name"), "column_name", *counts, *stat_columns
            )
        )

    spark = next(iter(tables.values())).sparkSession
    reports = run_concurrently(spark, *[partial(build_report, name) for name in tables])
    empty_report = spark.createDataFrame([], _REPORT_SCHEMA).limit(0)
    report_table = StoredTable(spark, location)
    report_table.replace(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            reports,
            empty_report,
        )
    )
    return report_table.read()


def _aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate all columns in a single pass and return one row of statistics per column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[value.alias(key) for key, value in build_aggs(name).items()],
        )
        for name in columns
    ]
    return rows.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _build_column_names_df(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )


def _unpivot_non_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns of the same type into one ``(column_name, value)`` row per non-null value."""
    unpivoted = rows.select(*map(named, columns)).unpivot(
        [], None, "column_name", "value"
    )
    return unpivoted.where(F.col("value").isNotNull())
