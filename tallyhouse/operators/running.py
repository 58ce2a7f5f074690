"""Running totals over groups that are too large for one task.

A window sorts each group in a single task. Here each group is split into bands (contiguous ranges of
the sort order). Bands are summed in parallel, and only their totals are combined in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_groups
from tallyhouse.plans.scratch import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    band_cols: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_through`` and ``<name>_total`` for each non-null amount.

    These are the running total including the current row, and the group total. Each group is
    ordered by ``band_cols``, ascending with nulls last, and then by ``order_by``.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(*map(F.asc_nulls_last, band_cols))
    band_sums_df = df.groupBy(*keys, *band_cols).agg(
        *[F.sum(amounts[name]).alias(name) for name in amounts]
    )
    # Struct fields compare null-safely, so the window and the join can share this key and a single shuffle.
    band_key = F.struct(*keys, *band_cols).alias("_band_key")
    offsets_df = band_sums_df.select(
        band_key,
        *[
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(f"{name}_opening")
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )
    band_window = (
        Window.partitionBy("_band_key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    band_running_totals = {
        f"{name}_through": F.sum(amounts[name]).over(band_window) for name in amounts
    }
    group_running_totals = {
        f"{name}_through": F.col(f"{name}_opening") + F.col(f"{name}_through")
        for name in amounts
    }
    return (
        df.select("*", band_key)
        .withColumns(band_running_totals)
        .join(offsets_df, "_band_key")
        .withColumns(group_running_totals)
        .drop("_band_key", *[f"{name}_opening" for name in amounts])
    )


def with_range_band(
    df: DataFrame, order_by: Sequence[Column], band_col: str
) -> DataFrame:
    """Add a band number by range partitioning on ``order_by``, for data without natural bands such as dates.

    Bands are roughly equal in size. Their boundaries are sampled, so the result is materialized to
    keep them consistent across downstream reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(band_col, F.spark_partition_id())
    )


def with_rank(df: DataFrame, measure_col: str, rank_col: str) -> DataFrame:
    """Add a global rank by descending measure, nulls first. Ties leave gaps."""
    order_by = [F.desc_nulls_first(measure_col)]
    value_counts_df = with_range_band(
        df.groupBy(measure_col).agg(F.count("*").alias("_tied")), order_by, "_band"
    )
    cumulative_df = with_running_totals(
        value_counts_df, [], ["_band"], order_by, {"_rows": F.col("_tied")}
    )
    ranks_df = cumulative_df.select(
        measure_col, (F.col("_rows_through") - F.col("_tied") + 1).alias(rank_col)
    )
    return join_groups(df, ranks_df, [measure_col])
