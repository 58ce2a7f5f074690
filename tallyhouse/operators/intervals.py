"""Expand integer ranges into rows, and find gaps and consecutive runs in integer sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 16


def expand_range(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive. Empty ranges yield no rows.

    The ``first <= last`` guard is required because ``sequence(3, 1)`` counts down.
    """
    return rows.withColumn(
        name, F.explode(F.when(first <= last, F.sequence(first, last)))
    )


def repeat_rows(rows: DataFrame, times: Column, name: str) -> DataFrame:
    """Repeat each row ``times`` times, numbering copies from 0. Large counts are split into blocks across tasks."""
    block_size = 1 << _BLOCK_BITS
    start = F.col("_start")
    block_starts = F.when(times > 0, F.sequence(F.lit(0), times - 1, F.lit(block_size)))
    blocks = rows.withColumn("_start", F.explode(block_starts))
    blocks = blocks.repartition(*blocks.columns)
    return expand_range(
        blocks, start, F.least(start + block_size, times) - 1, name
    ).drop("_start")


def find_gaps(numbers: Column) -> Column:
    """Return the gaps in a sorted integer array as an array of inclusive ``(first, last)`` ranges."""
    candidate_gaps = F.transform(
        numbers,
        lambda number, index: F.struct(
            F.try_add(number, F.lit(1)).alias("first"),
            (F.get(numbers, index + 1) - 1).alias("last"),
        ),
    )
    return F.filter(candidate_gaps, lambda gap: gap["first"] <= gap["last"])


def longest_run_length(numbers: Column) -> Column:
    """Return the length of the longest run of consecutive integers in a sorted array of distinct values."""

    def build_state(
        previous: Column, current_length: Column, max_length: Column
    ) -> Column:
        return F.struct(
            previous.alias("previous"),
            current_length.alias("current"),
            max_length.alias("best"),
        )

    def update_state(acc: Column, number: Column) -> Column:
        current_length = F.when(
            number == acc["previous"] + 1, acc["current"] + 1
        ).otherwise(1)
        return build_state(
            number, current_length, F.greatest(acc["best"], current_length)
        )

    return F.aggregate(
        numbers, build_state(F.get(numbers, 0), F.lit(0), F.lit(0)), update_state
    )["best"]


def find_missing_ranges(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the maximal ``(first, last)`` ranges of integers missing between each group's values.

    Duplicate values are allowed. Values are collected in blocks spanning 65,536 integers, and only
    each block's minimum and maximum are compared with the other blocks in its group.
    """
    blocks = rows.groupBy(
        *keys, F.shiftright(value_column, _BLOCK_BITS).alias("block")
    ).agg(F.sort_array(F.collect_set(value_column)).alias("points"))
    gaps_within_blocks = blocks.select(*keys, F.inline(find_gaps(F.col("points"))))
    next_start = F.lead("start").over(Window.partitionBy(*keys).orderBy("start"))
    gaps_between_blocks = (
        blocks.select(
            *keys,
            F.array_min("points").alias("start"),
            F.array_max("points").alias("end")
        )
        .select(
            *keys,
            F.try_add("end", F.lit(1)).alias("first"),
            (next_start - 1).alias("last")
        )
        .filter(F.col("first") <= F.col("last"))
    )
    return gaps_within_blocks.unionByName(gaps_between_blocks)
