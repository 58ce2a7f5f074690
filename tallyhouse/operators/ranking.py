"""Rank filters that keep ties.

Nulls sort as greater than every value, as in PostgreSQL: first in descending order and last
in ascending order. Spark's default is the opposite in both directions.

The rank is compared with a literal, so Spark applies the limit to each input partition before
the shuffle. However large a group is, only its candidate rows reach a single task. For ranks above 1,000,
raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimization. If the number
of ties can grow with the data, use ``get_top_ranked``, which does not shuffle the tied rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_groups


def get_top_k(
    df: DataFrame, keys: Sequence[str], measure_col: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return each group's rows with rank at most ``k`` by descending measure, including the rank."""
    return _filter_by_max_rank(df, keys, F.desc_nulls_first(measure_col), k, rank_col)


def get_bottom_k(
    df: DataFrame, keys: Sequence[str], measure_col: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return each group's rows with rank at most ``k`` by ascending measure, including the rank."""
    return _filter_by_max_rank(df, keys, F.asc_nulls_last(measure_col), k, rank_col)


def get_rows_at_rank(
    df: DataFrame, keys: Sequence[str], measure_col: str, n: int
) -> DataFrame:
    """Return each group's rows with rank ``n`` by descending measure, or none if a tie skips that rank."""
    return (
        get_top_k(df, keys, measure_col, n, "_rank")
        .filter(F.col("_rank") == n)
        .drop("_rank")
    )


def get_top_ranked(
    df: DataFrame, keys: Sequence[str], measure_col: str, *, lowest: bool = False
) -> DataFrame:
    """Return all rows tied for their group's highest or lowest measure.

    Each group's top value is broadcast and semi-joined to the rows, so the keys must have bounded
    cardinality (e.g. months) and the measure must be exact.
    """
    order_by = (
        F.asc_nulls_last(measure_col) if lowest else F.desc_nulls_first(measure_col)
    )
    top_values_df = first_per_key(df.select(*keys, measure_col), keys, [order_by])
    return join_groups(df, F.broadcast(top_values_df), [*keys, measure_col], "semi")


def _filter_by_max_rank(
    df: DataFrame, keys: Sequence[str], order_by: Column, k: int, rank_col: str
) -> DataFrame:
    ranked_df = df.withColumn(
        rank_col, F.rank().over(Window.partitionBy(*keys).orderBy(order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )
