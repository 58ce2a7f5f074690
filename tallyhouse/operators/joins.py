"""Join helpers with no direct equivalent in the Spark API."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, small enough that the filter can always be broadcast.
FILTER_WORDS = 1 << 20


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates to rows on null-safe keys, matching ``groupBy`` semantics.

    Also use this to join an aggregate to rows with skewed keys. Adaptive query execution splits a
    skewed partition only if both sides come directly from a shuffle. A plain join would prevent this
    by reusing the aggregate's partitioning; null-safe keys force a new shuffle.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(groups.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def bloom_filter_rows(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return the rows whose keys may be in ``lookup``, or the rest with ``how="anti"``, without shuffling ``rows``.

    The lookup keys are hashed into a Bloom filter of bounded size. The false positive rate is low up to
    about ten million keys and rises gradually beyond that, so an exact join must follow. Key columns
    must have the same types on both sides.
    """
    word_index = F.pmod(F.xxhash64(*keys), F.lit(FILTER_WORDS))
    bit_a, bit_b = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(F.lit(salt), *keys))
        for salt in (1, 2)
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom = lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return rows.join(
        F.broadcast(bloom),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def bloom_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large table on null-safe keys, using a Bloom filter to drop most non-matches before the shuffle."""
    return join_groups(
        bloom_filter_rows(rows, lookup, keys),
        lookup.select(*keys).distinct(),
        keys,
        "semi",
    )


def as_of_join(
    rows: DataFrame, states: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Join each row to the latest state for its key at or before its timestamp, dropping unmatched rows.

    Both sides must be aggregated to one row per key and timestamp. They are unioned and sorted rather
    than compared pairwise, so the sort size per key is bounded by the number of distinct timestamps.
    """
    state = F.struct(
        *[name for name in states.columns if name not in (*keys, time_column)]
    )
    timeline = rows.unionByName(
        states.select(*keys, time_column, state.alias("_state")),
        allowMissingColumns=True,
    )
    is_left_row = F.col("_state").isNull()
    states_first_window = Window.partitionBy(*keys).orderBy(time_column, is_left_row)
    return (
        timeline.withColumn(
            "_current", F.last("_state", ignorenulls=True).over(states_first_window)
        )
        .filter(is_left_row & F.col("_current").isNotNull())
        .select(*rows.columns, "_current.*")
    )
