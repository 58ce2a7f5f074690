"""Clustering of strings that differ by single-character edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_groups
from tallyhouse.plans.scratch import materialize

# Generated row ids fit in this many bits for up to eight million partitions.
_ID_BITS = 56


def with_spelling_cluster(
    df: DataFrame, text_col: str, frequency_col: str
) -> DataFrame:
    """Add a ``cluster`` id shared by strings linked by a chain of single insertions, deletions or substitutions.

    The strings must be distinct and non-null. To avoid pairwise comparison, each is expanded into patterns
    with a wildcard at each character and insertion point. Two strings have edit distance 1 if and only
    if they share a pattern. All strings with a pattern are linked to one hub node, so the work
    is linear in the number of characters regardless of how many strings are similar.

    ``frequency_col`` holds positive counts. It only speeds up convergence, as typos cluster around common spellings.
    """
    frequency_ordered_id = F.monotonically_increasing_id() - F.shiftleft(
        F.floor(F.log2(frequency_col)), _ID_BITS
    )
    nodes_df = materialize(df.withColumn("node", frequency_ordered_id))
    position = F.col("at")
    skip_length = F.col("skipped")
    pattern_text = F.concat(
        F.substr(text_col, F.lit(1), position),
        F.substr(text_col, position + skip_length + 1),
    )
    patterns_df = (
        nodes_df.withColumn("skipped", F.explode(F.lit([0, 1])))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(text_col))))
        .filter(position + skip_length <= F.length(text_col))
        # Hash the pattern so that shuffle size does not grow quadratically with string length.
        .select("node", "at", F.unhex(F.md5(pattern_text)).alias("digest"))
    )
    shared_patterns_df = (
        patterns_df.groupBy("at", "digest")
        .agg(F.min("node").alias("hub"), F.count("*").alias("texts"))
        .filter(F.col("texts") > 1)
    )
    edges_df = join_groups(patterns_df, shared_patterns_df, ["at", "digest"]).filter(
        F.col("node") != F.col("hub")
    )
    return (
        nodes_df.join(
            connected_components(edges_df.select("node", "hub")), "node", "left"
        )
        .withColumn("cluster", F.coalesce("component", "node"))
        .drop("node", "component")
    )
