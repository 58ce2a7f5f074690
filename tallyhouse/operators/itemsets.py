"""Exact frequent itemset mining for baskets of any size."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.intervals import expand_range
from tallyhouse.operators.joins import join_groups
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import broadcast_if_small

MAX_BASKET_ITEMS = 256


@dataclass(frozen=True)
class Baskets:
    """``contents`` has one row per distinct ``(basket, item)``. ``count`` is the number of baskets.

    A basket with more than ``width`` frequent items is *wide*, and is split into chunks for pair generation.
    """

    contents: DataFrame
    width: int
    count: int

    @classmethod
    def of(
        cls,
        line_items: DataFrame,
        basket_column: str,
        item_column: str,
        width: int = MAX_BASKET_ITEMS,
    ) -> "Baskets":
        """Build baskets from line items, dropping duplicates and rows with a null basket or item."""
        line_items = line_items.select(
            F.col(basket_column).alias("basket"), F.col(item_column).alias("item")
        ).dropna()
        contents = materialize(line_items.distinct())
        return cls(contents, width, contents.select("basket").distinct().count())

    def frequent(self, min_baskets: int) -> tuple[DataFrame, DataFrame]:
        """Return ``(item, baskets)`` for items in at least ``min_baskets`` baskets, and ``contents`` filtered to them."""
        counts = self.contents.groupBy("item").agg(F.count("*").alias("baskets"))
        frequent_items = materialize(counts.filter(F.col("baskets") >= min_baskets))
        return frequent_items, self.contents.join(
            broadcast_if_small(frequent_items.select("item")), "item", "semi"
        )


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return ``(item_a, item_b, pair_baskets, baskets_a, baskets_b)`` for pairs in at least ``min_baskets`` baskets.

    Pairs are generated from frequent items only, in canonical order and from chunks of bounded size,
    and feed directly into a partial aggregation. The ``min_baskets - 1`` widest baskets are excluded
    from pair generation: a frequent pair must also occur in another basket, so they only add to the
    counts of existing candidates.
    """
    frequent_items, contents = baskets.frequent(min_baskets)
    sizes = contents.groupBy("basket").agg(F.count("*").alias("size"))
    sizes = broadcast_if_small(materialize(sizes.filter(F.col("size") > baskets.width)))
    widest_ids = [
        row.basket
        for row in sizes.orderBy(F.desc("size"), "basket").take(min_baskets - 1)
    ]
    wide_baskets = materialize(contents.join(sizes, "basket"))
    is_widest = F.col("basket").isin(widest_ids)
    chunks = _split_wide_baskets(wide_baskets.filter(~is_widest), baskets.width)

    item_arrays = _count_distinct_baskets(contents.join(sizes, "basket", "anti")).union(
        chunks.select("items", F.lit(1))
    )
    local_pairs = item_arrays.select(
        "*", F.posexplode("items").alias("position", "item_a")
    ).select("item_a", F.explode(_items_after_position()).alias("item_b"), "weight")
    pair_counts = (
        local_pairs.union(_generate_cross_chunk_pairs(chunks))
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("counted"))
    )

    memberships = (
        wide_baskets.filter(is_widest)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("widest"))
    )
    item_stats = frequent_items.join(memberships, "item", "left")
    shared_widest_count = F.coalesce(
        F.array_size(F.array_intersect("widest_a", "widest_b")), F.lit(0)
    )
    return (
        pair_counts.filter(F.col("counted") >= min_baskets - len(widest_ids))
        .transform(
            join_groups, item_stats.toDF("item_a", "baskets_a", "widest_a"), ["item_a"]
        )
        .transform(
            join_groups, item_stats.toDF("item_b", "baskets_b", "widest_b"), ["item_b"]
        )
        .withColumn("pair_baskets", F.col("counted") + shared_widest_count)
        .filter(F.col("pair_baskets") >= min_baskets)
        .select("item_a", "item_b", "pair_baskets", "baskets_a", "baskets_b")
    )


def find_frequent_itemsets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return ``(itemset, baskets)`` for every itemset in at least ``min_baskets`` baskets, with its items sorted.

    Itemsets grow by one item per iteration. For each frequent itemset, only the basket suffixes after
    its last item are carried forward, so no earlier work is repeated and, unlike FP-growth, no tree has
    to fit in one task's memory. The number of frequent items in a basket is at most the mean basket
    size divided by the minimum support.
    """
    _, contents = baskets.frequent(min_baskets)
    suffixes = materialize(
        _count_distinct_baskets(contents).withColumn("itemset", F.slice("items", 1, 0))
    )
    levels = []
    while not levels or not suffixes.isEmpty():
        candidates = suffixes.select(
            "*", F.posexplode("items").alias("position", "item")
        ).select(
            F.array_append("itemset", F.col("item")).alias("itemset"),
            "items",
            "position",
            "weight",
        )
        counts = candidates.groupBy("itemset").agg(F.sum("weight").alias("baskets"))
        levels.append(materialize(counts.filter(F.col("baskets") >= min_baskets)))
        suffixes = materialize(
            candidates.filter(F.col("position") < F.size("items") - 1)
            .join(broadcast_if_small(levels[-1].select("itemset")), "itemset", "semi")
            .groupBy("itemset", _items_after_position().alias("items"))
            .agg(F.sum("weight").alias("weight"))
        )
    return reduce(DataFrame.union, levels)


def _count_distinct_baskets(contents: DataFrame) -> DataFrame:
    """Return one row per distinct sorted ``items`` array, with its basket count as ``weight``."""
    item_arrays = contents.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return item_arrays.groupBy("items").agg(F.count("*").alias("weight"))


def _items_after_position() -> Column:
    return F.slice("items", F.col("position") + 2, F.size("items"))


def _split_wide_baskets(wide_baskets: DataFrame, chunk_size: int) -> DataFrame:
    """Hash-partition each wide basket into sorted arrays of about ``chunk_size`` items."""
    num_chunks = F.ceil(F.col("size") / chunk_size)
    grouped = wide_baskets.groupBy(
        "basket",
        num_chunks.alias("parts"),
        F.pmod(F.xxhash64("item"), num_chunks).alias("part"),
    )
    return grouped.agg(F.sort_array(F.collect_list("item")).alias("items"))


def _generate_cross_chunk_pairs(chunks: DataFrame) -> DataFrame:
    """Generate item pairs across different chunks of a basket. Each pair of chunks is processed independently."""
    chunk_id = F.col("part")
    left = expand_range(chunks, chunk_id + 1, F.col("parts") - 1, "j").select(
        "basket", chunk_id.alias("i"), "j", "items"
    )
    right = expand_range(chunks, F.lit(0), chunk_id - 1, "i").select(
        "basket", "i", chunk_id.alias("j"), "items"
    )
    # A shuffle join spreads chunk pairs across tasks; a broadcast join would keep all of a chunk's pairs in one task.
    chunk_pairs = left.join(
        right.withColumnRenamed("items", "others").hint("shuffle_merge"),
        ["basket", "i", "j"],
    )
    pairs = chunk_pairs.select(F.explode("items").alias("one"), "others").select(
        "one", F.explode("others").alias("other")
    )
    return pairs.select(F.least("one", "other"), F.greatest("one", "other"), F.lit(1))
