"""Market basket analysis of articles bought together.

A basket is the set of articles on a ticket with a positive quantity, regardless of sale date.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.itemsets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)


def _build_baskets(sales: DataFrame) -> Baskets:
    return Baskets.of(sales.filter(F.col("quantity") > 0), "ticket_number", "article")


def basket_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return article pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    baskets = _build_baskets(sales)
    pairs = find_frequent_pairs(baskets, min_baskets)
    confidence = safe_divide("pair_baskets", "baskets_a")
    return pairs.withColumnsRenamed(
        {"item_a": "article_a", "item_b": "article_b"}
    ).withColumns(
        {
            "confidence_a_to_b": confidence,
            "confidence_b_to_a": safe_divide("pair_baskets", "baskets_b"),
            "lift": safe_divide(confidence * baskets.count, "baskets_b"),
        }
    )


def frequent_article_sets(
    sales: DataFrame, min_support: float = 0.001, min_baskets: int = 5
) -> DataFrame:
    """Return itemsets of any size that meet both the ``min_support`` fraction and the ``min_baskets`` count."""
    baskets = _build_baskets(sales)
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count))
    return find_frequent_itemsets(baskets, threshold).select(
        F.col("itemset").alias("articles"),
        F.size("itemset").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(baskets.count)).alias("support"),
    )
