"""Product recommendations based on purchases by other customers with the same favourite product.

A customer's favourite is their most frequently ordered product. It counts one *co-occurrence* with every
other product in that customer's history, regardless of its length. Products are then ranked once per
favourite, not once per customer. For a customer who has bought ``n`` products, the top ``n + k`` of that
ranking include ``k`` new ones, so the cost scales with the number of purchases rather than the size of
the catalogue. Best sellers are the fallback when a ranking is too short.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.customers.star import Star
from tallyhouse.operators.intervals import expand_range
from tallyhouse.operators.running import with_range_band, with_running_totals
from tallyhouse.plans.scratch import materialize


def recommend(star: Star, as_of: date, k: int = 5) -> DataFrame:
    """Return the top ``k`` products that each customer had not ordered by ``as_of``.

    ``ordered_later`` flags whether the customer ordered the product afterwards, and is included for backtesting.
    """
    orders = star.with_product(star.with_customer(star.orders))
    purchases = materialize(
        orders.groupBy("customer_id", "sk_product").agg(
            F.count_if(F.col("order_date") <= as_of).alias("orders"),
            F.min("order_date").alias("first_ordered"),
            F.bool_or(F.col("order_date") > as_of).alias("ordered_later"),
        )
    )
    history = purchases.filter(F.col("orders") > 0)
    customers = history.groupBy("customer_id").agg(
        F.min_by(
            "sk_product", F.struct(-F.col("orders"), "first_ordered", "sk_product")
        ).alias("favourite"),
        F.count("*").alias("products"),
    )
    slots = expand_range(customers, F.lit(1), F.col("products") + k, "place")
    related = slots.join(
        _rank_products(_count_cooccurrences(history, customers), ["favourite"]),
        ["favourite", "place"],
    )
    best_sellers = slots.join(
        _rank_products(_count_buyers(star.products, history), []), "place"
    )
    candidates = related.withColumn("tier", F.lit(1)).unionByName(
        best_sellers.withColumn("tier", F.lit(2))
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("merit"))
    return (
        candidates.groupBy("customer_id", "sk_product")
        .agg(F.min(F.struct("tier", "place")).alias("merit"))
        .join(purchases, ["customer_id", "sk_product"], "left")
        .fillna({"orders": 0, "ordered_later": False})
        .filter(F.col("orders") == 0)
        .select(
            "customer_id",
            rank.alias("recommendation_rank"),
            "sk_product",
            "ordered_later",
        )
        .filter(F.col("recommendation_rank") <= k)
    )


def _count_cooccurrences(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``(favourite, sk_product, count)``: how many customers with that favourite bought the product."""
    pairs = history.join(customers.select("customer_id", "favourite"), "customer_id")
    return (
        pairs.filter(F.col("sk_product") != F.col("favourite"))
        .groupBy("favourite", "sk_product")
        .count()
    )


def _count_buyers(products: DataFrame, history: DataFrame) -> DataFrame:
    return products.select("sk_product").join(
        history.groupBy("sk_product").count(), "sk_product", "left"
    )


def _rank_products(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank products per group by descending count (1-based ``place``), without sorting a group in a single task."""
    sort_cols = [F.desc_nulls_last("count"), F.col("sk_product")]
    banded = with_range_band(counts, [*map(F.col, keys), *sort_cols], "band")
    ranked = with_running_totals(banded, keys, ["band"], sort_cols, {"place": F.lit(1)})
    return ranked.select(*keys, F.col("place_through").alias("place"), "sk_product")
