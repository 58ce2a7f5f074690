"""Upsert job that maintains the latest row for each order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import first_per_key
from tallyhouse.sources.schemas import check_schema
from tallyhouse.sources.stored import (
    KEYS_PER_PARTITION,
    StoredTable,
    partition_by_key_block,
)

# When an order's rows have the same loaded_at, keep the one that sorts lowest on these columns.
_ORDER_TIE_BREAKERS = (
    "price_paid",
    "discount",
    "unit_price",
    "order_date",
    "fk_customer",
    "fk_product",
    "fk_order_date",
)


def upsert_orders(
    batch_df: DataFrame, path: str, keys_per_partition: int = KEYS_PER_PARTITION
) -> DataFrame:
    """Upsert a batch of orders into a table with one row per order, and return the updated table.

    The row with the latest ``loaded_at`` is kept in full, so batches can be replayed or arrive out of
    order. Building the lifecycle table from this one avoids double-counting resent and corrected orders.
    """
    latest_first = [F.desc("loaded_at"), *map(F.asc_nulls_last, _ORDER_TIE_BREAKERS)]
    table = StoredTable(
        batch_df.sparkSession,
        path,
        slice_by=partition_by_key_block("order_number", keys_per_partition),
    )
    table.merge(
        check_schema(batch_df, "fact_orders"),
        lambda df: first_per_key(df, ["order_number"], latest_first),
    )
    return table.read()
