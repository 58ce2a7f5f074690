"""Pagination and tail queries for tables ordered by a non-null numeric id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.quantiles import order_statistics

MAX_SKIPPED_ROWS = 100_000


def page(
    rows: DataFrame,
    key: str,
    limit: int,
    offset: int = 0,
    max_skipped: int = MAX_SKIPPED_ROWS,
) -> DataFrame:
    """Skip ``offset`` rows in key order and return the next ``limit``. Rows that share a key must be identical.

    Spark's ``offset`` sends every skipped row to a single task. For offsets above ``max_skipped``, the
    page's first key is instead found by counting, and earlier rows are filtered out.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    if offset <= max_skipped:
        return rows.orderBy(key).offset(offset).limit(limit)
    start = order_statistics(
        rows.select(key), [], key, lambda count: {"key": F.lit(offset + 1)}
    ).first()
    if start is None:
        return rows.limit(0)
    start_key_count = min(limit, rows.filter(F.col(key) <= start.key).count() - offset)
    start_key_rows = rows.filter(F.col(key) == start.key).limit(start_key_count)
    remaining_rows = (
        rows.filter(F.col(key) > start.key).orderBy(key).limit(limit - start_key_count)
    )
    return start_key_rows.unionByName(remaining_rows).orderBy(key)


def tail(rows: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows in ascending key order. Each task keeps only its local top ``n``."""
    return rows.orderBy(F.desc(key)).limit(n).orderBy(key)
