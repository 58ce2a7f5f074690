"""Column expressions and aggregations shared by the sales reports.

Throughout the package, refunds and duplicate lines are included, and article names are matched exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_start, in_month, in_year
from tallyhouse.functions.numbers import money_sum

MONTH_COLUMNS = ("sale_year", "sale_month")


def line_revenue() -> Column:
    """Return quantity times unit price, or null if either is null."""
    return F.col("quantity") * F.col("unit_price")


def total_revenue() -> Column:
    """Sum line revenue over a group. The result is null if every line's revenue is null."""
    return money_sum(line_revenue())


def sale_month() -> list[Column]:
    """Return the ``sale_year`` and ``sale_month`` columns derived from ``sale_datetime``."""
    return [
        F.year("sale_datetime").alias("sale_year"),
        F.month("sale_datetime").alias("sale_month"),
    ]


def month_label() -> Column:
    """Format ``sale_year`` and ``sale_month`` as a stored table partition value, such as ``2022-08``."""
    return F.format_string("%04d-%02d", *MONTH_COLUMNS)


def filter_by_sale_period(
    sales: DataFrame, year: int, month: int | None = None
) -> DataFrame:
    """Filter lines to a year or a single month.

    Range predicates on timestamps without a time zone are not pushed down to Parquet. If the
    ``sale_year`` and ``sale_month`` columns are present, they are also filtered on to prune partitions.
    """
    in_period = (
        in_month("sale_datetime", year, month)
        if month
        else in_year("sale_datetime", year)
    )
    for name, value in zip(MONTH_COLUMNS, (year, month)):
        if value and name in sales.columns:
            in_period &= F.col(name) == value
    return sales.filter(in_period).drop(*MONTH_COLUMNS)


def drop_null_sale_times(sales: DataFrame) -> DataFrame:
    """Drop lines with a null ``sale_datetime``."""
    return sales.filter(F.col("sale_datetime").isNotNull())


def named_lines(sales: DataFrame) -> DataFrame:
    """Return lines with a non-null ``article``."""
    return sales.filter(F.col("article").isNotNull())


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by article and month."""
    return sales.groupBy("article", *sale_month()).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("monthly_quantity"),
        total_revenue().alias("monthly_sales"),
    )


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Sum quantity by article, price and day.

    Daily units, revenue and prices are preserved, so any report that does not depend on tickets,
    individual lines or time of day gives the same result on this much smaller table.
    """
    day = day_start("sale_datetime").alias("sale_datetime")
    return sales.groupBy("article", "unit_price", "sale_date", day).agg(
        F.sum("quantity").alias("quantity")
    )
