"""The ten standard point-of-sale reports.

Each report aggregates line items before ranking or sorting, so even a best-selling article
shuffles only one row per task. Sums ignore nulls and return null if every input is null.
Rows with a null article form their own group.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import weekday
from tallyhouse.functions.numbers import safe_divide, rounded_quotient
from tallyhouse.operators.ranking import get_rows_at_rank, get_top_ranked, get_top_k
from tallyhouse.sales.lines import (
    MONTH_COLUMNS,
    line_revenue,
    monthly_totals,
    sale_month,
    filter_by_sale_period,
    total_revenue,
)


def price_range(sales: DataFrame) -> DataFrame:
    """Return the highest and lowest non-zero unit price per article, sorted by article."""
    return (
        sales.filter(F.col("unit_price") != 0)
        .groupBy("article")
        .agg(
            F.max("unit_price").alias("highest_unit_price"),
            F.min("unit_price").alias("lowest_unit_price"),
        )
        .orderBy(F.asc_nulls_last("article"))
    )


def nth_best_seller(sales: DataFrame, n: int) -> DataFrame:
    """Return the articles at rank ``n`` by units sold. The result is empty if a tie skips that rank."""
    volumes = sales.groupBy("article").agg(F.sum("quantity").alias("total_volume"))
    return get_rows_at_rank(volumes, [], "total_volume", n)


def monthly_top_sellers(sales: DataFrame, year: int, k: int) -> DataFrame:
    """Return the top ``k`` articles by units sold in each month of ``year``, with their revenue."""
    return monthly_leaders(monthly_totals(filter_by_sale_period(sales, year)), k)


def monthly_leaders(totals: DataFrame, k: int) -> DataFrame:
    """Return each month's top ``k`` articles by units sold from monthly totals, including ties."""
    return get_top_k(
        totals.drop("line_count"), MONTH_COLUMNS, "monthly_quantity", k, "sales_rank"
    )


def large_tickets(sales: DataFrame, year: int, month: int, min_lines: int) -> DataFrame:
    """Return a month's tickets with at least ``min_lines`` line items with a non-null article, smallest first."""
    return (
        filter_by_sale_period(sales, year, month)
        .groupBy("ticket_number", *sale_month())
        .agg(F.count("article").alias("number_of_article"))
        .filter(F.col("number_of_article") >= min_lines)
        .orderBy("number_of_article", "ticket_number")
    )


def daily_average(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Return the average revenue per line item for each day of a month, excluding rows with null revenue."""
    return (
        filter_by_sale_period(sales, year, month)
        .groupBy(*sale_month(), F.dayofmonth("sale_datetime").alias("sale_day"))
        .agg(
            safe_divide(total_revenue(), F.count(line_revenue())).alias(
                "average_sales_revenue"
            )
        )
    )


def best_weekday(sales: DataFrame) -> DataFrame:
    """Return the weekday (Sunday = 0) with the highest revenue in each ISO week of each calendar month.

    A week that spans two months is ranked separately in each, and 1 January 2022 is in week 52 of 2022.
    """
    week_columns = [*MONTH_COLUMNS, "sale_week"]
    # Extracting date parts is expensive, so do it once per day rather than once per line item.
    sales_by_date = sales.groupBy(
        F.col("sale_datetime").cast("date").alias("sale_datetime")
    )
    daily_revenue = sales_by_date.agg(total_revenue().alias("sales_revenue")).select(
        *sale_month(),
        F.weekofyear("sale_datetime").alias("sale_week"),
        weekday("sale_datetime").alias("sale_day"),
        "sales_revenue",
    )
    return get_rows_at_rank(daily_revenue, week_columns, "sales_revenue", 1).orderBy(
        *map(F.asc_nulls_last, [*week_columns, "sale_day"])
    )


def peak_times(sales: DataFrame, article: str, k: int) -> DataFrame:
    """Return an article's top ``k`` minutes of the day by units sold, aggregated across all dates."""
    time_columns = [
        F.hour("sale_datetime").alias("sale_hour"),
        F.minute("sale_datetime").alias("sale_minute"),
    ]
    units_by_minute = (
        sales.filter(F.col("article") == article)
        .groupBy("article", *time_columns)
        .agg(F.sum("quantity").alias("total_sale"))
    )
    return get_top_k(units_by_minute, ["article"], "total_sale", k, "sales_rank")


def get_monthly_lowest_sellers(sales: DataFrame) -> DataFrame:
    """Return the articles with the lowest revenue in each month. Free items and refunds are included."""
    revenues = sales.groupBy("article", *sale_month()).agg(
        total_revenue().alias("sales_revenue")
    )
    return get_top_ranked(revenues, MONTH_COLUMNS, "sales_revenue", lowest=True)


def revenue_share(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Return each article's percentage of the revenue booked from ``start`` to ``end``, inclusive."""
    period_sales = sales.filter(F.col("sale_date").between(start, end))
    revenues = period_sales.groupBy("article").agg(total_revenue().alias("revenue"))
    grand_total = revenues.agg(F.sum("revenue")).scalar()
    percentage = rounded_quotient(F.col("revenue") * 100, "overall", 2).alias(
        "percentage_of_sales_revenue"
    )
    return revenues.withColumn("overall", grand_total).select("article", percentage)


def order_rate(sales: DataFrame, article: str, year: int) -> DataFrame:
    """Return an article's share of units sold for each month of ``year`` in which it has a line item."""
    is_article = F.col("article") == article
    return (
        filter_by_sale_period(sales, year)
        .groupBy(*sale_month())
        .agg(
            F.sum(F.when(is_article, F.col("quantity"))).alias("article_volume"),
            F.sum("quantity").alias("total_volume"),
            F.bool_or(is_article).alias("was_sold"),
        )
        .filter("was_sold")
        .drop("was_sold")
        .withColumn("order_rate", rounded_quotient("article_volume", "total_volume", 4))
        .orderBy("sale_month")
    )
