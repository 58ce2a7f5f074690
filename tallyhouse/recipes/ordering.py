"""Sorting, ranking and window functions. Windows run over aggregates, not raw rows, to avoid skew from hot keys."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.customers.lifecycle import weekly_orders
from tallyhouse.customers.star import Star
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.paging import page, tail
from tallyhouse.operators.ranking import get_rows_at_rank, get_bottom_k, get_top_k
from tallyhouse.operators.running import with_rank
from tallyhouse.sales.traffic import daily_takings
from tallyhouse.sources.tables import read_table


def _weekly_paid(spark: SparkSession, source: str) -> DataFrame:
    return weekly_orders(Star.read(spark, source)).select(
        "customer_id", "order_week", "total_paid"
    )


def _customer_week_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("order_week")


def _yearly_product_revenue(spark: SparkSession, source: str) -> DataFrame:
    orders_df = read_table(spark, source, "fact_orders")
    by_year_product = orders_df.groupBy(
        F.year("order_date").alias("order_year"), "fk_product"
    )
    return by_year_product.agg(money_sum("price_paid").alias("revenue"))


def article_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank all articles by units sold, nulls first, without a single-partition sort."""
    by_article = read_table(spark, source, "bakery_sales").groupBy("article")
    return with_rank(
        by_article.agg(F.sum("quantity").alias("units")), "units", "sales_rank"
    )


def customer_week_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank each customer's weeks by amount paid, with explicit null ordering."""
    window = Window.partitionBy("customer_id").orderBy(F.desc_nulls_first("total_paid"))
    return _weekly_paid(spark, source).withColumn("week_rank", F.rank().over(window))


def numbered_active_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Number each customer's active weeks from 1 with ``row_number``."""
    return _weekly_paid(spark, source).withColumn(
        "active_week_no", F.row_number().over(_customer_week_window())
    )


def next_active_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Add the customer's next active week with ``lead``, or null for their last week."""
    next_week = F.lead("order_week").over(_customer_week_window())
    return _weekly_paid(spark, source).withColumn("next_order_week", next_week)


def running_customer_spend(spark: SparkSession, source: str) -> DataFrame:
    """Compute a running total of each customer's weekly spend, which is null until the first non-null amount."""
    return _weekly_paid(spark, source).withColumn(
        "paid_so_far", F.sum("total_paid").over(_customer_week_window())
    )


def sorted_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Sort conversions by channel, date and id, with nulls last like PostgreSQL."""
    sort_keys = map(
        F.asc_nulls_last, ("conversion_channel", "conversion_date", "conversion_id")
    )
    return read_table(spark, source, "fact_conversions").orderBy(*sort_keys)


def yearly_best_products(spark: SparkSession, source: str) -> DataFrame:
    """Return each year's top three product keys by revenue, including ties."""
    return get_top_k(
        _yearly_product_revenue(spark, source),
        ["order_year"],
        "revenue",
        3,
        "revenue_rank",
    )


def yearly_worst_products(spark: SparkSession, source: str) -> DataFrame:
    """Return each year's bottom three product keys by revenue, including ties."""
    return get_bottom_k(
        _yearly_product_revenue(spark, source),
        ["order_year"],
        "revenue",
        3,
        "revenue_rank",
    )


def second_best_days(spark: SparkSession, source: str) -> DataFrame:
    """Return the days ranked second by revenue in each year. A tie for first skips that rank."""
    daily_revenue_df = daily_takings(
        read_table(spark, source, "bakery_sales")
    ).withColumn("sale_year", F.year("day"))
    return get_rows_at_rank(daily_revenue_df, ["sale_year"], "takings", 2)


def conversion_page(spark: SparkSession, source: str) -> DataFrame:
    """Paginate with limit and offset to return the second page of 100 conversions, ordered by id."""
    return page(
        read_table(spark, source, "fact_conversions"),
        "conversion_id",
        limit=100,
        offset=100,
    )


def newest_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Return the last five conversions by id. Taking the last rows requires an explicit sort order."""
    return tail(read_table(spark, source, "fact_conversions"), "conversion_id")
