"""Price analysis of line items: extremes, history, markdowns and elasticity of demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, safe_divide, rounded_quotient
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.ranking import get_top_ranked
from tallyhouse.plans.scratch import materialize
from tallyhouse.sales.lines import named_lines, total_revenue


def _filter_priced_lines(sales: DataFrame) -> DataFrame:
    return named_lines(sales).filter(
        F.col("sale_date").isNotNull() & (F.col("unit_price") > 0)
    )


def _aggregate_by_price(sales: DataFrame) -> DataFrame:
    """Aggregate line count and units sold by article, date and positive price. Units exclude refunds."""
    units_sold = F.sum(F.greatest("quantity", F.lit(0))).alias("units")
    return (
        _filter_priced_lines(sales)
        .groupBy("article", "sale_date", "unit_price")
        .agg(F.count("*").alias("lines"), units_sold)
    )


def _get_modal_prices(price_totals: DataFrame) -> DataFrame:
    """Return the modal price by line count per article and date as ``usual_price``. Ties go to the highest."""
    modal_price = F.max_by("unit_price", F.struct("lines", "unit_price")).alias(
        "usual_price"
    )
    return price_totals.groupBy("article", "sale_date").agg(modal_price)


def price_extremes(sales: DataFrame) -> DataFrame:
    """Return the articles sold at the overall highest and lowest non-zero unit prices."""
    price = F.col("unit_price")
    candidates = (
        sales.filter(price != 0)
        .groupBy("article")
        .agg(F.max(price).alias("highest"), F.min(price).alias("lowest"))
        .unpivot("article", ["highest", "lowest"], "extreme", "unit_price")
        .withColumn(
            "reach", F.when(F.col("extreme") == "highest", price).otherwise(-price)
        )
    )
    return get_top_ranked(candidates, ["extreme"], "reach").select(
        "extreme", "article", "unit_price"
    )


def price_periods(sales: DataFrame) -> DataFrame:
    """Return each article's price history as periods from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Using each day's modal price filters out evening markdowns and data entry errors. Each
    article's window partition has at most one row per date.
    """
    daily_prices = _get_modal_prices(_aggregate_by_price(sales)).withColumnRenamed(
        "usual_price", "unit_price"
    )
    article_window = Window.partitionBy("article").orderBy("sale_date")
    price_changes = daily_prices.select(
        "*",
        F.lag("unit_price").over(article_window).alias("previous_price"),
        F.row_number().over(article_window).alias("day_no"),
        F.count("*").over(Window.partitionBy("article")).alias("days"),
    ).filter(~F.col("unit_price").eqNullSafe(F.col("previous_price")))
    next_change_day_no = F.coalesce(
        F.lead("day_no").over(article_window), F.col("days") + 1
    )
    return price_changes.select(
        "article",
        F.col("sale_date").alias("valid_from"),
        F.lead("sale_date").over(article_window).alias("valid_to"),
        "unit_price",
        "previous_price",
        (next_change_day_no - F.col("day_no")).cast("int").alias("selling_days"),
    )


def markdown_losses(sales: DataFrame) -> DataFrame:
    """Return units sold below the daily modal price and revenue lost, per article and booking month with markdowns.

    Frequent clearance markdowns indicate that an article is overproduced.
    """
    price_totals = materialize(_aggregate_by_price(sales))
    discount = F.col("usual_price") - F.col("unit_price")
    discounted_units = F.when(discount > 0, F.col("units"))
    return (
        join_groups(
            price_totals, _get_modal_prices(price_totals), ["article", "sale_date"]
        )
        .groupBy(
            "article",
            F.year("sale_date").alias("sale_year"),
            F.month("sale_date").alias("sale_month"),
        )
        .agg(
            F.sum("units").alias("units"),
            F.sum(discounted_units).alias("marked_down_units"),
            money_sum(discounted_units * discount).alias("revenue_given_up"),
        )
        .filter(F.col("marked_down_units") > 0)
        .withColumn("marked_down_share", safe_divide("marked_down_units", "units"))
    )


def price_elasticity(sales: DataFrame, min_days: int = 10) -> DataFrame:
    """Estimate each article's elasticity by least-squares regression of log daily unit share on log mean price.

    Using the share controls for shop-wide effects such as weekends and holidays. Articles sold on
    fewer than ``min_days`` dates, or at a constant price, are excluded.
    """
    daily_sales = materialize(
        _filter_priced_lines(sales)
        .filter(F.col("quantity") > 0)
        .groupBy("article", "sale_date")
        .agg(F.sum("quantity").alias("units"), total_revenue().alias("revenue"))
    )
    shop_totals = daily_sales.groupBy("sale_date").agg(
        F.sum("units").alias("shop_units")
    )
    observations = join_groups(daily_sales, shop_totals, ["sale_date"]).select(
        "article",
        rounded_quotient("revenue", "units", 2).alias("price"),
        F.log(safe_divide("units", "shop_units")).alias("log_share"),
    )
    return (
        observations.groupBy("article")
        .agg(
            F.count("*").cast("int").alias("selling_days"),
            F.regr_slope("log_share", F.log("price")).alias("elasticity"),
            F.regr_intercept("log_share", F.log("price")).alias("intercept"),
            (F.min("price") < F.max("price")).alias("price_varies"),
        )
        .filter((F.col("selling_days") >= min_days) & F.col("price_varies"))
        .drop("price_varies")
    )
