"""Article sales performance over time and relative to other articles."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    money_sum,
    zero_if_null,
    safe_divide,
    rounded_quotient,
)
from tallyhouse.operators.intervals import expand_range
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.running import with_range_band, with_running_totals
from tallyhouse.operators.weeks import Calendar
from tallyhouse.sales.lines import (
    MONTH_COLUMNS,
    named_lines,
    sale_month,
    drop_null_sale_times,
    total_revenue,
)


def daily_order_rate(sales: DataFrame) -> DataFrame:
    """Compute each article's share of the units booked per date, rounded to four decimal places."""
    volumes = (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy("sale_date", "article")
        .agg(F.sum("quantity").alias("article_volume"))
    )
    totals = volumes.groupBy("sale_date").agg(
        F.sum("article_volume").alias("total_volume")
    )
    rate = rounded_quotient("article_volume", "total_volume", 4)
    return join_groups(volumes, totals, ["sale_date"]).withColumn("order_rate", rate)


def weekly_series(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each article's units and revenue for every week from its first sale to its last.

    Weeks without sales are zero-filled, so cumulative revenue and the four-week moving average of
    units have no gaps. Each article's window partition has at most one row per calendar week.
    """
    calendar = Calendar.whole(dates)
    calendar_by_date = calendar.days.groupBy(F.col("calendar_date").alias("sale_date"))
    weekly_sales = (
        named_lines(sales)
        .join(calendar_by_date.agg(F.min("week_no").alias("sold_week_no")), "sale_date")
        .groupBy("article", "sold_week_no")
        .agg(F.sum("quantity").alias("units"), total_revenue().alias("revenue"))
    )
    sale_week = F.col("sold_week_no")
    next_sale_week = F.lead(sale_week).over(
        Window.partitionBy("article").orderBy(sale_week)
    )
    has_sales = F.col("week_no") == sale_week
    filled_weeks = (
        weekly_sales.withColumn("idle_until", F.coalesce(next_sale_week - 1, sale_week))
        .transform(expand_range, sale_week, F.col("idle_until"), "week_no")
        .withColumns(
            {
                name: zero_if_null(F.when(has_sales, F.col(name)))
                for name in ("units", "revenue")
            }
        )
    )
    article_window = Window.partitionBy("article").orderBy("week_no")
    return filled_weeks.select(
        "article",
        calendar.label("week_no").alias("year_week"),
        "units",
        "revenue",
        F.sum("revenue").over(article_window).alias("cum_revenue"),
        F.avg("units").over(article_window.rowsBetween(-3, 0)).alias("mean_units_4w"),
    )


def year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each article's monthly units and revenue with the same month of the prior year."""
    monthly_sales = (
        named_lines(drop_null_sale_times(sales))
        .groupBy("article", *sale_month())
        .agg(
            zero_if_null(F.sum("quantity")).alias("units"),
            zero_if_null(total_revenue()).alias("revenue"),
        )
    )
    prior_year_window = (
        Window.partitionBy("article", "sale_month")
        .orderBy("sale_year")
        .rangeBetween(-1, -1)
    )
    prior_revenue = F.col("prior_revenue")
    return monthly_sales.withColumns(
        {
            f"prior_{name}": F.first(name).over(prior_year_window)
            for name in ("units", "revenue")
        }
    ).withColumn(
        "revenue_growth",
        F.when(
            prior_revenue > 0,
            safe_divide(F.col("revenue") - prior_revenue, prior_revenue),
        ),
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year revenue change into volume, price and product range effects.

    Volume and price effects cover articles with positive units in both months; volume is valued at the
    prior year's mean price. The range effect is the residual, so the three sum to the total change.
    """
    units = F.col("units")
    prior_units = F.col("prior_units")
    revenue_at_prior_price = rounded_quotient(
        units * F.col("prior_revenue"), prior_units, 2
    )
    effects = (
        year_over_year(sales)
        .withColumn(
            "at_prior_price",
            F.when((units > 0) & (prior_units > 0), revenue_at_prior_price),
        )
        .groupBy(*MONTH_COLUMNS)
        .agg(
            money_sum("revenue").alias("revenue"),
            zero_if_null(
                money_sum(F.col("at_prior_price") - F.col("prior_revenue"))
            ).alias("volume_effect"),
            zero_if_null(money_sum(F.col("revenue") - F.col("at_prior_price"))).alias(
                "price_effect"
            ),
        )
    )
    prior_year_window = (
        Window.partitionBy("sale_month").orderBy("sale_year").rangeBetween(-1, -1)
    )
    residual = (
        F.col("revenue")
        - F.col("prior_revenue")
        - F.col("volume_effect")
        - F.col("price_effect")
    )
    return (
        effects.withColumn("prior_revenue", F.first("revenue").over(prior_year_window))
        .filter(F.col("prior_revenue").isNotNull())
        .select(
            *MONTH_COLUMNS,
            "prior_revenue",
            "volume_effect",
            "price_effect",
            residual.alias("range_effect"),
            "revenue",
        )
    )


def abc_classes(
    sales: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Assign ABC classes to each year's articles with positive revenue, ranked by revenue descending.

    An article is in class A if higher-ranked articles account for less than ``a_share`` of the year's
    revenue, B if they account for less than ``b_share``, and C otherwise. The number of one-off
    articles grows with the data, so this avoids sorting a year's articles in a single task.
    """
    revenues = (
        named_lines(drop_null_sale_times(sales))
        .groupBy(F.year("sale_datetime").alias("sale_year"), "article")
        .agg(total_revenue().alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    sort_order = [F.desc("revenue"), F.asc("article")]
    banded = with_range_band(revenues, [F.asc("sale_year"), *sort_order], "band")
    measures = {"articles": F.lit(1), "earned": F.col("revenue")}
    preceding_revenue = F.col("earned_through") - F.col("revenue")
    total = F.col("earned_total")
    abc_class = (
        F.when(preceding_revenue < total * a_share, "A")
        .when(preceding_revenue < total * b_share, "B")
        .otherwise("C")
    )
    return with_running_totals(
        banded, ["sale_year"], ["band"], sort_order, measures
    ).select(
        "sale_year",
        "article",
        "revenue",
        F.col("articles_through").cast("int").alias("revenue_position"),
        safe_divide("earned_through", total).alias("cum_share"),
        abc_class.alias("abc_class"),
    )
