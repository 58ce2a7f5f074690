"""Named sales queries: each reads its tables from ``source`` and applies the default parameters."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.scratch import make_scratch_path
from tallyhouse.sales import articles, baskets, forecast, jobs, prices, quality, reports
from tallyhouse.sales.archive import MonthlyArchive
from tallyhouse.sales.jobs import DEFAULT_REPORT_PARAMETERS
from tallyhouse.sources.loads import split_into_loads
from tallyhouse.sources.tables import read_table

SUMMARY_INITIAL_CUTOFF = datetime(2022, 9, 1)
FORECAST_START = date(2023, 2, 1)


def _read_sales(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "bakery_sales")


def sales_price_range(spark: SparkSession, source: str) -> DataFrame:
    """Return the highest and lowest non-zero unit price per article."""
    return reports.price_range(_read_sales(spark, source))


def sales_nth_best_seller(spark: SparkSession, source: str) -> DataFrame:
    """Return the articles ranked second by units sold."""
    return reports.nth_best_seller(
        _read_sales(spark, source), DEFAULT_REPORT_PARAMETERS.best_seller_rank
    )


def sales_monthly_top_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three articles by units sold for each month of 2022."""
    return reports.monthly_top_sellers(
        _read_sales(spark, source),
        DEFAULT_REPORT_PARAMETERS.year,
        DEFAULT_REPORT_PARAMETERS.top_sellers,
    )


def sales_large_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Return the August 2022 tickets with at least five line items that have a non-null article."""
    sales = _read_sales(spark, source)
    return reports.large_tickets(
        sales,
        DEFAULT_REPORT_PARAMETERS.year,
        DEFAULT_REPORT_PARAMETERS.month,
        DEFAULT_REPORT_PARAMETERS.min_ticket_lines,
    )


def sales_daily_average(spark: SparkSession, source: str) -> DataFrame:
    """Return the average revenue per line item for each day of August 2022."""
    return reports.daily_average(
        _read_sales(spark, source),
        DEFAULT_REPORT_PARAMETERS.year,
        DEFAULT_REPORT_PARAMETERS.month,
    )


def sales_best_weekday(spark: SparkSession, source: str) -> DataFrame:
    """Return the weekday with the highest revenue in each week."""
    return reports.best_weekday(_read_sales(spark, source))


def sales_peak_times(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three minutes of the day by units of traditional baguette sold."""
    return reports.peak_times(
        _read_sales(spark, source),
        DEFAULT_REPORT_PARAMETERS.peak_article,
        DEFAULT_REPORT_PARAMETERS.peak_minutes,
    )


def sales_monthly_lowest(spark: SparkSession, source: str) -> DataFrame:
    """Return the articles with the lowest revenue in each month."""
    return reports.get_monthly_lowest_sellers(_read_sales(spark, source))


def sales_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    """Return each article's percentage of January 2022 revenue."""
    return reports.revenue_share(
        _read_sales(spark, source),
        DEFAULT_REPORT_PARAMETERS.share_start,
        DEFAULT_REPORT_PARAMETERS.share_end,
    )


def sales_order_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the banette's share of units sold in each month of 2022."""
    return reports.order_rate(
        _read_sales(spark, source),
        DEFAULT_REPORT_PARAMETERS.rate_article,
        DEFAULT_REPORT_PARAMETERS.year,
    )


def sales_report_run(spark: SparkSession, source: str) -> DataFrame:
    """Write the ten standard reports as tables and return their row counts."""
    sales = read_table(spark, source, "bakery_sales", check=True)
    return jobs.run_reports(sales, make_scratch_path(spark, "sales-reports"))


def sales_monthly_summary_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Build monthly article totals as of 1 September 2022, then refresh them with all rows loaded since."""
    sales = _read_sales(spark, source)
    location = make_scratch_path(spark, "monthly-summary")
    jobs.refresh_monthly_summary(sales, location, until=SUMMARY_INITIAL_CUTOFF)
    return jobs.refresh_monthly_summary(sales, location)


def sales_month_archive(spark: SparkSession, source: str) -> DataFrame:
    """Archive all line items by month in three batches, compact the files and return monthly control totals."""
    archive = MonthlyArchive(spark, make_scratch_path(spark, "month-archive"))
    for batch in split_into_loads(_read_sales(spark, source)):
        archive.add(batch)
    archive.merge_files()
    return archive.control_totals()


def sales_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the line items and tickets that fail each of nine data quality checks."""
    return quality.audit_quality(_read_sales(spark, source))


def sales_arrival_delays(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the ingestion latency of line items by month."""
    return quality.arrival_delays(_read_sales(spark, source))


def sales_article_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Map each spelling variant of an article to a canonical name."""
    return quality.standardize_article_names(_read_sales(spark, source))


def sales_price_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Return the most and least expensive articles overall."""
    return prices.price_extremes(_read_sales(spark, source))


def sales_price_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return each article's price history as validity periods."""
    return prices.price_periods(_read_sales(spark, source))


def sales_markdown_losses(spark: SparkSession, source: str) -> DataFrame:
    """Return the units sold below the day's usual price and the lost revenue, per article and month."""
    return prices.markdown_losses(_read_sales(spark, source))


def sales_price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the price elasticity of each article's share of units sold."""
    return prices.price_elasticity(_read_sales(spark, source))


def sales_daily_order_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return each article's share of units sold per date."""
    return articles.daily_order_rate(_read_sales(spark, source))


def sales_article_weekly_series(spark: SparkSession, source: str) -> DataFrame:
    """Return a gap-filled weekly time series of units and revenue per article."""
    return articles.weekly_series(
        _read_sales(spark, source), read_table(spark, source, "dim_date")
    )


def sales_year_over_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare monthly article totals year over year."""
    return articles.year_over_year(_read_sales(spark, source))


def sales_revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each month's year-over-year revenue change into volume, price and product range effects."""
    return articles.revenue_bridge(_read_sales(spark, source))


def sales_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign articles to ABC classes by cumulative annual revenue: the first 80%, the next 15% and the rest."""
    return articles.abc_classes(_read_sales(spark, source))


def sales_basket_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return the article pairs that co-occur in at least three baskets."""
    return baskets.basket_pairs(_read_sales(spark, source))


def sales_frequent_baskets(spark: SparkSession, source: str) -> DataFrame:
    """Return frequent itemsets of articles with a minimum support of 0.1%."""
    return baskets.frequent_article_sets(_read_sales(spark, source))


def sales_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Compare forecast and actual daily units per article for February 2023."""
    return forecast.forecast_demand(_read_sales(spark, source), FORECAST_START)
