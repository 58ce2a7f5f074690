"""Batch jobs that write the sales tables."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.sales import reports
from tallyhouse.sales.lines import (
    MONTH_COLUMNS,
    aggregate_daily_sales,
    month_label,
    monthly_totals,
    drop_null_sale_times,
)
from tallyhouse.sources.loads import LoadWindow
from tallyhouse.sources.schemas import check_schema
from tallyhouse.sources.stored import StoredTable, make_sum_merger


@dataclass(frozen=True)
class ReportParameters:
    """Periods, articles and thresholds for the ten standard reports."""

    year: int = 2022
    month: int = 8
    best_seller_rank: int = 2
    top_sellers: int = 3
    min_ticket_lines: int = 5
    peak_article: str = "TRADITIONAL BAGUETTE"
    peak_minutes: int = 3
    share_start: date = date(2022, 1, 1)
    share_end: date = date(2022, 1, 31)
    rate_article: str = "BANETTE"


DEFAULT_REPORT_PARAMETERS = ReportParameters()


def run_reports(
    sales: DataFrame,
    output_path: str,
    parameters: ReportParameters = DEFAULT_REPORT_PARAMETERS,
) -> DataFrame:
    """Write each of the ten reports as a table under ``output_path`` and return their row counts.

    Seven reports share one scan of the line items; the others read one month or one article. A rerun
    fully overwrites each table.
    """
    spark = sales.sparkSession
    report_dfs = _build_reports(
        sales,
        materialize(aggregate_daily_sales(check_schema(sales, "bakery_sales"))),
        parameters,
    )
    tables = {name: StoredTable(spark, f"{output_path}/{name}") for name in report_dfs}
    run_concurrently(
        spark, *[partial(tables[name].replace, df) for name, df in report_dfs.items()]
    )
    row_counts = [
        table.read().agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, row_counts)


def _build_reports(
    sales: DataFrame, daily_sales: DataFrame, parameters: ReportParameters
) -> dict[str, DataFrame]:
    return {
        "sales_price_range": reports.price_range(daily_sales),
        "sales_nth_best_seller": reports.nth_best_seller(
            daily_sales, parameters.best_seller_rank
        ),
        "sales_monthly_top_sellers": reports.monthly_top_sellers(
            daily_sales, parameters.year, parameters.top_sellers
        ),
        "sales_large_tickets": reports.large_tickets(
            sales, parameters.year, parameters.month, parameters.min_ticket_lines
        ),
        "sales_daily_average": reports.daily_average(
            sales, parameters.year, parameters.month
        ),
        "sales_best_weekday": reports.best_weekday(daily_sales),
        "sales_peak_times": reports.peak_times(
            sales, parameters.peak_article, parameters.peak_minutes
        ),
        "sales_monthly_lowest": reports.get_monthly_lowest_sellers(daily_sales),
        "sales_revenue_share": reports.revenue_share(
            daily_sales, parameters.share_start, parameters.share_end
        ),
        "sales_order_rate": reports.order_rate(
            daily_sales, parameters.rate_article, parameters.year
        ),
    }


def refresh_monthly_summary(
    sales: DataFrame, location: str, until: datetime | None = None
) -> DataFrame:
    """Merge lines that arrived since the last run into the stored monthly article totals and return the totals.

    The first run builds the table. Later runs rewrite only the months that received lines, however
    late, and count those lines in ``added_lines``. The arrival-time watermark is committed with the
    totals, so a rerun or restart does not double count.
    """
    sales = check_schema(sales, "bakery_sales")
    table = StoredTable(sales.sparkSession, location, slice_by=month_label())
    load_window = LoadWindow.after(table.progress(), until, sales)
    if not load_window.is_empty:
        added_lines = F.col("line_count") if table.exists() else F.lit(0)
        changes = monthly_totals(
            drop_null_sale_times(load_window.new_rows(sales))
        ).withColumn("added_lines", added_lines)
        table.merge(
            materialize(changes),
            make_sum_merger("article", *MONTH_COLUMNS),
            load_window.progress(),
        )
    return table.read()
