"""Dates, arithmetic, rounding and number parsing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import text
from tallyhouse.functions.dates import weekday
from tallyhouse.functions.numbers import MONEY_TYPE, safe_divide, rounded_quotient
from tallyhouse.salary.fields import AMOUNT_COLUMNS
from tallyhouse.sales.lines import line_revenue, sale_month
from tallyhouse.sources.tables import read_table


def sale_time_parts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the year, month, day, hour and minute from each sales line's timestamp."""
    return read_table(spark, source, "bakery_sales").select(
        "ticket_number",
        *sale_month(),
        F.dayofmonth("sale_datetime").alias("sale_day"),
        F.hour("sale_datetime").alias("sale_hour"),
        F.minute("sale_datetime").alias("sale_minute"),
    )


def iso_weekly_units(spark: SparkSession, source: str) -> DataFrame:
    """Sum units by ISO week and ISO year, which can differ from the calendar year around New Year."""
    iso_year = F.extract(F.lit("yearofweek"), "sale_datetime").alias("iso_year")
    sales_df = read_table(spark, source, "bakery_sales")
    by_week = sales_df.groupBy(
        iso_year, F.weekofyear("sale_datetime").alias("iso_week")
    )
    return by_week.agg(F.sum("quantity").alias("units"))


def weekday_article_units(spark: SparkSession, source: str) -> DataFrame:
    """Sum units by article and weekday, numbering Sunday as 0 instead of Spark's 1."""
    sales_df = read_table(spark, source, "bakery_sales")
    by_article_weekday = sales_df.groupBy(
        "article", weekday("sale_datetime").alias("sale_day")
    )
    return by_article_weekday.agg(F.sum("quantity").alias("units"))


def order_ages(
    spark: SparkSession, source: str, as_of: date = date(2023, 6, 28)
) -> DataFrame:
    """Compute the age in days of orders placed by ``as_of``. An explicit date keeps reruns reproducible."""
    orders_df = read_table(spark, source, "fact_orders").where(
        F.col("order_date") <= as_of
    )
    return orders_df.select(
        "order_number",
        "order_date",
        F.date_diff(F.lit(as_of), "order_date").alias("age_days"),
    )


def order_days_as_text(spark: SparkSession, source: str) -> DataFrame:
    """Format each order date as ``YYYY-MM-DD``. Filter on the date column itself to allow predicate pushdown."""
    orders_df = read_table(spark, source, "fact_orders")
    return orders_df.select(
        "order_number", F.col("order_date").cast("string").alias("order_day")
    )


def line_revenues(spark: SparkSession, source: str) -> DataFrame:
    """Compute each line's exact revenue and, using safe division, the units that an amount of 100 would buy."""
    return read_table(spark, source, "bakery_sales").select(
        "ticket_number",
        "article",
        line_revenue().cast(MONEY_TYPE).alias("revenue"),
        safe_divide(F.lit(100), "unit_price").alias("units_per_100"),
    )


def discount_percentages(spark: SparkSession, source: str) -> DataFrame:
    """Compute each order's discount as a whole percentage, rounding half away from zero like PostgreSQL."""
    percentage = rounded_quotient(F.col("discount") * 100, "unit_price", 0).alias(
        "discount_percentage"
    )
    return read_table(spark, source, "fact_orders").select("order_number", percentage)


def monthly_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly salaries to two decimal places, rounding half to even like pandas."""
    salaries_df = read_table(spark, source, "salary_records").withColumn(
        "salary", text.parse_amount("salary")
    )
    monthly_salary = rounded_quotient("salary", F.lit(12), 2, half_even=True)
    return salaries_df.select("record_id", monthly_salary.alias("monthly_salary"))


def amounts_without_symbols(spark: SparkSession, source: str) -> DataFrame:
    """Strip dollar signs and commas from the salary records' amounts, matching literally rather than by regex."""
    amounts = [text.strip_currency(name).alias(name) for name in AMOUNT_COLUMNS]
    return read_table(spark, source, "salary_records").select("record_id", *amounts)


def parsed_disclosure_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Parse the salary records' amounts and years without a cast's rounding, and flag invalid non-blank values."""
    parsed_cols = {name: text.parse_amount(name) for name in AMOUNT_COLUMNS}
    parsed_cols["pay_year"] = text.parse_whole_number("pay_year")
    text_cols = {name: text.strip_currency(name) for name in AMOUNT_COLUMNS} | {
        "pay_year": F.col("pay_year")
    }
    return read_table(spark, source, "salary_records").select(
        "record_id",
        *[col.alias(name) for name, col in parsed_cols.items()],
        *[
            (col.isNull() & ~text.is_blank(text_cols[name])).alias(f"bad_{name}")
            for name, col in parsed_cols.items()
        ],
    )
