"""Data quality audits for issues that distort reports: invalid lines, late arrivals and inconsistent article names."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.functions.text import normalize_name, strip_accents
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import broadcast_if_small
from tallyhouse.sales.lines import named_lines, sale_month, drop_null_sale_times

ARRIVAL_DELAY_THRESHOLDS = {
    "1h": timedelta(hours=1),
    "1d": timedelta(days=1),
    "7d": timedelta(days=7),
    "30d": timedelta(days=30),
}

_LINE_COLUMNS = (
    "ticket_number",
    "article",
    "quantity",
    "unit_price",
    "sale_date",
    "sale_datetime",
)


def _build_quality_checks(outlier_factor: int) -> dict[str, Column]:
    price = F.col("unit_price")
    sale_date = F.col("sale_date")
    sale_datetime = F.col("sale_datetime")
    return {
        "null_article": F.col("article").isNull(),
        "null_quantity": F.col("quantity").isNull(),
        "null_price": price.isNull(),
        "null_time": sale_date.isNull() | sale_datetime.isNull(),
        "date_mismatch": sale_date != sale_datetime.cast("date"),
        "negative_quantity": F.col("quantity") < 0,
        "non_positive_price": price <= 0,
        "repeated_line": F.col("copies") > 1,
        "price_outlier": price > F.col("median_price") * outlier_factor,
    }


def audit_quality(sales: DataFrame, outlier_factor: int = 10) -> DataFrame:
    """Count the lines and tickets that fail each quality check, including checks with no failures.

    A price is an outlier if it exceeds ``outlier_factor`` times the median of its article's positive prices.
    """
    checks = _build_quality_checks(outlier_factor)
    price_counts = materialize(
        named_lines(sales)
        .filter(F.col("unit_price") > 0)
        .groupBy("article", "unit_price")
        .count()
    )
    medians = materialize(
        exact_quantiles(
            price_counts,
            ["article"],
            "unit_price",
            {"median_price": 0.5},
            weight="count",
        )
    )
    distinct_lines = sales.groupBy(*_LINE_COLUMNS).agg(F.count("*").alias("copies"))
    ticket_failures = (
        join_groups(distinct_lines, broadcast_if_small(medians), ["article"], "left")
        .filter(reduce(or_, checks.values()))
        .groupBy("ticket_number")
        .agg(
            *[
                F.sum(F.when(is_failure, F.col("copies"))).alias(name)
                for name, is_failure in checks.items()
            ]
        )
    )
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            zero_if_null(F.sum(name)).alias("failing_lines"),
            F.count(name).alias("failing_tickets"),
        )
        for name in checks
    ]
    return ticket_failures.agg(F.array(*check_results).alias("findings")).select(
        F.inline("findings")
    )


def arrival_delays(sales: DataFrame) -> DataFrame:
    """Return each month's share of lines that arrived within each delay threshold, and its maximum delay in days.

    This shows how long after month end late-arriving data still changes the reports.
    """
    loaded_at = F.col("loaded_at")
    sale_datetime = F.col("sale_datetime")
    shares = [
        safe_divide(
            F.count_if(loaded_at <= sale_datetime + threshold), F.count("*")
        ).alias(f"share_within_{name}")
        for name, threshold in ARRIVAL_DELAY_THRESHOLDS.items()
    ]
    max_delay = F.max(F.date_diff(loaded_at, sale_datetime)).alias("longest_delay_days")
    return (
        drop_null_sale_times(sales)
        .groupBy(*sale_month())
        .agg(F.count("*").alias("line_count"), *shares, max_delay)
    )


def standardize_article_names(sales: DataFrame) -> DataFrame:
    """Map each article name to its ``standard_article``, with line counts, for use before reporting.

    Names that differ only in case, whitespace or accents are treated as one article. The standard
    name is the variant with the most lines, with ties broken in lexicographic order.
    """
    name_counts = (
        named_lines(sales).groupBy("article").agg(F.count("*").alias("line_count"))
    )
    name_counts = name_counts.withColumn(
        "plain", normalize_name(strip_accents("article"))
    )
    standard_names = name_counts.groupBy("plain").agg(
        F.min_by("article", F.struct(-F.col("line_count"), "article")).alias(
            "standard_article"
        ),
        F.count("*").alias("spellings"),
    )
    return join_groups(name_counts, standard_names, ["plain"]).drop("plain")
