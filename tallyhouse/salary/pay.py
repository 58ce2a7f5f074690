"""Pay statistics over the raw disclosure archive. Records are deduplicated unless noted otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, zero_if_null, safe_divide
from tallyhouse.functions.text import normalize_name
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.profiling import QUARTILES
from tallyhouse.operators.quantiles import approximate_quantiles, exact_quantiles
from tallyhouse.operators.ranking import get_top_k
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import broadcast_if_small
from tallyhouse.salary.cleaning import parse_numbers
from tallyhouse.salary.fields import AMOUNT_COLUMNS

_PERSON_KEYS = ("employer", "last_name", "first_name")


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``record_id`` and the given columns, parse numbers, and drop duplicates.

    Rows that share an id are exact duplicates, so partial aggregation collapses any number of them before the shuffle.
    """
    return parse_numbers(records.select("record_id", *columns)).distinct()


def sector_summary(records: DataFrame) -> DataFrame:
    """Compute headcount, payroll, and mean, median and 90th-percentile salary by year and sector."""
    group_keys = ["pay_year", "sector"]
    salaries = materialize(
        deduplicate_records(records, *group_keys, *AMOUNT_COLUMNS)
        .filter(F.col("pay_year").isNotNull() & (F.col("salary") > 0))
        .drop("record_id")
    )
    totals = salaries.groupBy(group_keys).agg(
        F.count("*").alias("employees"),
        money_sum("salary").alias("total_salary"),
        zero_if_null(money_sum("benefits")).alias("total_benefits"),
        safe_divide(F.sum("salary"), F.count("*")).alias("mean_salary"),
    )
    probabilities = {"median_salary": 0.5, "p90_salary": 0.9}
    quantiles = exact_quantiles(salaries, group_keys, "salary", probabilities)
    return join_groups(
        totals,
        quantiles.select(
            *group_keys, *[F.col(name).cast("double") for name in probabilities]
        ),
        group_keys,
    )


def sector_quartiles(records: DataFrame) -> DataFrame:
    """Compute approximate salary and benefits quartiles per sector in a single pass, without deduplicating."""
    amounts = parse_numbers(records.select("sector", *AMOUNT_COLUMNS))
    unpivoted_df = amounts.unpivot(
        "sector", list(AMOUNT_COLUMNS), "column_name", "amount"
    )
    return approximate_quantiles(
        unpivoted_df, ["sector", "column_name"], "amount", QUARTILES
    )


def top_earners(records: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` highest salaries per employer and year, including ties."""
    salaries = deduplicate_records(
        records, "pay_year", *_PERSON_KEYS, "job_title", "salary"
    )
    non_null_df = salaries.dropna(subset=["employer", "pay_year", "salary"])
    return get_top_k(non_null_df, ["employer", "pay_year"], "salary", k, "salary_rank")


def yearly_raises(records: DataFrame) -> DataFrame:
    """Compute each person's year-over-year raise.

    A person is identified by employer, last name and first name, normalized for case and whitespace.
    Years in which that key matches multiple records are ambiguous and excluded. Aggregating by year
    first avoids pairwise comparisons between people who share a name.
    """
    normalized_keys = {name: normalize_name(name) for name in _PERSON_KEYS}
    person_years = (
        parse_numbers(records.select("record_id", *_PERSON_KEYS, "pay_year", "salary"))
        .filter(F.col("pay_year").isNotNull() & (F.col("salary") > 0))
        .filter(
            (F.trim("employer") != "")
            & (F.trim("last_name") != "")
            & (F.trim("first_name") != "")
        )
        .withColumns(normalized_keys)
        .groupBy(*_PERSON_KEYS, "pay_year")
        .agg(
            F.min("record_id").alias("record_id"),
            F.max("record_id").alias("highest_id"),
            F.min("salary").alias("salary"),
        )
        .filter(F.col("record_id") == F.col("highest_id"))
    )
    person_window = Window.partitionBy(*_PERSON_KEYS).orderBy("pay_year")
    lag_columns = {
        f"prior_{name}": F.lag(name).over(person_window)
        for name in ("record_id", "pay_year", "salary")
    }
    raise_rate = safe_divide(
        F.col("salary") - F.col("prior_salary"), "prior_salary"
    ).alias("raise_rate")
    return (
        person_years.withColumns(lag_columns)
        .filter(F.col("prior_pay_year") == F.col("pay_year") - 1)
        .select(
            "record_id",
            "prior_record_id",
            "pay_year",
            "salary",
            "prior_salary",
            raise_rate,
        )
    )


def find_outliers(
    records: DataFrame, mad_threshold: int = 6, min_records: int = 10
) -> DataFrame:
    """Find salaries more than ``mad_threshold`` median absolute deviations (MAD) from their job title's median.

    Medians are robust to the one-off payouts and data entry errors being detected. Titles with fewer
    than ``min_records`` records, or with a MAD of zero, are skipped.
    """
    group_keys = ["job_title"]
    salaries = materialize(deduplicate_records(records, "job_title", "salary").dropna())
    medians = exact_quantiles(salaries, group_keys, "salary", {"median_salary": 0.5})
    medians = materialize(
        medians.filter(F.col("value_count") >= min_records).drop("value_count")
    )
    abs_deviation = F.abs(F.col("salary") - F.col("median_salary"))
    deviations = join_groups(
        salaries, broadcast_if_small(medians), group_keys
    ).withColumn("distance", abs_deviation)
    mad_df = exact_quantiles(
        deviations, group_keys, "distance", {"median_deviation": 0.5}
    )
    title_stats = materialize(
        medians.join(mad_df.filter(F.col("median_deviation") > 0), group_keys)
    )
    return (
        join_groups(salaries, broadcast_if_small(title_stats), group_keys)
        .filter(abs_deviation > F.col("median_deviation") * mad_threshold)
        .select("record_id", "job_title", "salary", "median_salary", "median_deviation")
        .withColumns(
            {
                name: F.col(name).cast("double")
                for name in ("median_salary", "median_deviation")
            }
        )
    )
