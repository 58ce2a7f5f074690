"""Named salary disclosure queries. Each reads its tables from ``source`` and applies the default parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import paging, profiling
from tallyhouse.plans.scratch import make_scratch_path
from tallyhouse.plans.shaping import ensure_min_partitions
from tallyhouse.salary import (
    benchmark,
    cleaning,
    employers,
    gate,
    linkage,
    open_schema,
    pages,
    pay,
)
from tallyhouse.salary.fields import AMOUNT_COLUMNS, RAW_TEXT_COLUMNS
from tallyhouse.salary.warehouse import PayWarehouse
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.loads import split_into_loads
from tallyhouse.sources.rest import DEFAULT_LIMIT, LandingTable, ReplayPageService
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table

NEWEST_YEAR = 2020
DATABASE_TABLE = "pay_disclosures"


def _read_fetches(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "salary_pages")


def _records(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "salary_records")


def _clean_records(records: DataFrame) -> DataFrame:
    return cleaning.with_award_percentage(cleaning.parse_numbers(records))


def salary_page_fetch(spark: SparkSession, source: str) -> DataFrame:
    """Replay every logged page fetch from the recorded responses and return each page's status."""
    fetches = _read_fetches(spark, source)
    return LandingTable(spark, make_scratch_path(spark, "landing")).fetch(
        fetches, ReplayPageService(fetches)
    )


def salary_envelope_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse each fetch's response envelope and report whether the fetch is usable."""
    return pages.build_envelope_report(
        ensure_min_partitions(_read_fetches(spark, source))
    )


def salary_records_flatten(spark: SparkSession, source: str) -> DataFrame:
    """Flatten all usable fetches into raw records."""
    return pages.flatten_records(ensure_min_partitions(_read_fetches(spark, source)))


def salary_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Detect schema drift by comparing each disclosure list's observed and declared keys."""
    return pages.detect_schema_drift(
        ensure_min_partitions(_read_fetches(spark, source))
    )


def salary_missing_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Return the missing id ranges for each disclosure list."""
    return pages.find_missing_id_ranges(
        ensure_min_partitions(_read_fetches(spark, source))
    )


def salary_amendments(spark: SparkSession, source: str) -> DataFrame:
    """Return the fields that the publisher has changed since a record was first fetched."""
    return pages.find_amendments(ensure_min_partitions(_read_fetches(spark, source)))


def salary_open_schema_load(spark: SparkSession, source: str) -> DataFrame:
    """Append all fetches in three batches, adding a column for each new key, and return the unpivoted table."""
    output_path = make_scratch_path(spark, "salary-open-schema")
    for batch in split_into_loads(_read_fetches(spark, source), "fetch_id"):
        table = open_schema.load_records(ensure_min_partitions(batch), output_path)
    return open_schema.unpivot_records(table)


def salary_page_gate(spark: SparkSession, source: str) -> DataFrame:
    """Load each fetch atomically and report its rejection reason or stored row count."""
    return gate.load_valid_pages(
        ensure_min_partitions(_read_fetches(spark, source)),
        make_scratch_path(spark, "salary-gate"),
    )


def salary_star_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the archive into a star schema in three batches and return the facts joined to their dimensions."""
    warehouse = PayWarehouse(spark, make_scratch_path(spark, "pay-warehouse"))
    for batch in split_into_loads(_records(spark, source), "record_id"):
        warehouse.load(batch)
    return warehouse.joined_facts()


def salary_clean(spark: SparkSession, source: str) -> DataFrame:
    """Parse the archive's amounts and years as numbers and flag rows with malformed text."""
    return cleaning.clean(_records(spark, source))


def salary_award_percentage(spark: SparkSession, source: str) -> DataFrame:
    """Compute each row's benefits as a percentage of its salary."""
    return _clean_records(_records(spark, source).select("record_id", *AMOUNT_COLUMNS))


def salary_schema_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return the archive values that violate the target table's schema."""
    return cleaning.find_schema_violations(_records(spark, source))


def salary_profile_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact statistics for the five numeric columns after cleaning."""
    numeric_df = _clean_records(
        _records(spark, source).select("record_id", *AMOUNT_COLUMNS, "pay_year")
    )
    return profiling.profile_numeric(numeric_df, numeric_df.columns)


def salary_profile_categorical(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact counts and the most frequent values for the eight raw text columns."""
    return profiling.profile_categorical(_records(spark, source), RAW_TEXT_COLUMNS)


def salary_categorical_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts and the most frequent values for the eight raw text columns."""
    return profiling.sketch_categorical(_records(spark, source), RAW_TEXT_COLUMNS)


def salary_profile_schema(spark: SparkSession, source: str) -> DataFrame:
    """Report column types and non-null counts at the ``raw`` and ``clean`` stages."""
    records = _records(spark, source)
    cleaned_with_raw = _clean_records(records.withColumn("raw", F.struct("*")))
    return profiling.profile_stages(
        cleaned_with_raw.select(
            "raw", F.struct(*cleaned_with_raw.drop("raw").columns).alias("clean")
        )
    )


def salary_page_slice(spark: SparkSession, source: str) -> DataFrame:
    """Return the archive's first page of 2,000 rows, ordered by id."""
    return paging.page(
        _records(spark, source), "record_id", limit=DEFAULT_LIMIT, offset=0
    )


def salary_tail_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the archive's last five rows, ordered by id."""
    return paging.tail(_records(spark, source), "record_id")


def salary_sector_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize headcount, payroll and typical pay by sector and year."""
    return pay.sector_summary(_records(spark, source))


def salary_quartiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate salary and benefit quartiles per sector."""
    return pay.sector_quartiles(_records(spark, source))


def salary_top_earners(spark: SparkSession, source: str) -> DataFrame:
    """Return the three highest salaries per employer and year."""
    return pay.top_earners(_records(spark, source))


def salary_yearly_raises(spark: SparkSession, source: str) -> DataFrame:
    """Compute year-over-year raises for people who stayed with their employer."""
    return pay.yearly_raises(_records(spark, source))


def salary_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find salary outliers relative to the median for their job title."""
    return pay.find_outliers(_records(spark, source))


def employer_name_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Map every spelling of an employer to a canonical name."""
    return employers.cluster_employer_names(_records(spark, source))


def salary_person_linkage(spark: SparkSession, source: str) -> DataFrame:
    """Link records into per-person pay histories."""
    return linkage.build_pay_histories(_records(spark, source))


def salary_estimate(spark: SparkSession, source: str) -> DataFrame:
    """Fit and save a salary model on the years before 2020, then benchmark the 2020 records against it."""
    records = _records(spark, source)
    model_table = StoredTable(spark, make_scratch_path(spark, "salary-model"))
    model_table.replace(benchmark.fit_salary_model(records, NEWEST_YEAR))
    return benchmark.estimate_salaries(records, NEWEST_YEAR, model_table.read())
