"""Load each fetched page all-or-nothing, so an invalid response never overwrites valid rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import Workspace, materialize
from tallyhouse.salary.cleaning import validate, build_violations_array
from tallyhouse.salary.fields import SOURCE_KEYS, TARGET_TYPES
from tallyhouse.salary.pages import explode_records
from tallyhouse.sources.envelope import MAP_RECORD_TYPE, OUTCOME_OK, decode_envelopes
from tallyhouse.sources.schemas import check_schema
from tallyhouse.sources.stored import StoredTable, partition_by_key_block

ACCEPTED = "accepted"
# If one of these keys is missing from every record in a page, it was probably renamed upstream.
REQUIRED_KEYS = tuple(SOURCE_KEYS[name] for name in ("salary", "benefits", "pay_year"))

_PAGE_KEYS = ("resource_id", "page_offset")
_PAGE_BUCKETS = 1024


def load_valid_pages(pages: DataFrame, output_path: str) -> DataFrame:
    """Validate a batch of fetches, store the valid ones, and return each fetch's outcome and ``stored_rows``.

    Outcomes, in order of precedence, are ``bad_json``, ``no_records`` (no array of objects, or an empty
    one), ``missing_field``, ``bad_number``, ``does_not_fit`` and ``accepted``. For ``bad_number`` and
    ``does_not_fit``, the ``bad_records`` count and ``first_bad_position`` are also reported.

    ``output_path/disclosures`` holds the cleaned records of each page's latest accepted fetch.
    ``output_path/quarantine`` holds the rejected fetches with the first invalid field and value. Loads
    are idempotent and batches may arrive in any order.
    """
    spark = pages.sparkSession
    page_bucket = F.pmod(
        F.xxhash64("resource_id", partition_by_key_block("page_offset")),
        F.lit(_PAGE_BUCKETS),
    )
    target = StoredTable(spark, f"{output_path}/disclosures", slice_by=page_bucket)
    quarantine = StoredTable(
        spark, f"{output_path}/quarantine", slice_by=partition_by_key_block("fetch_id")
    )
    with Workspace(spark, "page-gate") as workspace:
        records = workspace.table(
            _validate_records(check_schema(pages, "salary_pages"))
        )
        outcomes = materialize(_get_fetch_outcomes(records))
        is_accepted = F.col("outcome") == ACCEPTED
        accepted_df = records.join(outcomes.filter(is_accepted), "fetch_id", "semi")
        accepted_df = accepted_df.select(
            *_PAGE_KEYS, "fetch_id", "fetched_at", "record_position", *TARGET_TYPES
        )
        run_concurrently(
            spark,
            lambda: target.merge(accepted_df, _deduplicate_latest_fetch),
            lambda: quarantine.merge(
                outcomes.filter(~is_accepted),
                lambda combined_df: combined_df.distinct(),
            ),
        )
    stored_counts = target.read().groupBy("fetch_id").count()
    return outcomes.join(stored_counts, "fetch_id", "left").select(
        "fetch_id",
        "outcome",
        "bad_records",
        "first_bad_position",
        zero_if_null("count").alias("stored_rows"),
    )


def _validate_records(pages: DataFrame) -> DataFrame:
    """Return typed records with their most severe ``fault`` and its field. A page-level failure yields one row."""

    def is_missing(key: Column) -> Column:
        return ~F.exists("records", lambda record: F.map_contains_key(record, key))

    has_records = (F.size("records") > 0) & F.forall(
        "records", lambda record: record.isNotNull()
    )
    missing_key = F.when(
        has_records, F.get(F.filter(F.lit(list(REQUIRED_KEYS)), is_missing), 0)
    )
    outcome = (
        F.when(F.col("outcome").isin("empty", "malformed"), "bad_json")
        .when(F.col("missing_key").isNotNull(), "missing_field")
        .when(has_records, OUTCOME_OK)
        .otherwise("no_records")
    )
    raw_df = explode_records(
        decode_envelopes(pages, MAP_RECORD_TYPE, as_written=True)
        .select(
            *_PAGE_KEYS,
            "fetch_id",
            "fetched_at",
            "outcome",
            "records",
            missing_key.alias("missing_key"),
        )
        .withColumn("outcome", outcome)
        .withColumn("records", F.when(F.col("outcome") == OUTCOME_OK, F.col("records")))
    )
    errors = F.when(F.col("reason").isNotNull(), build_violations_array(raw_df))
    first_parse_error = F.get(
        F.filter(errors, lambda error: error.violation == "bad_number"), 0
    )
    error = F.col("finding")
    record_fault = F.when(error.violation == "bad_number", "bad_number").when(
        error.isNotNull(), "does_not_fit"
    )
    return (
        validate(raw_df)
        .withColumn("finding", F.coalesce(first_parse_error, F.get(errors, 0)))
        .withColumns(
            {
                "fault": F.coalesce("fault", record_fault),
                "field_name": F.coalesce("missing_key", error.column_name),
                "field_value": error.raw_value,
            }
        )
        .drop("raw", "reason", "finding", "missing_key")
    )


def _get_fetch_outcomes(records: DataFrame) -> DataFrame:
    """Return one outcome per fetch. Relies on the more severe ``bad_number`` sorting before ``does_not_fit``."""
    first_error = F.min(
        F.struct(
            F.col("record_position").alias("first_bad_position"),
            "field_name",
            "field_value",
        )
    )
    faults = records.groupBy("fetch_id", "fault").agg(
        F.nullif(F.count("record_position"), F.lit(0)).cast("int").alias("bad_records"),
        first_error.alias("first"),
    )
    most_severe = F.min(
        F.when(F.col("fault").isNotNull(), F.struct("fault", "bad_records", "first"))
    ).alias("gravest")
    outcome = F.coalesce("gravest.fault", F.lit(ACCEPTED)).alias("outcome")
    return (
        faults.groupBy("fetch_id")
        .agg(most_severe)
        .select("fetch_id", outcome, "gravest.bad_records", "gravest.first.*")
    )


def _deduplicate_latest_fetch(rows: DataFrame) -> DataFrame:
    recency_rank = F.rank().over(
        Window.partitionBy(*_PAGE_KEYS).orderBy(
            F.desc("fetched_at"), F.desc("fetch_id")
        )
    )
    return (
        rows.withColumn("age", recency_rank)
        .filter(F.col("age") == 1)
        .drop("age")
        .distinct()
    )
