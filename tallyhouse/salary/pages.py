"""Extract disclosure records from fetched pages and audit the API responses.

A fetch is usable if its body has a records array, regardless of its HTTP status.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.intervals import find_missing_ranges
from tallyhouse.operators.joins import join_groups
from tallyhouse.plans.scratch import materialize
from tallyhouse.salary.fields import RAW_TEXT_COLUMNS, SOURCE_KEYS
from tallyhouse.sources.envelope import (
    MAP_RECORD_TYPE,
    OUTCOME_OK,
    decode_envelopes,
    parse_json_integer,
)


def build_envelope_report(pages: DataFrame) -> DataFrame:
    """Return each fetch's decode outcome, help text, reported resource total and record count."""
    record_count = F.array_size("records").alias("record_count")
    return decode_envelopes(pages).select(
        "fetch_id", "outcome", "help", "total", record_count
    )


def decode_pages(pages: DataFrame, id_type: str = "string") -> DataFrame:
    """Decode each body into ``outcome`` and ``records``, reading the id as ``id_type`` and the rest as strings."""
    field_types = {name: "string" for name in SOURCE_KEYS} | {"record_id": id_type}
    fields_ddl = ", ".join(
        f"`{key}`: {field_types[name]}" for name, key in SOURCE_KEYS.items()
    )
    return decode_envelopes(pages, f"struct<{fields_ddl}>", as_written=True).drop(
        "body", "help", "total"
    )


def explode_records(decoded_df: DataFrame) -> DataFrame:
    """Return one row per record, with its raw fields and 1-based ``record_position``, and one per unusable fetch.

    ``fault`` is the outcome for an unusable fetch, ``not_an_object`` for a non-object element, and otherwise null.
    """
    is_usable = F.col("outcome") == OUTCOME_OK
    record = F.col("record")
    fault = F.when(~is_usable, F.col("outcome")).when(record.isNull(), "not_an_object")
    return (
        decoded_df.filter(~is_usable | (F.size("records") > 0))
        .select("*", F.posexplode_outer("records").alias("position", "record"))
        .withColumns({"record_position": F.col("position") + 1, "fault": fault})
        .withColumns({name: record[key] for name, key in SOURCE_KEYS.items()})
        .drop("outcome", "records", "position", "record")
    )


def explode_records_with_ids(pages: DataFrame) -> DataFrame:
    """Decode and explode all fetches, parsing ``record_id`` as a number when it is a JSON integer."""
    exploded_df = explode_records(decode_pages(pages, id_type="variant"))
    return exploded_df.withColumn("record_id", parse_json_integer(F.col("record_id")))


def flatten_records(pages: DataFrame) -> DataFrame:
    """Flatten usable fetches to one row per array element, with raw string fields and lineage columns."""
    elements = explode_records_with_ids(pages).filter(
        F.col("record_position").isNotNull()
    )
    return elements.select(
        "fetch_id", "record_position", "record_id", *RAW_TEXT_COLUMNS
    )


def find_missing_fields(pages: DataFrame) -> DataFrame:
    """Return ``(fetch_id, field_name)`` for each declared key that is missing from every record in a fetch."""

    def is_missing(key: Column) -> Column:
        return ~F.exists("objects", lambda record: F.map_contains_key(record, key))

    return (
        decode_envelopes(pages, MAP_RECORD_TYPE)
        .withColumn("objects", F.array_compact("records"))
        .filter(F.size("objects") > 0)
        .select(
            "fetch_id",
            F.explode(F.filter(_declared_keys(), is_missing)).alias("field_name"),
        )
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Count, per resource and declared or observed key, the records with that key and with a non-null value.

    A renamed field appears as a declared key with a low count alongside an undeclared key.
    """
    record = F.col("record")
    non_null_fields = F.map_filter(record, lambda _, value: value.isNotNull())
    # There are few distinct key sets, so pre-aggregate by key set before exploding the keys.
    key_set_counts = (
        decode_envelopes(pages, MAP_RECORD_TYPE)
        .select("resource_id", F.explode("records").alias("record"))
        .filter(record.isNotNull())
        .groupBy(
            "resource_id",
            F.map_keys(record).alias("keys"),
            F.map_keys(non_null_fields).alias("filled"),
        )
        .count()
    )

    def count_records_with_field(keys_column: str) -> Column:
        return F.sum(
            F.when(
                F.array_contains(keys_column, F.col("field_name")), F.col("count")
            ).otherwise(0)
        )

    field_stats = (
        key_set_counts.withColumn(
            "field_name", F.explode(F.array_union("keys", _declared_keys()))
        )
        .groupBy("resource_id", "field_name")
        .agg(
            F.col("field_name").isin(*SOURCE_KEYS.values()).alias("declared"),
            F.sum("count").alias("record_count"),
            count_records_with_field("keys").alias("with_key"),
            count_records_with_field("filled").alias("with_value"),
        )
    )
    # Every record is counted under each declared key, so the maximum is the resource's total record count.
    return field_stats.withColumn(
        "record_count", F.max("record_count").over(Window.partitionBy("resource_id"))
    )


def find_amendments(pages: DataFrame) -> DataFrame:
    """Return each field that the publisher changed between a record's first and latest fetch.

    The aggregation keeps only those two versions, regardless of how often a record was fetched.
    """
    version = F.struct("fetched_at", "fetch_id", "record_position", *RAW_TEXT_COLUMNS)
    first, latest = F.col("first"), F.col("latest")
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            first[name].alias("old_value"),
            latest[name].alias("new_value"),
        )
        for name in RAW_TEXT_COLUMNS
    ]
    return (
        explode_records_with_ids(pages)
        .groupBy("resource_id", "record_id")
        .agg(
            F.min(version).alias("first"),
            F.max(version).alias("latest"),
            F.count("record_id").alias("fetches"),
        )
        .filter(F.col("fetches") > 1)
        .select(
            "resource_id",
            "record_id",
            F.inline(F.array(*comparisons)),
            latest.fetched_at.alias("last_fetched_at"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def find_missing_id_ranges(pages: DataFrame) -> DataFrame:
    """Return, per resource, the id ranges between 1 and the reported total that no usable fetch contains."""
    ids = F.transform("records", lambda record: parse_json_integer(record["_id"]))
    fetches = materialize(
        decode_envelopes(pages, "struct<_id: variant>")
        .filter(F.col("outcome") == OUTCOME_OK)
        .select("resource_id", "total", ids.alias("ids"))
    )
    totals = fetches.groupBy("resource_id").agg(F.max("total").alias("total"))
    # Sentinel ids at 0 and the maximum bigint let leading and trailing missing ranges be detected as ordinary gaps.
    sentinels = totals.select("resource_id", F.lit([0, 2**63 - 1]).alias("ids"))
    received_ids = (
        fetches.drop("total")
        .unionByName(sentinels)
        .select("resource_id", F.explode("ids").alias("id"))
        .filter(F.col("id") >= 0)
    )
    last_missing = F.least("last", "total")
    return (
        join_groups(
            find_missing_ranges(received_ids, ["resource_id"], "id"),
            totals,
            ["resource_id"],
        )
        .filter(F.col("first") <= F.col("total"))
        .select(
            "resource_id",
            F.col("first").alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - F.col("first") + 1).alias("missing_count"),
        )
    )


def _declared_keys() -> Column:
    return F.lit(list(SOURCE_KEYS.values()))
