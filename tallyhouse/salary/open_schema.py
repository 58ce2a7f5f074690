"""Build a table from fetched records, inferring the schema from their keys.

Each key becomes a string column. Column names are case-insensitive in Spark and most databases, so when
keys such as ``Job title`` and ``Job Title`` collide, the less frequent or later one gets a numeric
suffix. The source key is always stored in the column metadata.
"""

from collections.abc import Iterable, Mapping
from itertools import chain, count
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.envelope import MAP_RECORD_TYPE, OUTCOME_OK, decode_envelopes
from tallyhouse.sources.schemas import check_schema
from tallyhouse.sources.stored import StoredTable

# Each key becomes a column, so fail rather than grow the schema unboundedly if the API puts data in its keys.
MAX_COLUMNS = 2000

_LINEAGE_COLUMNS = ("fetch_id", "record_position")
_SOURCE_KEY_FIELD = "source_key"
_WATERMARK_KEY = "fetched_through"


def tabulate_records(pages: DataFrame) -> DataFrame:
    """Return one row per JSON object in the usable fetches, with lineage columns and one column per distinct key.

    Strings, numbers and booleans keep their source text. Nested values are serialized as JSON.
    """
    return _expand_keys_to_columns(_explode_elements(pages), {})


def load_records(pages: DataFrame, output_path: str) -> DataFrame:
    """Append a batch of fetches to ``output_path/records`` in ``tabulate_records`` format and return the table.

    New keys add columns, which are null in existing rows; no stored file is rewritten. Unusable fetches
    and non-object elements go to ``output_path/quarantine``. Batches must arrive in ``fetch_id`` order.
    Each table tracks its own watermark, so repeated or restarted loads are idempotent.
    """
    pages = check_schema(pages, "salary_pages")
    elements = materialize(_explode_elements(pages))
    max_fetch_id = pages.agg(F.max("fetch_id")).first()[0]
    quarantine, target = (
        StoredTable(pages.sparkSession, f"{output_path}/{name}")
        for name in ("quarantine", "records")
    )
    _append_new_fetches(
        quarantine,
        elements.filter(F.col("reason").isNotNull()).drop("record"),
        max_fetch_id,
    )
    _append_new_fetches(
        target,
        _expand_keys_to_columns(
            elements, get_key_column_mapping(target.read()) if target.exists() else {}
        ),
        max_fetch_id,
    )
    return target.read()


def get_key_column_mapping(df: DataFrame) -> dict[str, str]:
    """Return the mapping from source key to column name."""
    return {
        field.metadata[_SOURCE_KEY_FIELD]: field.name
        for field in df.schema
        if _SOURCE_KEY_FIELD in field.metadata
    }


def unpivot_records(df: DataFrame) -> DataFrame:
    """Unpivot to one row per record and source key (``field_name``), including null values."""
    field_map = F.create_map(
        *[
            expr
            for key, name in get_key_column_mapping(df).items()
            for expr in (F.lit(key), named(name))
        ]
    )
    return df.select(
        *_LINEAGE_COLUMNS,
        F.explode(field_map.cast(MAP_RECORD_TYPE)).alias("field_name", "field_value"),
    )


def _explode_elements(pages: DataFrame) -> DataFrame:
    """Return one row per array element (as a ``record`` map) or unusable fetch. ``reason`` is null for objects."""

    def select_value(_: Column, raw_value: Column, parsed_value: Column) -> Column:
        # Use the parsed form of nested values: the quotes that preserve number formatting would make them strings.
        return F.when(
            parsed_value.startswith("[") | parsed_value.startswith("{"), parsed_value
        ).otherwise(raw_value)

    parsed_df = decode_envelopes(pages, MAP_RECORD_TYPE).select(
        "fetch_id", "body", F.col("records").alias("parsed")
    )
    records = F.zip_with(
        "records",
        "parsed",
        lambda raw, parsed: F.map_zip_with(raw, parsed, select_value),
    )
    is_usable = F.col("outcome") == OUTCOME_OK
    reason = F.when(~is_usable, F.col("outcome")).when(
        F.col("record").isNull(), "not_an_object"
    )
    return (
        decode_envelopes(parsed_df, MAP_RECORD_TYPE, as_written=True)
        .filter(~is_usable | (F.size("records") > 0))
        .select(
            "fetch_id",
            "outcome",
            F.posexplode_outer(records).alias("position", "record"),
        )
        .select(
            "fetch_id",
            (F.col("position") + 1).alias("record_position"),
            "record",
            reason.alias("reason"),
        )
    )


def _expand_keys_to_columns(
    elements: DataFrame, existing_mapping: Mapping[str, str]
) -> DataFrame:
    valid_df = elements.filter(F.col("reason").isNull())
    key_counts = (
        valid_df.select(F.explode("record"))
        .groupBy("key")
        .agg(F.count("value").alias("values"))
    )
    keys = [
        row.key
        for row in key_counts.orderBy(F.desc("values"), "key").take(MAX_COLUMNS + 1)
    ]
    if len({*keys, *existing_mapping}) > MAX_COLUMNS:
        raise ValueError(f"the records have more than {MAX_COLUMNS} different keys")
    key_name_pairs = sorted(
        _assign_column_names(existing_mapping, keys).items(), key=itemgetter(1)
    )
    columns = [
        F.col("record")[key].alias(name, metadata={_SOURCE_KEY_FIELD: key})
        for key, name in key_name_pairs
    ]
    return valid_df.select(*_LINEAGE_COLUMNS, *columns)


def _assign_column_names(
    existing_mapping: Mapping[str, str], keys: Iterable[str]
) -> dict[str, str]:
    """Map new keys to column names, adding a numeric suffix to empty names and case-insensitive collisions."""
    mapping = dict(existing_mapping)
    used_names = {"", *_LINEAGE_COLUMNS, *map(str.casefold, existing_mapping.values())}
    for key in (key for key in keys if key not in existing_mapping):
        candidates = chain([key], (f"{key}_{suffix}" for suffix in count(2)))
        mapping[key] = next(
            name for name in candidates if name.casefold() not in used_names
        )
        used_names.add(mapping[key].casefold())
    return mapping


def _append_new_fetches(
    table: StoredTable, df: DataFrame, max_fetch_id: int | None
) -> None:
    watermark = table.progress().get(_WATERMARK_KEY)
    if watermark is None:
        table.append(df, {_WATERMARK_KEY: max_fetch_id})
    elif max_fetch_id is not None and max_fetch_id > watermark:
        table.append(
            df.filter(F.col("fetch_id") > watermark), {_WATERMARK_KEY: max_fetch_id}
        )
