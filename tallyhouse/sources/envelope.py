"""Decode response envelopes from a paginated JSON API.

A response is ``{"help": text, "result": {"records": [...], "total": total record count}}``. Bodies are
parsed as variants rather than with ``from_json`` because the variant parser is strict, distinguishes
``7`` from ``"7"``, and lets an invalid record become null without discarding the rest of its page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.shaping import with_columns_evaluated_once

OUTCOME_OK = "ok"

# Record type for callers that only need a count: JSON objects cannot be cast to it and become null.
SKIP_RECORDS_TYPE = "boolean"

# Record type that accepts arbitrary keys and reads their values as strings.
MAP_RECORD_TYPE = "map<string, string>"

_END_SENTINEL = "end of the response body"
_ALLOW_DUPLICATE_KEYS_CONFIG = "spark.sql.variant.allowDuplicateKeys"

# The parser preserves a number's value but not its notation, so 1e3 would read as 1000. This pattern skips
# strings and plain integers, which parse losslessly, and matches the next remaining number for quoting.
_SKIP_PATTERN = r'[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9][0-9]{0,36})(?![0-9.eE])'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_LOSSY_NUMBER_PATTERN = (
    rf"\G((?:{_SKIP_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*[,\]}}])"
)


def parse_json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer. Strings and fractional numbers return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def decode_envelopes(
    pages: DataFrame, record_type: str = SKIP_RECORDS_TYPE, *, as_written: bool = False
) -> DataFrame:
    """Parse each page's ``body`` once and add ``outcome``, ``help``, ``total`` and ``records`` columns.

    The outcome is ``empty``, ``malformed`` (not a single JSON object), ``no_records`` or ``ok``. Only
    ``ok`` pages have records. Keys are matched exactly, and elements that cannot be cast to ``record_type``
    become null. With ``as_written``, numbers read as strings keep their original notation.

    Duplicate keys resolve to the last value. Spark only supports this through a session-level config,
    which this function enables as a side effect.
    """
    pages.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONFIG, "true")
    body, parsed = F.col("body"), F.col("_parsed")

    def get_field(path: str, data_type: str) -> Column:
        return F.try_variant_get(parsed, f"$[0].{path}", data_type)

    json_text = (
        F.regexp_replace(body, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')
        if as_written
        else body
    )
    # The parser stops after the first value. Wrap the body in an array with a sentinel to detect trailing garbage.
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_object = body.rlike(r"\A\s*\{") & (
        F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
    )
    records = get_field("result.records", f"array<{record_type}>")
    outcome = (
        F.when(body.isNull() | (body == ""), "empty")
        .when(parsed.isNull(), "malformed")
        .when(F.col("_records").isNull(), "no_records")
        .otherwise(OUTCOME_OK)
    )
    parsed_pages = (
        pages.withColumn("_parsed", wrapped_json)
        .withColumn("_parsed", F.when(is_single_object, parsed))
        .withColumn("_records", records)
    )
    envelope_columns = {
        "outcome": outcome,
        "help": get_field("help", "string"),
        "total": parse_json_integer(get_field("result.total", "variant")),
        "records": F.col("_records"),
    }
    return with_columns_evaluated_once(parsed_pages, envelope_columns).drop(
        "_parsed", "_records"
    )
