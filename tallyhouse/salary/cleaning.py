"""Parse raw disclosure strings into typed values and validate them against the target schema.

Blank strings are allowed and treated as missing. Any other unparseable value in a numeric field is invalid.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_quotient
from tallyhouse.functions.text import (
    is_blank,
    parse_amount,
    parse_whole_number,
    strip_currency,
)
from tallyhouse.plans.shaping import with_columns_evaluated_once
from tallyhouse.salary.fields import (
    AMOUNT_COLUMNS,
    MAX_TEXT_LENGTH,
    SOURCE_KEYS,
    TARGET_TYPES,
    TEXT_COLUMNS,
)

_PARSERS = {
    "record_id": lambda text: parse_whole_number(text).cast("bigint"),
    "salary": parse_amount,
    "benefits": parse_amount,
    "pay_year": parse_whole_number,
}


class _ValidationRule(NamedTuple):
    column: str
    violation: str
    is_broken: Column


def parse_numbers(records: DataFrame) -> DataFrame:
    """Parse any id, amount and year columns that are still strings. Unparseable values become null."""
    columns = _get_unparsed_numeric_columns(records)
    parsed_df = with_columns_evaluated_once(
        records, {f"_{name}": _PARSERS[name](name) for name in columns}
    )
    return parsed_df.withColumns({name: F.col(f"_{name}") for name in columns}).select(
        *records.columns
    )


def clean(records: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse numeric columns and add ``is_valid``, which is false for rows with an unparseable number.

    With ``strict``, an unparseable number fails the job instead, regardless of the columns selected downstream.
    """
    has_bad_number = reduce(
        or_, [_is_bad_number(name) for name in _get_unparsed_numeric_columns(records)]
    )
    cleaned_df = parse_numbers(_with_raw_struct(records))
    if strict:
        error_message = F.concat(F.lit("bad number text in "), F.to_json("raw"))
        cleaned_df = cleaned_df.filter(
            F.assert_true(~has_bad_number, error_message).isNull()
        )
    return cleaned_df.withColumn("is_valid", ~has_bad_number).drop("raw")


def with_award_percentage(parsed_df: DataFrame) -> DataFrame:
    """Add benefits as a percentage of salary, rounded half to even to three decimal places.

    The result is null if either amount is missing, the salary is zero, or the value overflows the target type.
    """
    percentage = rounded_quotient(F.col("benefits") * 100, "salary", 3, half_even=True)
    return with_columns_evaluated_once(
        parsed_df,
        {"award_percentage": percentage.try_cast(TARGET_TYPES["award_percentage"])},
    )


def validate(records: DataFrame) -> DataFrame:
    """Convert records to the target types, adding the ``raw`` fields and a rejection ``reason``.

    The reason has the form ``job_title: too_long; salary: bad_number`` and is null for valid records.
    """
    messages = [
        F.when(rule.is_broken, f"{rule.column}: {rule.violation}")
        for rule in _build_validation_rules(records)
    ]
    typed_df = with_award_percentage(parse_numbers(_with_raw_struct(records)))
    return with_columns_evaluated_once(
        typed_df, {"reason": F.nullif(F.concat_ws("; ", *messages), F.lit(""))}
    )


def find_schema_violations(records: DataFrame) -> DataFrame:
    """Return the values that violate the target schema, one row per record and column."""
    invalid_df = validate(records).filter(F.col("reason").isNotNull())
    return invalid_df.select(
        "record_id", F.inline(build_violations_array(records))
    ).distinct()


def build_violations_array(records: DataFrame) -> Column:
    """Build an array of ``(column_name, violation, raw_value)`` structs to evaluate on ``validate(records)``."""

    def build_violation(rule: _ValidationRule) -> Column:
        raw_value = (
            F.col("raw")[rule.column]
            if rule.column in SOURCE_KEYS
            else F.lit(None).cast("string")
        )
        labels = F.lit(rule.column).alias("column_name"), F.lit(rule.violation).alias(
            "violation"
        )
        return F.when(rule.is_broken, F.struct(*labels, raw_value.alias("raw_value")))

    return F.array_compact(
        F.array(*map(build_violation, _build_validation_rules(records)))
    )


def _build_validation_rules(records: DataFrame) -> list[_ValidationRule]:
    """Build the target schema's validation rules for raw records, to be evaluated after parsing."""
    expects_percentage = F.col("benefits").isNotNull() & (F.col("salary") != 0)
    return [
        *[
            _ValidationRule(name, "too_long", F.length(name) > MAX_TEXT_LENGTH)
            for name in TEXT_COLUMNS
        ],
        *[
            _ValidationRule(name, "bad_number", _is_bad_number(name))
            for name in _get_unparsed_numeric_columns(records)
        ],
        _ValidationRule(
            "award_percentage",
            "overflow",
            expects_percentage & F.col("award_percentage").isNull(),
        ),
    ]


def _get_unparsed_numeric_columns(records: DataFrame) -> list[str]:
    return [
        name
        for name, data_type in records.dtypes
        if name in _PARSERS and data_type == "string"
    ]


def _with_raw_struct(records: DataFrame) -> DataFrame:
    return records.withColumn("raw", F.struct(*SOURCE_KEYS))


def _is_bad_number(name: str) -> Column:
    raw_value = F.col("raw")[name]
    return F.col(name).isNull() & ~is_blank(
        strip_currency(raw_value) if name in AMOUNT_COLUMNS else raw_value
    )
