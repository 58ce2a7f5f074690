"""Input table schemas and schema validation."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_KEY = LongType()
_INT = IntegerType()
_TEXT = StringType()
_PRICE = DecimalType(12, 2)
_DATE = DateType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "bakery_sales": _table(
        ticket_number=_KEY,
        article=_TEXT,
        quantity=_INT,
        unit_price=_PRICE,
        sale_date=_DATE,
        sale_datetime=_TIME,
        loaded_at=_TIME,
    ),
    "fact_orders": _table(
        order_number=_KEY,
        order_date=_DATE,
        fk_customer=_KEY,
        fk_product=_KEY,
        fk_order_date=_KEY,
        unit_price=_PRICE,
        discount=_PRICE,
        price_paid=_PRICE,
        loaded_at=_TIME,
    ),
    "fact_conversions": _table(
        conversion_id=_KEY,
        conversion_date=_DATE,
        conversion_type=_TEXT,
        conversion_channel=_TEXT,
        order_number=_KEY,
        fk_customer=_KEY,
        fk_conversion_date=_KEY,
        loaded_at=_TIME,
    ),
    "dim_customer": _table(
        sk_customer=_KEY, customer_id=_KEY, first_name=_TEXT, last_name=_TEXT
    ),
    "dim_product": _table(sk_product=_KEY, product_name=_TEXT),
    "dim_date": _table(sk_date=_KEY, calendar_date=_DATE, year_week=_TEXT),
    "salary_pages": _table(
        fetch_id=_KEY,
        resource_id=_TEXT,
        page_offset=_KEY,
        page_limit=_INT,
        fetched_at=_TIME,
        http_status=_INT,
        body=_TEXT,
    ),
    "salary_records": _table(
        record_id=_KEY,
        sector=_TEXT,
        last_name=_TEXT,
        first_name=_TEXT,
        salary=_TEXT,
        benefits=_TEXT,
        employer=_TEXT,
        job_title=_TEXT,
        pay_year=_TEXT,
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from the input or has the wrong type."""


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, or raise ``SchemaError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
    return df.select(*SCHEMAS[table].names)


def cast_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared SQL types. An invalid value fails the job when it is evaluated.

    Unlike a plain cast, this enforces the length of ``varchar(n)`` and fails even with ANSI mode disabled.
    """
    return df.select(
        *[
            _cast_or_raise(df[name], name, sql_type).alias(name)
            for name, sql_type in column_types.items()
        ]
    )


def parse_varchar_length(sql_type: str) -> int | None:
    """Return the length ``n`` of ``varchar(n)``, or None for any other type."""
    varchar_match = re.fullmatch(r"varchar\((\d+)\)", sql_type, re.IGNORECASE)
    return int(varchar_match.group(1)) if varchar_match else None


def _cast_or_raise(value: Column, name: str, sql_type: str) -> Column:
    if max_length := parse_varchar_length(sql_type):
        cast_value = value.cast("string")
        is_invalid = F.length(cast_value) > max_length
    else:
        cast_value = value.try_cast(sql_type)
        is_invalid = value.isNotNull() & cast_value.isNull()
    message = F.concat(F.lit(f"{name} does not fit {sql_type}: "), value.cast("string"))
    return F.when(is_invalid, F.raise_error(message)).otherwise(cast_value)
