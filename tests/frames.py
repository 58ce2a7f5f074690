"""Helpers for building and collecting small test DataFrames."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.customers.star import Star
from tallyhouse.sources.schemas import SCHEMAS

_PARSERS_BY_TYPE = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id int, name string"``."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a source table DataFrame. Missing columns are null; dates, timestamps and decimals may be strings."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table for writing to a file. Accepts the same rows as ``table``."""
    return _to_arrow(SCHEMAS[table_name], rows)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count each row's occurrences, so comparisons respect duplicates and ignore order."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def make_date_dim_rows(start_date: date, end_date: date) -> list[dict]:
    """Build date dimension rows for an inclusive range, keyed by date ordinal."""
    days = [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]
    return [
        {"sk_date": day.toordinal(), "calendar_date": day, "year_week": f"{day:%G-W%V}"}
        for day in days
    ]


def make_sales_line(
    ticket: int,
    article: str,
    quantity: int,
    price: str | None,
    sold_at: str,
    **overrides,
) -> dict:
    """Build a sales line whose sale date and load time are derived from ``sold_at``."""
    line = {
        "ticket_number": ticket,
        "article": article,
        "quantity": quantity,
        "unit_price": price,
    }
    return {
        **line,
        "sale_date": sold_at[:10],
        "sale_datetime": sold_at,
        "loaded_at": sold_at,
        **overrides,
    }


def order(number: int, customer: int | None, day: str, **overrides) -> dict:
    """Build an order row for product 1, loaded on its order date."""
    foreign_keys = {
        "fk_customer": customer,
        "fk_product": 1,
        "fk_order_date": date.fromisoformat(day).toordinal(),
    }
    return {
        "order_number": number,
        "order_date": day,
        **foreign_keys,
        "loaded_at": day,
        **overrides,
    }


def conversion(number: int, customer: int, day: str, **overrides) -> dict:
    """Build a conversion row, loaded on its conversion date."""
    foreign_keys = {
        "fk_customer": customer,
        "fk_conversion_date": date.fromisoformat(day).toordinal(),
    }
    return {
        "conversion_id": number,
        "conversion_date": day,
        **foreign_keys,
        "loaded_at": day,
        **overrides,
    }


def make_star(
    spark: SparkSession, conversions: Sequence[dict] = (), orders: Sequence[dict] = ()
) -> Star:
    """Build a star schema with three products, dates from Dec 2022 to Mar 2023, and customer keys 1-9 (ids 101-109)."""
    return Star(
        conversions=table(spark, "fact_conversions", conversions),
        orders=table(spark, "fact_orders", orders),
        customers=table(
            spark,
            "dim_customer",
            [{"sk_customer": n, "customer_id": 100 + n} for n in range(1, 10)],
        ),
        products=table(
            spark,
            "dim_product",
            [{"sk_product": n, "product_name": f"Box {n}"} for n in (1, 2, 3)],
        ),
        dates=table(
            spark, "dim_date", make_date_dim_rows(date(2022, 12, 1), date(2023, 3, 31))
        ),
    )


def fetch(number: int, body: str | None, **overrides) -> dict:
    """Build a fetch row for the first two-record page of a resource. A higher ``number`` is a later fetch."""
    page = {"resource_id": "list", "page_offset": 0, "page_limit": 2}
    response = {
        "fetched_at": datetime(2023, 3, 1) + timedelta(minutes=number),
        "http_status": 200,
        "body": body,
    }
    return {"fetch_id": number, **page, **response, **overrides}


def make_page_body(records: Sequence, total: int | None = None) -> str:
    """Build a JSON response body in the disclosure API's format."""
    return json.dumps(
        {"help": "help", "result": {"records": list(records), "total": total}}
    )


def make_disclosure(record_id: int, **overrides: str | None) -> dict:
    """Build a raw disclosure API record for a fictional person."""
    person = {
        "Sector": "Schools",
        "Last Name": "Ash",
        "First Name": "Sam",
        "Employer": "Town",
        "Job title": "Clerk",
    }
    return {
        "_id": record_id,
        **person,
        "Salary": "$100,000.00",
        "Benefits": "$1,234.56",
        "Year": "2020",
        **overrides,
    }


def _to_arrow(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    def parse_value(name: str, value):
        parser = _PARSERS_BY_TYPE.get(schema[name].dataType.typeName())
        return parser(value) if parser and isinstance(value, str) else value

    typed_rows = [
        {name: parse_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))
