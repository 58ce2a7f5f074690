"""The shop's star schema and the dimension joins that enrich facts with their customer and week."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.weeks import Calendar
from tallyhouse.sources.schemas import check_schema
from tallyhouse.sources.tables import read_table

_TABLES = {
    "conversions": "fact_conversions",
    "orders": "fact_orders",
    "customers": "dim_customer",
    "products": "dim_product",
    "dates": "dim_date",
}


@dataclass(frozen=True)
class Star:
    """Two fact tables and their three dimensions.

    A customer may have several surrogate keys, so facts are always grouped by ``customer_id``. Spark
    broadcasts the customer dimension when it is small enough. Otherwise the facts are shuffled, and
    adaptive query execution splits partitions skewed by high-volume accounts.
    """

    conversions: DataFrame
    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    dates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str, *, check: bool = False) -> "Star":
        """Read the five tables; see ``read_table``."""
        return cls(
            **{
                field: read_table(spark, source, table, check=check)
                for field, table in _TABLES.items()
            }
        )

    def checked(self) -> "Star":
        """Return the same tables after validating each against its declared schema."""
        return Star(
            **{
                field: check_schema(getattr(self, field), table)
                for field, table in _TABLES.items()
            }
        )

    def around(self, orders: DataFrame) -> "Star":
        """Return a copy with the same dimensions, the given orders (such as a micro-batch) and no conversions."""
        return replace(self, orders=orders, conversions=self.conversions.limit(0))

    def with_customer(
        self, facts: DataFrame, *attributes: str, how: str = "inner"
    ) -> DataFrame:
        """Add ``customer_id`` and any requested attributes from the customer dimension."""
        customers = self.customers.select(
            F.col("sk_customer").alias("fk_customer"), "customer_id", *attributes
        )
        return facts.join(customers, "fk_customer", how)

    def with_product(self, orders: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``sk_product`` and ``product_name``."""
        return orders.join(
            self.products.withColumn("fk_product", F.col("sk_product")),
            "fk_product",
            how,
        )

    def resolved_orders(
        self, calendar: Calendar | None = None, how: str = "inner"
    ) -> DataFrame:
        """Return orders with ``customer_id`` and the date dimension columns, extended by ``calendar`` if given.

        An inner join drops the orders whose customer or date is unknown.
        """
        with_dates = self._with_day(self.orders, "fk_order_date", calendar, how)
        return self.with_customer(with_dates, how=how)

    def resolved_conversions(
        self, calendar: Calendar | None = None, how: str = "inner"
    ) -> DataFrame:
        """Return conversions with ``customer_id``, the customer's names and the date dimension columns."""
        with_dates = self._with_day(
            self.conversions, "fk_conversion_date", calendar, how
        )
        return self.with_customer(with_dates, "first_name", "last_name", how=how)

    def weekly_spend(self, calendar: Calendar) -> DataFrame:
        """Aggregate order row counts and ``revenue`` by customer and reported week, so even the
        highest-volume account has at most one row per week."""
        grouped = (
            self.resolved_orders(calendar)
            .filter("reported")
            .groupBy("customer_id", "week_no")
        )
        return grouped.agg(
            F.count("*").alias("order_rows"), F.sum("price_paid").alias("revenue")
        )

    def _with_day(
        self, facts: DataFrame, date_key: str, calendar: Calendar | None, how: str
    ) -> DataFrame:
        dates = calendar.days if calendar else self.dates
        return facts.join(dates.withColumnRenamed("sk_date", date_key), date_key, how)


def conversion_sort_key() -> Column:
    """Return a chronological sort key for resolved conversions: week, then date (nulls last), then id."""
    return F.struct(
        "year_week",
        F.col("conversion_date").isNull(),
        "conversion_date",
        "conversion_id",
    )
