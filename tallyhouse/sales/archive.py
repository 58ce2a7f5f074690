"""Archive of all line items, partitioned by month so that a monthly report reads only one partition."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sales.lines import MONTH_COLUMNS, total_revenue
from tallyhouse.sources.loads import LoadWindow
from tallyhouse.sources.schemas import check_schema
from tallyhouse.sources.stored import StoredTable, partition_by_month


class MonthlyArchive:
    """Sales archive stored at ``location``. Lines with a null sale time go to a separate partition."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = StoredTable(
            spark, location, slice_by=partition_by_month("sale_datetime")
        )

    def add(self, sales: DataFrame, until: datetime | None = None) -> None:
        """Append lines that arrived since the last load to their sale month's partition, however late they are.

        The arrival-time watermark is committed with the data, so a rerun or restart appends no line twice.
        """
        sales = check_schema(sales, "bakery_sales")
        load_window = LoadWindow.after(self._table.progress(), until, sales)
        if not load_window.is_empty:
            self._table.append(load_window.new_rows(sales), load_window.progress())

    def merge_files(self, max_loads: int = 1) -> None:
        """Compact each month partition that has files from more than ``max_loads`` loads."""
        self._table.compact(max_loads)

    def lines(self) -> DataFrame:
        """Return all lines with ``sale_year`` and ``sale_month``, which reports use for partition pruning."""
        first_day = F.col("first_day").try_cast("date")
        month_columns = dict(
            zip(MONTH_COLUMNS, (F.year(first_day), F.month(first_day)))
        )
        return (
            self._table.read_with_slice("first_day")
            .withColumns(month_columns)
            .drop("first_day")
        )

    def control_totals(self) -> DataFrame:
        """Return monthly control totals for reconciliation with the point-of-sale system."""
        return (
            self.lines()
            .groupBy(*MONTH_COLUMNS)
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct("ticket_number").alias("tickets"),
                F.sum("quantity").alias("units"),
                total_revenue().alias("revenue"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
