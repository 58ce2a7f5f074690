"""Load a growing table incrementally by ingestion timestamp or sequence number."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal

ARRIVAL_COLUMN = "loaded_at"
_WATERMARK_KEY = "loaded_through"


@dataclass(frozen=True)
class LoadWindow:
    """The ingestion time range of one incremental load, from ``reached`` (exclusive) to ``through`` (inclusive)."""

    reached: datetime | None
    through: datetime

    @classmethod
    def after(
        cls, progress: dict, until: datetime | None, *tables: DataFrame
    ) -> "LoadWindow":
        """Create the window from the stored watermark to ``until`` (exclusive). The watermark never decreases.

        Without ``until``, the window includes the latest row in ``tables``. Pass ``until`` if the loader
        may still be writing rows with that latest timestamp.
        """
        watermark = (
            datetime.fromisoformat(progress[_WATERMARK_KEY])
            if _WATERMARK_KEY in progress
            else None
        )
        if until is None:
            arrival_times = reduce(
                DataFrame.union, [table.select(ARRIVAL_COLUMN) for table in tables]
            )
            window_end = (
                arrival_times.agg(F.max(ARRIVAL_COLUMN)).first()[0] or datetime.min
            )
        else:
            window_end = until - timedelta(microseconds=1)
        return cls(watermark, max(window_end, watermark or window_end))

    @property
    def is_empty(self) -> bool:
        """Whether the window has zero length, as when a refresh is rerun."""
        return self.reached == self.through

    def new_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows ingested within the window."""
        return self.known_rows(df).filter(self.is_new())

    def known_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows ingested at or before the end of the window."""
        return df.filter(F.col(ARRIVAL_COLUMN) <= timestamp_ntz_literal(self.through))

    def is_new(self) -> Column:
        """Return a predicate matching rows after the previous watermark, or all rows if there is none."""
        return (
            F.col(ARRIVAL_COLUMN) > timestamp_ntz_literal(self.reached)
            if self.reached
            else F.lit(True)
        )

    def progress(self) -> dict:
        """Return the watermark metadata to store with a table once the window is processed."""
        return {_WATERMARK_KEY: self.through.isoformat()}


def split_into_loads(
    df: DataFrame, arrival_column: str = ARRIVAL_COLUMN, num_loads: int = 3
) -> list[DataFrame]:
    """Split a backlog into equal-width ranges of a non-null arrival column, allowing predicate pushdown."""
    batches, remaining_df = [], df
    for boundary in _compute_load_boundaries(df, arrival_column, num_loads):
        batches.append(remaining_df.filter(F.col(arrival_column) < boundary))
        remaining_df = df.filter(F.col(arrival_column) >= boundary)
    return [*batches, remaining_df]


def _compute_load_boundaries(
    df: DataFrame, arrival_column: str, num_loads: int
) -> list[Column]:
    min_arrival, max_arrival = df.agg(
        F.min(arrival_column), F.max(arrival_column)
    ).first()
    boundaries = (
        []
        if min_arrival is None
        else [
            min_arrival + (max_arrival - min_arrival) * i // num_loads
            for i in range(1, num_loads)
        ]
    )
    return [
        F.lit(str(boundary)).cast(df.schema[arrival_column].dataType)
        for boundary in boundaries
    ]
