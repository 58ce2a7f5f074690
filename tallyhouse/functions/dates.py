"""Date and time expressions over wall-clock timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_period(timestamp: str, start: date, end: date) -> Column:
    """Check whether the timestamp is between ``start`` (inclusive) and ``end`` (exclusive).

    A range predicate can be pushed down to the data source, whereas ``year(timestamp) == 2022`` cannot.
    """
    column = F.col(timestamp)
    return (
        column.isNotNull()
        & (column >= timestamp_ntz_literal(start))
        & (column < timestamp_ntz_literal(end))
    )


def in_year(timestamp: str, year: int) -> Column:
    """Check whether the timestamp is in the given calendar year."""
    return in_period(timestamp, date(year, 1, 1), date(year + 1, 1, 1))


def in_month(timestamp: str, year: int, month: int) -> Column:
    """Check whether the timestamp is in the given calendar month."""
    return in_period(
        timestamp, date(year, month, 1), date(year + month // 12, month % 12 + 1, 1)
    )


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week using PostgreSQL numbering, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def day_start(timestamp: str) -> Column:
    """Truncate the timestamp to midnight."""
    return F.col(timestamp).cast("date").cast("timestamp_ntz")


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the hour. ``date_trunc`` would shift times in a daylight saving gap."""
    return F.timestamp_add("HOUR", F.hour(timestamp), day_start(timestamp))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a date or timestamp to exact wall-clock seconds since 1970-01-01."""
    return (timestamp.cast("timestamp_ntz") - timestamp_ntz_literal(_EPOCH)).cast(
        "decimal(20,6)"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert the output of ``to_epoch_seconds`` back to a timestamp, rounded down to a whole second."""
    return timestamp_ntz_literal(_EPOCH) + F.floor(seconds).cast("bigint").cast(
        "interval second"
    )
