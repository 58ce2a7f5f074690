"""Sequential week numbers for a date dimension, so that week ranges become integer ranges.

Week labels are only compared as strings, so any format and 53-week years are supported. Numbering lets
an interval be expanded by generating its weeks instead of range joining it to every week.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels are embedded in query plans, so their count is capped. This is nearly four centuries.
MAX_WEEKS = 20_000
# Larger dimensions get no broadcast hint, leaving the join strategy to Spark.
_MAX_BROADCAST_DAYS = 7 * MAX_WEEKS

_NUMBERING = pa.schema(
    {"year_week": pa.string(), "week_no": pa.int32(), "reported": pa.bool_()}
)


@dataclass(frozen=True)
class Calendar:
    """A date dimension's reported ``weeks``, numbered from 0 in lexicographic order, and its ``days``.

    ``days`` is the dimension plus ``reported`` and ``week_no``. An unreported week takes the number
    of the next reported week, or ``len(weeks)`` if there is none.
    """

    weeks: tuple[str, ...]
    days: DataFrame

    @classmethod
    def until(cls, dates_df: DataFrame, as_of: date | None = None) -> "Calendar":
        """Build a calendar that reports the weeks starting on or before ``as_of``, which defaults to today."""
        has_started = F.min("calendar_date") <= (as_of or date.today())
        weeks_df = dates_df.groupBy("year_week").agg(
            F.count("*").alias("days"), has_started.alias("reported")
        )
        week_rows = weeks_df.orderBy("year_week").take(MAX_WEEKS + 1)
        if len(week_rows) > MAX_WEEKS:
            raise ValueError(
                f"the date dimension has more than {MAX_WEEKS} week labels"
            )
        weeks = tuple(week.year_week for week in week_rows if week.reported)
        numbered_weeks = [
            {**week.asDict(), "week_no": bisect_left(weeks, week.year_week)}
            for week in week_rows
        ]
        lookup_df = dates_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(numbered_weeks, _NUMBERING)
        )
        days_df = dates_df.join(F.broadcast(lookup_df), "year_week")
        return cls(
            weeks,
            (
                F.broadcast(days_df)
                if sum(week.days for week in week_rows) <= _MAX_BROADCAST_DAYS
                else days_df
            ),
        )

    @classmethod
    def whole(cls, dates_df: DataFrame) -> "Calendar":
        """Build a calendar that reports every week of the dimension."""
        return cls.until(dates_df, date.max)

    @property
    def last_week_no(self) -> int:
        """Number of the last reported week; -1 if there is none."""
        return len(self.weeks) - 1

    def label(self, week_no: Column | str) -> Column:
        """Return the label for a reported week number, or null for any other number."""
        # Use a single JSON literal, since ``lit`` on a list makes one JVM call per week.
        labels = F.from_json(F.lit(json.dumps(self.weeks)), "array<string>")
        return F.get(labels, week_no)
