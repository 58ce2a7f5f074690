"""The persisted lifecycle table, refreshed incrementally using merge-on-read.

A new conversion changes every week of the previous conversion's period, so nearly every file has a changed
row regardless of partitioning. A refresh therefore never rewrites files. It appends the new and
recomputed rows as the next *revision*, and records in a small side table the week from which each
affected customer's older rows are *retracted*. Readers filter out those rows until ``compact`` removes them.
"""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.customers.star import Star
from tallyhouse.customers.weekly_view import (
    sort_week_ranges,
    build_week_ranges,
    explode_week_ranges,
)
from tallyhouse.functions.numbers import MONEY_TYPE, zero_if_null
from tallyhouse.operators.intervals import expand_range
from tallyhouse.operators.joins import join_groups, bloom_filter_rows
from tallyhouse.operators.weeks import Calendar
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    measure_size_bytes,
)
from tallyhouse.sources.loads import LoadWindow
from tallyhouse.sources.stored import StoredTable

_WEEK_ROW_KEY = ["customer_id", "order_week", "week_counter"]
_ROWS_PER_TASK = 1 << 19
# Spark sizes read partitions by bytes. Inactive weeks compress so well that large files would leave cores idle.
_ROWS_PER_FILE = 1 << 17


class LifecycleTable:
    """The lifecycle table stored at ``location``, along with its as-of date and load-time watermark.

    Only fact changes are tracked. A changed or late-arriving dimension row requires a full ``build``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    ):
        self._rows = StoredTable(spark, location, rows_per_file=_ROWS_PER_FILE)
        self._retractions = StoredTable(
            spark, f"{location}/retractions", slice_by=F.col("retracted_by")
        )
        self._broadcast_limit_bytes = broadcast_limit_bytes

    def build(
        self, star: Star, as_of: date | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Rebuild the table from the facts loaded before ``until`` and return its rows in sorted order.

        The files are sorted too, but Spark does not guarantee read order. To avoid re-sorting the table,
        the result sorts and explodes the same materialized week ranges that the table was written from.
        """
        star = star.checked()
        as_of = as_of or date.today()
        window = LoadWindow.after({}, until, star.orders, star.conversions)
        calendar = Calendar.until(star.dates, as_of)
        week_ranges = materialize(
            build_week_ranges(_filter_arrived_facts(star, window), calendar)
        )
        rows = explode_week_ranges(
            sort_week_ranges(week_ranges, _ROWS_PER_TASK), calendar
        )
        self._rows.replace(
            rows, _build_checkpoint(window, as_of, revision=0, retracting=[])
        )
        return rows

    def refresh(
        self, star: Star, as_of: date | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Update the table to ``as_of`` with the facts loaded before ``until`` and return the result of ``read``.

        Only customers affected by new facts are recomputed, starting at the earliest week that could change.
        The rest are forward-filled through the new weeks. If the table does not exist, all rows are new.
        A refresh with nothing to process is a no-op, so it is safe to rerun or restart.
        """
        star = star.checked()
        as_of = as_of or date.today()
        checkpoint = self._rows.progress()
        window = LoadWindow.after(checkpoint, until, star.orders, star.conversions)
        if window.is_empty and checkpoint["as_of"] == as_of.isoformat():
            return self.read()
        star, calendar = _filter_arrived_facts(star, window), Calendar.until(
            star.dates, as_of
        )
        revision = checkpoint.get("revision", 0) + 1
        if checkpoint:
            prev_calendar = Calendar.until(
                star.dates, date.fromisoformat(checkpoint["as_of"])
            )
            rows, retractions = _compute_changes(
                self.read().drop("changed"), star, window, prev_calendar, calendar
            )
            # Retractions take effect only once the main table's commit references their revision.
            self._retractions.replace_slices(
                {str(revision)}, retractions.withColumn("retracted_by", F.lit(revision))
            )
            write = self._rows.append
            retracting = [*checkpoint["retracting"], str(revision)]
        else:
            rows = explode_week_ranges(
                build_week_ranges(star, calendar), calendar
            ).withColumn("changed", F.lit(True))
            write, retracting = self._rows.replace, []
        write(
            rows.withColumn("revision", F.lit(revision)),
            _build_checkpoint(window, as_of, revision, retracting),
        )
        return self.read()

    def read(self) -> DataFrame:
        """Return the current rows. ``changed`` flags those inserted or updated by the last non-no-op refresh."""
        rows = self._current_rows()
        revision = self._rows.progress()["revision"]
        is_changed = (
            F.col("revision").eqNullSafe(revision) & F.col("changed")
            if revision
            else F.lit(False)
        )
        return rows.withColumn("changed", is_changed).drop("revision")

    def compact(self) -> None:
        """Rewrite the table without its retracted rows, so that any Parquet reader sees only current rows."""
        if (checkpoint := self._rows.progress())["retracting"]:
            self._rows.replace(self._current_rows(), {**checkpoint, "retracting": []})

    def _current_rows(self) -> DataFrame:
        rows = self._rows.read()
        revisions = self._rows.progress()["retracting"]
        if not revisions:
            return rows
        retractions = self._retractions.read(revisions)
        tombstones = retractions.withColumnRenamed("customer_id", "retracted_id")
        is_retracted = (
            (F.col("customer_id") == F.col("retracted_id"))
            & (F.col("order_week") >= F.col("since_week"))
            & (zero_if_null("revision") < F.col("retracted_by"))
        )
        if measure_size_bytes(tombstones) <= self._broadcast_limit_bytes:
            return rows.join(F.broadcast(tombstones), is_retracted, "anti")
        candidates, others = (
            bloom_filter_rows(rows, retractions, ["customer_id"], how)
            for how in ("semi", "anti")
        )
        return others.union(candidates.join(tombstones, is_retracted, "anti"))


def _filter_arrived_facts(star: Star, window: LoadWindow) -> Star:
    return replace(
        star,
        orders=window.known_rows(star.orders),
        conversions=window.known_rows(star.conversions),
    )


def _build_checkpoint(
    window: LoadWindow, as_of: date, revision: int, retracting: list[str]
) -> dict:
    return {
        **window.progress(),
        "as_of": as_of.isoformat(),
        "revision": revision,
        "retracting": retracting,
    }


def _compute_changes(
    existing: DataFrame,
    star: Star,
    window: LoadWindow,
    prev_calendar: Calendar,
    calendar: Calendar,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to append and the ``(customer_id, since_week)`` retractions.

    Existing rows are filtered at scan time to the last week and to customers with retractions.
    """
    affected = broadcast_if_small(
        materialize(_find_affected_customers(star, window, prev_calendar, calendar))
    )
    retractions = affected.select(
        "customer_id", prev_calendar.label("since_no").alias("since_week")
    ).dropna()
    recomputed = explode_week_ranges(
        build_week_ranges(star, calendar, affected), calendar
    )
    row_values = F.struct(*recomputed.drop(*_WEEK_ROW_KEY).columns)
    outdated = (
        bloom_filter_rows(existing, retractions, ["customer_id"])
        .join(retractions, "customer_id")
        .filter(F.col("order_week") >= F.col("since_week"))
        .select(*_WEEK_ROW_KEY, row_values.alias("before"))
    )
    recomputed = recomputed.join(outdated, _WEEK_ROW_KEY, "left").select(
        *recomputed.columns, (~row_values.eqNullSafe(F.col("before"))).alias("changed")
    )
    last_week = existing.filter(
        F.col("order_week").isin(*prev_calendar.weeks[-1:])
    ).join(affected, "customer_id", "anti")
    return (
        recomputed.unionByName(
            _forward_fill_inactive_weeks(
                materialize(last_week), prev_calendar, calendar
            )
        ),
        retractions,
    )


def _find_affected_customers(
    star: Star, window: LoadWindow, prev_calendar: Calendar, calendar: Calendar
) -> DataFrame:
    """Return ``(customer_id, since_no)``: the customers to recompute rather than forward-fill, and from which week."""
    week_zero = F.lit(0).alias("week_no")
    if calendar.weeks[: len(prev_calendar.weeks)] != prev_calendar.weeks:
        changes = star.customers.select("customer_id", week_zero)
    else:
        is_new = window.is_new() | F.col("week_no").between(
            prev_calendar.last_week_no + 1, calendar.last_week_no
        )
        conversions = star.resolved_conversions(calendar)
        new_order_numbers = (
            window.new_rows(star.orders).select("order_number").distinct()
        )
        with_new_order = join_groups(
            conversions, new_order_numbers, ["order_number"], "semi"
        )
        new_orders = (
            star.resolved_orders(calendar)
            .filter(F.col("reported") & is_new)
            .select("customer_id", "week_no")
        )
        changes = new_orders.union(
            conversions.filter(is_new)
            .union(with_new_order)
            .select("customer_id", week_zero)
        )
    first_new_week = F.lit(prev_calendar.last_week_no + 1)
    return changes.groupBy("customer_id").agg(
        F.least(F.min("week_no"), first_new_week).alias("since_no")
    )


def _forward_fill_inactive_weeks(
    last_week: DataFrame, prev_calendar: Calendar, calendar: Calendar
) -> DataFrame:
    """Forward-fill the last stored week's rows through the new weeks, with no order activity."""
    row_counts = last_week.groupBy("customer_id").agg(F.count("*").alias("repeats"))
    week_offset = F.col("ahead")
    num_new_weeks = F.lit(calendar.last_week_no - prev_calendar.last_week_no)
    overrides = {
        "week_counter": (F.col("week_counter") + week_offset * F.col("repeats")).cast(
            "int"
        ),
        "order_week": calendar.label(week_offset + prev_calendar.last_week_no),
        "grand_total": F.lit(None).cast(MONEY_TYPE),
        "total_discount": F.lit(None).cast(MONEY_TYPE),
        "total_paid": F.lit(0).cast(MONEY_TYPE),
        "changed": F.lit(True),
    }
    filled = expand_range(
        join_groups(last_week, row_counts, ["customer_id"]),
        F.lit(1),
        num_new_weeks,
        "ahead",
    )
    return filled.withColumns(overrides).drop("repeats", "ahead")
