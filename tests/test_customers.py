"""Test the customer lifecycle table and the jobs that maintain it."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.customers import audit, jobs, retention
from tallyhouse.customers.lifecycle_table import LifecycleTable
from tallyhouse.customers.star import Star
from tallyhouse.customers.weekly_view import customer_360
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.sources.schemas import SchemaError
from tallyhouse.sources.stored import StoredTable
from tests import awkward
from tests.frames import to_multiset, conversion, order, make_star, table

AS_OF = date(2023, 2, 1)
CONVERSIONS = [
    conversion(1, customer=1, day="2023-01-03", order_number=10),
    conversion(2, customer=1, day="2023-01-24", order_number=13),
    conversion(3, customer=2, day="2023-01-30", order_number=20),
    conversion(4, customer=2, day="2023-01-31"),
    conversion(5, customer=3, day="2023-02-07"),
]
ORDERS = [
    order(10, customer=1, day="2023-01-10", price_paid="8"),
    order(11, customer=1, day="2023-01-12", price_paid="5"),
    order(13, customer=1, day="2023-01-25", price_paid="15"),
    order(19, customer=2, day="2023-01-04", price_paid="9"),
    order(20, customer=2, day="2023-02-03", price_paid="7"),
]
CUMULATIVE_COLUMNS = [
    "cum_revenue",
    "cum_revenue_lifetime",
    "loyalty",
    "loyalty_lifetime",
]


@pytest.fixture(scope="module")
def awkward_star(spark, tmp_path_factory):
    return Star.read(
        spark, awkward.write_tables(tmp_path_factory.mktemp("tables"), 200, seed=1)
    )


def sort_key(row):
    return row["customer_id"], row["conversion_date"] or date.max, row["order_week"]


class TestLifecycleTable:
    def test_matches_hand_computed_rows(self, spark):
        df = customer_360(make_star(spark, CONVERSIONS, ORDERS), AS_OF)
        conversion_columns = [
            "customer_id",
            "conversion_id",
            "recurrence",
            "first_order_number",
        ]
        assert df.select(
            *conversion_columns,
            "week_counter",
            "order_week",
            "total_paid",
            *CUMULATIVE_COLUMNS
        ).collect() == [
            (101, 1, 1, 10, 1, "2023-W01", 0, None, None, None, None),
            (101, 1, 1, 10, 2, "2023-W02", 13, 13, 13, 1, 1),
            (101, 1, 1, 10, 3, "2023-W03", 0, 13, 13, 1, 1),
            (101, 2, 2, 13, 1, "2023-W04", 15, 15, 28, 1, 2),
            (101, 2, 2, 13, 2, "2023-W05", 0, 15, 28, 1, 2),
            (102, 4, 2, None, 1, "2023-W05", 7, 7, 7, 1, 1),
        ]

    @pytest.mark.parametrize("copies", [2, 2500])
    def test_duplicate_first_order_multiplies_weeks_and_running_totals(
        self, spark, copies
    ):
        star = make_star(spark, CONVERSIONS, ORDERS + [ORDERS[2]] * (copies - 1))
        rows = [
            row for row in customer_360(star, AS_OF).collect() if row.conversion_id == 2
        ]
        assert [row.week_counter for row in rows] == list(range(1, 2 * copies + 1))
        revenue = 15 * copies * copies
        assert {tuple(row[name] for name in CUMULATIVE_COLUMNS) for row in rows} == {
            (revenue, revenue + 13, copies, copies + 1)
        }

    def test_null_customer_id_is_distinct_from_zero(self, spark):
        star = make_star(spark, CONVERSIONS, ORDERS)
        customers_df = table(
            spark,
            "dim_customer",
            [{"sk_customer": 1}, {"sk_customer": 2, "customer_id": 0}],
        )
        actual_df = customer_360(replace(star, customers=customers_df), AS_OF)
        assert to_multiset(actual_df.drop("customer_id")) == to_multiset(
            customer_360(star, AS_OF).drop("customer_id")
        )

    def test_as_of_date_before_calendar_start_returns_no_rows(self, spark):
        assert customer_360(
            make_star(spark, CONVERSIONS, ORDERS), date(2000, 1, 1)
        ).isEmpty()

    def test_rebuild_overwrites_table_and_sorts_files_and_result(
        self, spark, awkward_star, tmp_path
    ):
        lifecycle = LifecycleTable(spark, str(tmp_path))
        lifecycle.build(make_star(spark, CONVERSIONS, ORDERS), AS_OF)
        rows = [row.asDict() for row in lifecycle.build(awkward_star).collect()]
        assert rows and rows == sorted(rows, key=sort_key)
        files = sorted(StoredTable(spark, str(tmp_path)).read().inputFiles())
        assert [
            row for file in files for row in pq.read_table(file).to_pylist()
        ] == rows

    def test_files_respect_row_limit_and_sort_order(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr("tallyhouse.customers.lifecycle_table._ROWS_PER_TASK", 4)
        monkeypatch.setattr("tallyhouse.customers.lifecycle_table._ROWS_PER_FILE", 3)
        star = make_star(spark, CONVERSIONS, ORDERS + [ORDERS[2]] * 19)
        LifecycleTable(spark, str(tmp_path)).build(star, AS_OF)
        files = [
            pq.read_table(file).to_pylist()
            for file in sorted(tmp_path.glob("data/*/*.parquet"))
        ]
        assert max(map(len, files)) == 3
        assert [row for file in files for row in file] == [
            row.asDict() for row in customer_360(star, AS_OF).collect()
        ]

    def test_refresh_resolves_first_order_from_unaffected_customer(
        self, spark, tmp_path
    ):
        conversions = [conversion(1, customer=1, day="2023-01-24", order_number=19)]
        star = make_star(spark, conversions, [ORDERS[3]])
        lifecycle = LifecycleTable(spark, str(tmp_path))
        lifecycle.build(star, AS_OF, until=datetime(2023, 1, 10))
        assert to_multiset(
            lifecycle.refresh(star, AS_OF).select("first_order_number")
        ) == to_multiset([(19,), (19,)])

    def test_validates_input_schemas_before_writing(
        self, spark, awkward_star, tmp_path
    ):
        with pytest.raises(SchemaError, match="dim_product"):
            LifecycleTable(spark, str(tmp_path)).build(
                replace(awkward_star, products=awkward_star.customers)
            )
        assert not any(tmp_path.iterdir())


def test_incremental_refresh_matches_full_rebuild_and_flags_new_rows(
    spark, awkward_star, tmp_path
):
    runs = {
        "first build, before the calendar": (date(2022, 1, 1), datetime(2023, 1, 1)),
        "new weeks and facts": (date(2023, 2, 10), datetime(2023, 3, 20)),
        "new weeks only": (date(2023, 4, 1), datetime(2023, 3, 20)),
        "late facts only": (date(2023, 4, 1), datetime(2023, 4, 20)),
        "an earlier cut-off": (date(2023, 1, 20), datetime(2023, 5, 1)),
    }
    lifecycle, previous_rows = LifecycleTable(spark, str(tmp_path)), to_multiset([])
    for description, (as_of, until) in runs.items():
        is_loaded = F.col("loaded_at") < timestamp_ntz_literal(until)
        facts = {
            name: getattr(awkward_star, name).filter(is_loaded)
            for name in ("orders", "conversions")
        }
        rebuilt_rows = to_multiset(customer_360(replace(awkward_star, **facts), as_of))
        refreshed_df = lifecycle.refresh(awkward_star, as_of, until)
        assert to_multiset(refreshed_df) == to_multiset(
            (*row, row not in previous_rows) for row in rebuilt_rows.elements()
        ), description
        previous_rows = rebuilt_rows
    assert (
        lifecycle.refresh(awkward_star, as_of, until).inputFiles()
        == refreshed_df.inputFiles()
    )


def test_refresh_does_not_rewrite_or_shuffle_existing_table(
    spark, tmp_path, monkeypatch
):
    def spy_append(self, df, progress):
        appended_dfs.append(df)
        original_append(self, df, progress)

    session = spark.newSession()
    appended_dfs = []
    original_append = StoredTable.append
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(StoredTable, "append", spy_append)
    star = make_star(session, CONVERSIONS, ORDERS)
    lifecycle = LifecycleTable(session, str(tmp_path), broadcast_limit_bytes=0)
    initial_rows = to_multiset(lifecycle.build(star, AS_OF))
    initial_files = set(lifecycle.read().inputFiles())
    assert to_multiset(lifecycle.refresh(star, AS_OF)) == to_multiset(
        (*row, False) for row in initial_rows
    )

    late_order = order(
        30, customer=1, day="2023-01-26", price_paid="1", loaded_at="2023-03-01"
    )
    star, as_of = make_star(session, CONVERSIONS[:-1], [*ORDERS, late_order]), date(
        2023, 2, 8
    )
    refreshed_df = lifecycle.refresh(star, as_of)

    expected = to_multiset(
        (*row, row not in initial_rows)
        for row in to_multiset(customer_360(star, as_of))
    )
    stored_table = StoredTable(session, str(tmp_path))
    assert to_multiset(refreshed_df) == expected and initial_files < set(
        stored_table.read().inputFiles()
    )
    assert stored_table.read().filter("revision = 1").count() == 4
    for df in (refreshed_df, *appended_dfs):
        assert_filtered_before_any_shuffle(
            df._jdf.queryExecution().executedPlan().initialPlan(), "loyalty_lifetime"
        )
    lifecycle.compact()
    assert (
        to_multiset(lifecycle.read()) == expected
        and stored_table.read().count() == expected.total()
    )


def assert_filtered_before_any_shuffle(node, column, is_shuffled=False):
    """Assert that no scan of the column reaches a shuffle without first passing through a broadcast semi join."""
    if (
        node.nodeName().startswith("Scan parquet")
        and column in node.schema().fieldNames()
    ):
        assert not is_shuffled
    is_broadcast_semi_join = (
        node.nodeName() == "BroadcastHashJoin" and node.joinType().sql() == "LEFT SEMI"
    )
    is_shuffled = node.nodeName() == "Exchange" or (
        is_shuffled and not is_broadcast_semi_join
    )
    for index in range(node.children().size()):
        assert_filtered_before_any_shuffle(
            node.children().apply(index), column, is_shuffled
        )


def test_order_date_correction_restates_both_months_at_later_close(spark):
    original = order(1, customer=1, day="2023-01-30", price_paid="10")
    redelivered = {**original, "loaded_at": "2023-02-10"}
    corrected = order(
        1, customer=1, day="2023-02-01", price_paid="12", loaded_at="2023-03-05"
    )
    january, february, march = (date(2023, month, 1) for month in (1, 2, 3))
    assert to_multiset(
        audit.compute_revenue_restatements(
            table(spark, "fact_orders", [original, original, redelivered, corrected])
        )
    ) == to_multiset(
        [
            (january, january, 1, 10, 1, 10),
            (january, march, 0, 0, -1, -10),
            (february, march, 1, 12, 1, 12),
        ]
    )


def test_upsert_keeps_entire_latest_row_regardless_of_load_order(spark, tmp_path):
    original = order(1, customer=1, day="2023-01-01", price_paid="5")
    corrected = order(1, customer=None, day="2023-01-02", price_paid="6")
    tied = {**corrected, "price_paid": None}
    unrelated = order(2**40, customer=2, day="2023-01-01")
    for batch in ([tied, unrelated], [corrected], [original], [], [tied, unrelated]):
        current_df = jobs.upsert_orders(
            table(spark, "fact_orders", batch), str(tmp_path)
        )
    assert to_multiset(current_df) == to_multiset(
        table(spark, "fact_orders", [corrected, unrelated])
    )


def test_survival_curves_censor_customers_too_recent_to_lapse(spark):
    conversion_dates = {
        1: "2023-01-02",
        2: "2023-01-02",
        3: "2023-01-23",
        4: "2023-01-30",
    }
    conversions = [
        conversion(n, customer=n, day=day) for n, day in conversion_dates.items()
    ]
    orders = [
        order(n, customer=n, day=day)
        for n, day in [*conversion_dates.items(), (2, "2023-01-16"), (2, "2023-01-30")]
    ]
    curve_df = retention.compute_survival_curves(
        make_star(spark, conversions, orders), AS_OF, lapse_weeks=2
    )
    assert to_multiset(curve_df.drop("conversion_channel")) == to_multiset(
        [(0, 3, 0, 1.0), (1, 2, 1, 0.5), (3, 1, 0, 0.5)]
    )
