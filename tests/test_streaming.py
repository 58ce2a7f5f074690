"""Tests for restarts and late-arriving data in the streaming jobs."""

import os

import pyarrow.parquet as pq
import pytest
from tallyhouse.definitions import sql_definition
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import queries
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.orders import ConversionOrders, CustomerLoyalty, WeeklyOrders
from tallyhouse.streaming.salary import DisclosureVersions
from tallyhouse.streaming.sales import HourlySales, LargeVisits, MonthlyTopSellers
from tests import awkward
from tests.comparison import assert_matches_sql
from tests.frames import (
    to_multiset,
    conversion,
    make_disclosure,
    fetch,
    order,
    make_page_body,
    make_star,
    table,
    make_sales_line,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("tables"), 200, seed=2)


class BatchRecorder(StreamJob):
    sources = ("fact_orders",)

    def __init__(self, spark, output):
        super().__init__(spark, str(output))
        self.batches = []

    def apply(self, batch_df, batch_id):
        self.batches.append(batch_df.collect())

    def result(self):
        return self.batches


@pytest.mark.parametrize("layout", ["in order", "files reversed", "rows mixed"])
def test_backfill_delivers_bounded_batches_in_arrival_order(
    spark, source, tmp_path, layout
):
    orders_df = read_table(spark, source, "fact_orders")
    table_dir = tmp_path / "fact_orders.parquet"
    arrow_table = orders_df.orderBy(
        "order_number" if layout == "rows mixed" else "loaded_at"
    ).toArrow()
    table_dir.mkdir()
    for offset in range(0, len(arrow_table), 20):
        pq.write_table(arrow_table.slice(offset, 20), table_dir / f"{offset}.parquet")
        os.utime(
            table_dir / f"{offset}.parquet",
            (0, 10**9 + (-offset if layout == "files reversed" else offset)),
        )
    total_bytes = sum(file.stat().st_size for file in table_dir.iterdir())

    batches = BatchRecorder(spark, tmp_path / "job").backfill(
        str(tmp_path), batch_bytes=total_bytes // 5 + 1
    )

    load_times = [
        loaded_at
        for batch in batches
        for loaded_at in sorted(row.loaded_at for row in batch)
    ]
    assert (
        load_times == sorted(load_times)
        and max(map(len, batches)) < len(arrow_table) / 4
    )
    assert to_multiset(row for batch in batches for row in batch) == to_multiset(
        orders_df
    )
    assert (tmp_path / "job/backfill").exists() == (layout != "in order")


def test_backfill_deletes_replaced_files(spark, source, tmp_path):
    job = LargeVisits(spark, str(tmp_path))
    result_df = job.backfill(source, clear_replaced=True)
    assert (
        len(list(tmp_path.glob("visits/commits/*.json"))) == 3
        and len(list(tmp_path.glob("visits/data/*"))) == 2
    )
    assert_matches_sql(result_df, sql_definition(queries.stream_large_tickets), source)


def test_loyalty_batch_appends_only_affected_customers_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.streaming.job.COMPACT_AFTER_BATCHES", 2)
    job = CustomerLoyalty(spark, str(tmp_path), make_star(spark))
    file_sets = []
    row_counts = []
    for batch_id, customers in enumerate([range(1, 10), [1], [1]]):
        job.apply(
            table(
                spark,
                "fact_orders",
                [order(1, n, "2023-01-02", price_paid="1") for n in customers],
            ),
            batch_id,
        )
        file_sets.append(set(job.versions.read().inputFiles()))
        row_counts.append(job.versions.read().count())
    assert row_counts == [9, 10, 9] and file_sets[0] < file_sets[1]
    assert to_multiset(job.result().select("lifetime_revenue")) == to_multiset(
        [(3,), *[(1,)] * 8]
    )


def test_null_timestamp_lines_are_quarantined_once_on_batch_replay(spark, tmp_path):
    job = HourlySales(spark, str(tmp_path))
    sales_line = make_sales_line(1, "BUN", 1, "1.00", "2022-01-01 08:00")
    for _ in range(2):
        job.apply(
            table(
                spark,
                "bakery_sales",
                [sales_line, {**sales_line, "sale_datetime": None}],
            ),
            0,
        )
    assert job.quarantine.read().select("ticket_number", "reason").collect() == [
        (1, "no_sale_time")
    ]


def test_refund_removes_article_from_top_sellers(spark, tmp_path):
    job = MonthlyTopSellers(spark, str(tmp_path), k=1)
    steps = [("BUN", 5, "BUN"), ("LOAF", 4, "BUN"), ("BUN", -2, "LOAF")]
    for batch_id, (article, quantity, expected_top_seller) in enumerate(steps):
        job.apply(
            table(
                spark,
                "bakery_sales",
                [make_sales_line(1, article, quantity, "1.00", "2022-01-01")],
            ),
            batch_id,
        )
        assert [row.article for row in job.result().collect()] == [expected_top_seller]


def test_late_sales_line_merges_two_small_visits_into_large_visit(spark, tmp_path):
    def make_sales_df(*times):
        return table(
            spark,
            "bakery_sales",
            [
                make_sales_line(1, "BUN", 1, "1.00", f"2022-01-01 {time}")
                for time in times
            ],
        )

    job = LargeVisits(spark, str(tmp_path))
    job.apply(make_sales_df("08:00", "08:01", "08:21", "08:22", "08:32:01"), 0)
    assert job.result().isEmpty()
    job.apply(make_sales_df("08:11"), 1)
    (visit,) = job.result().collect()
    assert (
        visit.first_line_at.minute,
        visit.last_line_at.minute,
        visit.number_of_article,
    ) == (0, 22, 5)


def test_orders_with_unknown_keys_are_quarantined(spark, tmp_path):
    job = WeeklyOrders(spark, str(tmp_path), make_star(spark))
    orders = [
        order(1, 1, "2023-01-02"),
        order(2, 999, "2023-01-02"),
        order(3, 1, "1999-01-01"),
    ]
    job.apply(table(spark, "fact_orders", orders), 0)
    quarantined_df = job.quarantine.read().select("order_number", "reason")
    assert to_multiset(quarantined_df) == to_multiset(
        [(2, "unknown_customer"), (3, "unknown_date")]
    )


def test_late_order_merges_streaks_across_year_boundary(spark, tmp_path):
    job = CustomerLoyalty(spark, str(tmp_path), make_star(spark))
    for batch_id, (days, expected_streak) in enumerate(
        [(["2022-12-19", "2023-01-02", "2023-01-09"], 2), (["2023-01-01"], 4)]
    ):
        job.apply(
            table(spark, "fact_orders", [order(1, 1, day) for day in days]), batch_id
        )
        assert job.result().first().longest_streak == expected_streak


def test_conversion_has_null_price_until_matched_to_order_within_30_days(
    spark, tmp_path
):
    def apply_batch_and_get_prices(batch_id, conversions, orders):
        star = make_star(spark, conversions, orders)
        job.apply(job.interleave(star.conversions, star.orders), batch_id)
        return to_multiset(
            job.result().select("conversion_id", "first_order_price_paid")
        )

    job = ConversionOrders(spark, str(tmp_path))
    conversions = [conversion(n, 1, "2023-01-31", order_number=n) for n in (1, 2)]
    orders = [
        order(1, 1, "2023-03-02", price_paid="5"),
        order(2, 1, "2023-03-03", price_paid="5"),
    ]
    assert apply_batch_and_get_prices(0, conversions, []) == to_multiset(
        [(1, None), (2, None)]
    )
    assert apply_batch_and_get_prices(1, [], orders) == to_multiset([(1, 5), (2, None)])


def test_refetched_page_appends_only_changed_records(spark, tmp_path):
    job = DisclosureVersions(spark, str(tmp_path))
    initial_records = [make_disclosure(1, Sector=None), make_disclosure(2)]
    refetched_records = [
        make_disclosure(1, Sector=None, Salary="100000"),
        make_disclosure(2, Salary="7"),
        make_disclosure(3, Salary="?"),
    ]
    for batch_id, records in enumerate([initial_records, refetched_records]):
        job.apply(
            table(spark, "salary_pages", [fetch(batch_id, make_page_body(records))]),
            batch_id,
        )
    assert to_multiset(job.result().select("record_id", "salary")) == to_multiset(
        [(1, 100_000), (2, 100_000), (2, 7)]
    )
    assert to_multiset(job.quarantine.read().select("reason")) == to_multiset(
        [("salary: bad_number",)]
    )
