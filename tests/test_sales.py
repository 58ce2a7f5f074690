"""Test point-of-sale reports and sales jobs on small datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from tallyhouse.sales import articles, jobs, prices, quality, reports
from tallyhouse.sales.archive import MonthlyArchive
from tallyhouse.sales.lines import MONTH_COLUMNS, sale_month
from tallyhouse.sources.schemas import SchemaError
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table
from tests.frames import to_multiset, table, make_sales_line

SALES_LINES = [
    make_sales_line(1, "LOAF", 3, "1.00", "2022-01-01 08:05"),
    make_sales_line(1, "BUN", 1, "2.00", "2022-01-01 08:05"),
    make_sales_line(2, "BUN", 3, "2.00", "2022-01-02 09:10"),
    make_sales_line(2, "SAMPLE", 1, "0.00", "2022-01-02 09:10"),
    make_sales_line(3, "LOAF", 2, "1.50", "2022-01-31 08:05"),
    make_sales_line(4, "LOAF", -1, "1.50", "2022-02-01 10:00"),
    make_sales_line(4, "TART", 2, None, "2022-02-01 10:00"),
]


@pytest.fixture
def sales(spark):
    return table(spark, "bakery_sales", SALES_LINES)


class TestReports:
    def test_price_ranges_exclude_zero_and_null_and_are_sorted(self, sales):
        assert reports.price_range(sales).collect() == [("BUN", 2, 2), ("LOAF", 1.5, 1)]

    def test_nth_best_seller_skips_rank_after_tie(self, sales):
        assert reports.nth_best_seller(sales, 2).isEmpty()
        assert reports.nth_best_seller(sales, 3).collect() == [("TART", 2)]

    def test_top_sellers_are_ranked_by_units_not_revenue(self, sales):
        assert to_multiset(reports.monthly_top_sellers(sales, 2022, 1)) == to_multiset(
            [("LOAF", 2022, 1, 5, 6, 1), ("TART", 2022, 2, 2, None, 1)]
        )

    def test_large_tickets_count_lines_not_units_and_sort_ascending(self, sales):
        actual = reports.large_tickets(sales, 2022, 1, min_lines=1).collect()
        assert actual == [(3, 2022, 1, 1), (1, 2022, 1, 2), (2, 2022, 1, 2)]

    def test_daily_average_ignores_null_revenue(self, sales):
        assert reports.daily_average(sales, 2022, 2).collect() == [(2022, 2, 1, -1.5)]

    def test_week_spanning_two_months_has_two_best_weekdays(self, sales):
        assert reports.best_weekday(sales).collect() == [
            (2022, 1, 5, 1, 3),
            (2022, 1, 52, 0, 6),
            (2022, 2, 5, 2, -1.5),
        ]

    def test_peak_times_aggregate_across_dates(self, sales):
        assert to_multiset(reports.peak_times(sales, "LOAF", 3)) == to_multiset(
            [("LOAF", 8, 5, 5, 1), ("LOAF", 10, 0, -1, 2)]
        )

    def test_null_revenue_is_not_ranked_lowest(self, sales):
        assert to_multiset(reports.get_monthly_lowest_sellers(sales)) == to_multiset(
            [("SAMPLE", 2022, 1, 0), ("LOAF", 2022, 2, -1.5)]
        )

    def test_revenue_share_includes_end_date(self, sales):
        shares_df = reports.revenue_share(sales, date(2022, 1, 1), date(2022, 1, 31))
        assert to_multiset(shares_df) == to_multiset(
            [("LOAF", Decimal("42.86")), ("BUN", Decimal("57.14")), ("SAMPLE", 0)]
        )

    def test_order_rates_omit_months_without_the_article(self, sales):
        assert reports.order_rate(sales, "BUN", 2022).collect() == [
            (2022, 1, 4, 10, Decimal("0.4"))
        ]


def test_markdowns_are_measured_against_daily_regular_price(spark):
    quantity_price_pairs = [
        (1, "2.00"),
        (1, "2.00"),
        (1, "2.00"),
        (4, "1.50"),
        (-1, "1.50"),
        (1, "200.00"),
    ]
    sales_df = table(
        spark,
        "bakery_sales",
        [
            make_sales_line(1, "BUN", *pair, "2022-01-01 18:00")
            for pair in quantity_price_pairs
        ],
    )
    assert prices.markdown_losses(sales_df).collect() == [
        ("BUN", 2022, 1, 8, 4, 2, 0.5)
    ]


def test_revenue_bridge_separates_volume_price_and_assortment_effects(spark):
    lines = [
        make_sales_line(1, "BUN", 10, "2.00", "2021-05-01"),
        make_sales_line(1, "DROPPED", 1, "7.00", "2021-05-01"),
        make_sales_line(2, "BUN", 12, "2.50", "2022-05-01"),
        make_sales_line(2, "NEW", 1, "4.00", "2022-05-01"),
    ]
    assert articles.revenue_bridge(table(spark, "bakery_sales", lines)).collect() == [
        (2022, 5, 27, 4, 6, -3, 34)
    ]


def test_arrival_delay_thresholds_are_inclusive(spark):
    load_times = [
        "2022-01-01 09:00",
        "2022-01-01 09:00:01",
        "2022-01-08 08:00",
        "2022-03-01",
    ]
    lines = [
        make_sales_line(1, "BUN", 1, "1.00", "2022-01-01 08:00", loaded_at=load_time)
        for load_time in load_times
    ]
    delays_df = quality.arrival_delays(table(spark, "bakery_sales", lines))
    assert delays_df.collect() == [(2022, 1, 4, 0.25, 0.5, 0.75, 0.75, 59)]


def test_article_names_are_standardized_to_most_frequent_spelling(spark):
    lines = [
        make_sales_line(1, name, 1, "1.00", "2022-01-01")
        for name in ("éclair", "éclair", " ECLAIR", "ECLAIRS", None)
    ]
    assert to_multiset(
        quality.standardize_article_names(table(spark, "bakery_sales", lines))
    ) == to_multiset(
        [
            ("éclair", 2, "éclair", 2),
            (" ECLAIR", 1, "éclair", 2),
            ("ECLAIRS", 1, "ECLAIRS", 1),
        ]
    )


class TestMonthArchive:
    LATE = [
        make_sales_line(
            5, "TART", 1, "3.00", "2022-02-02 10:00", loaded_at="2022-04-01"
        ),
        make_sales_line(
            6, "BUN", 1, "3.00", "2021-02-02 10:00", loaded_at="2022-04-01"
        ),
        make_sales_line(7, "BUN", 1, "3.00", "2022-04-01", sale_datetime=None),
    ]

    def test_late_data_loads_idempotently_and_only_affected_partitions_are_compacted(
        self, spark, sales, tmp_path
    ):
        archive = MonthlyArchive(spark, str(tmp_path))
        stored_table = StoredTable(spark, str(tmp_path))
        archive.add(sales)
        january_files = stored_table.read({"2022-01-01"}).inputFiles()
        late_df = table(spark, "bakery_sales", self.LATE)
        for batch_df in (late_df, late_df, sales):
            archive.add(batch_df)
        archive.merge_files()
        assert to_multiset(archive.lines()) == to_multiset(
            sales.union(late_df).select("*", *sale_month())
        )
        assert (
            stored_table.read({"2022-01-01"}).inputFiles() == january_files
            and len(stored_table.read().inputFiles()) == 4
        )

    @pytest.mark.parametrize("layout", ["archive", "partitioned folder"])
    def test_monthly_and_yearly_reports_prune_partitions(self, spark, tmp_path, layout):
        session = spark.newSession()
        unpartitioned_df = table(session, "bakery_sales", SALES_LINES + self.LATE)
        if layout == "archive":
            MonthlyArchive(session, str(tmp_path)).add(unpartitioned_df)
            partitioned_df = MonthlyArchive(session, str(tmp_path)).lines()
        else:
            with_months_df = unpartitioned_df.select("*", *sale_month()).coalesce(1)
            with_months_df.write.partitionBy(*MONTH_COLUMNS).parquet(
                f"{tmp_path}/bakery_sales.parquet"
            )
            partitioned_df = read_table(session, str(tmp_path), "bakery_sales")
        session.conf.set("spark.sql.adaptive.enabled", "false")
        for report_fn, args, expected_file_count in [
            (reports.daily_average, (2022, 2), 1),
            (reports.large_tickets, (2022, 2, 1), 1),
            (reports.monthly_top_sellers, (2022, 3), 2),
            (reports.order_rate, ("BUN", 2022), 2),
        ]:
            report_df = report_fn(partitioned_df, *args)
            assert to_multiset(report_df) == to_multiset(
                report_fn(unpartitioned_df, *args)
            )
            scan = report_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert scan.metrics().apply("numFiles").value() == expected_file_count


class TestReportJob:

    def test_writes_nothing_on_schema_mismatch(self, sales, tmp_path):
        with pytest.raises(SchemaError, match="quantity is missing"):
            jobs.run_reports(sales.drop("quantity"), str(tmp_path))
        assert not any(tmp_path.iterdir())


def test_monthly_summary_merges_late_data_idempotently_without_rewriting_other_partitions(
    spark, tmp_path
):
    late_line = make_sales_line(
        5, "TART", 1, "3.00", "2022-02-02 10:00", loaded_at="2022-04-01"
    )
    sales_df = table(spark, "bakery_sales", [*SALES_LINES, late_line])
    summary_path = str(tmp_path)
    jobs.refresh_monthly_summary(sales_df, summary_path, until=datetime(2022, 3, 1))
    january_files = StoredTable(spark, summary_path).read({"2022-01"}).inputFiles()

    for until in (None, None, datetime(2022, 3, 1)):
        february_df = jobs.refresh_monthly_summary(
            sales_df, summary_path, until
        ).filter("sale_month = 2")
        assert to_multiset(february_df) == to_multiset(
            [("LOAF", 2022, 2, 1, -1, -1.5, 0), ("TART", 2022, 2, 2, 3, 3, 1)]
        )
    assert (
        StoredTable(spark, summary_path).read({"2022-01"}).inputFiles() == january_files
    )
