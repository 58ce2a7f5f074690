"""Stored tables, databases, paged services and declared schemas."""

import io
from decimal import Decimal
from email.message import Message
from pathlib import Path
from unittest.mock import MagicMock
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tallyhouse.plans.shipping import pickle_module_by_value
from tallyhouse.sources import jdbc, rest
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.schemas import SchemaError, cast_to_schema
from tallyhouse.sources.stored import StoredTable, make_sum_merger
from tallyhouse.sources.tables import read_table
from tests import frames
from tests.frames import to_multiset, make_df, make_page_body


class TestStoredTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *content: make_df(spark, "shop string, total bigint", content)

    @pytest.fixture
    def totals(self, spark, tmp_path, rows):
        stored = StoredTable(spark, str(tmp_path), slice_by=F.col("shop"))
        stored.replace(
            rows(("north", 1), ("a/b: 100%", 2), (None, 3), ("", 4)), {"step": 1}
        )
        return stored

    def test_a_merge_rewrites_only_the_slices_that_it_touches(self, totals, rows):
        untouched = totals.read({"north"}).inputFiles()
        totals.merge(
            rows(("a/b: 100%", 10), (None, 10), ("south", 10)),
            make_sum_merger("shop"),
            {"step": 2},
        )
        assert to_multiset(totals.read()) == to_multiset(
            [("north", 1), ("a/b: 100%", 12), (None, 13), ("", 4), ("south", 10)]
        )
        assert totals.read({"north"}).inputFiles() == untouched
        assert totals.progress() == {"step": 2}

    def test_a_failed_write_leaves_rows_and_progress_as_they_were(self, totals):
        before = to_multiset(totals.read())
        with pytest.raises(PySparkException, match="stopped"):
            totals.replace(
                totals.read().filter(
                    F.assert_true(F.col("total") < 3, "stopped").isNull()
                ),
                {"step": 2},
            )
        assert (to_multiset(totals.read()), totals.progress()) == (before, {"step": 1})

    def test_a_reader_keeps_the_rows_it_started_with(self, totals, rows):
        earlier = totals.read()
        totals.replace(rows())
        assert (earlier.count(), totals.read().count()) == (4, 0)
        assert totals.read().dtypes == earlier.dtypes

    def test_rows_outside_the_replaced_slices_are_refused(self, totals, rows):
        with pytest.raises(ValueError, match="south"):
            totals.replace_slices({"north"}, rows(("south", 1)))

    def test_unused_paths_hold_exactly_the_files_that_the_table_no_longer_reads(
        self, totals, rows, tmp_path
    ):
        totals.merge(rows(("north", 1)), make_sum_merger("shop"))
        unused = list(map(Path, totals.unused_paths()))
        needed = [
            file
            for file in tmp_path.rglob("*.parquet")
            if not any(map(file.is_relative_to, unused))
        ]
        assert sorted(file.name for file in needed) == sorted(
            Path(file).name for file in totals.read().inputFiles()
        )
        assert [path.name for path in unused if path.suffix == ".json"] == [
            "00000001.json"
        ]

    def test_compaction_gathers_appended_folders_and_keeps_rows_and_progress(
        self, totals, rows
    ):
        for step in (2, 3):
            totals.append(rows(("north", step)), {"step": step})
        before = to_multiset(totals.read())
        folders = len(totals.current_paths())
        totals.compact(max_writes=2)
        assert (to_multiset(totals.read()), totals.progress()) == (before, {"step": 3})
        assert len(totals.current_paths()) == folders - 2

    def test_a_table_that_was_never_written_cannot_be_read(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            StoredTable(spark, str(tmp_path)).read()


class TestDatabase:
    TYPES = {"id": "INTEGER", "Full Name": "VARCHAR(4)", "Rate(%)": "DECIMAL(5,2)"}
    COLUMNS = "id bigint, `Full Name` string, `Rate(%)` decimal(9,2)"
    ROWS = [
        (1, "\U0001f3e0" * 4, Decimal("1.50")),
        (2, "", None),
        (2, "", None),
        (None, None, Decimal("-999.99")),
    ]

    def test_a_table_is_replaced_and_read_back_unchanged(self, spark, database):
        database.replace_table(
            make_df(spark, self.COLUMNS, [(9, "old", None)]), "people", self.TYPES
        )
        database.replace_table(
            make_df(spark, self.COLUMNS, self.ROWS), "people", self.TYPES
        )
        stored = database.read(spark, "people", split_by="id")
        assert to_multiset(stored) == to_multiset(self.ROWS)
        assert stored.dtypes == [
            ("id", "int"),
            ("Full Name", "string"),
            ("Rate(%)", "decimal(5,2)"),
        ]

    @pytest.mark.parametrize(
        "misfit", [(1, "fives", None), (1, None, "1000.00"), (2**40, None, None)]
    )
    def test_a_value_that_does_not_fit_leaves_the_old_table(
        self, spark, database, misfit
    ):
        database.replace_table(
            make_df(spark, self.COLUMNS, self.ROWS), "people", self.TYPES
        )
        with pytest.raises(PySparkException, match="does not fit"):
            database.replace_table(
                make_df(spark, self.COLUMNS, [misfit]), "people", self.TYPES
            )
        assert to_multiset(database.read(spark, "people")) == to_multiset(self.ROWS)

    def test_rows_that_a_repeated_task_staged_twice_are_stored_once(
        self, spark, database, monkeypatch
    ):
        def stage_twice(self, rows, staging):
            stage(self, rows.union(rows), staging)

        stage = Database._stage
        monkeypatch.setattr(Database, "_stage", stage_twice)
        database.replace_table(
            make_df(spark, self.COLUMNS, self.ROWS), "people", self.TYPES
        )
        assert to_multiset(database.read(spark, "people")) == to_multiset(self.ROWS)

    @pytest.mark.parametrize(
        ("product", "length"), [("PostgreSQL", 4), ("Apache Derby", 8)]
    )
    def test_text_is_declared_longer_only_where_an_emoji_counts_as_two(
        self, product, length
    ):
        handle = MagicMock()
        handle.getMetaData().getDatabaseProductName.return_value = product
        handle.getMetaData().getIdentifierQuoteString.return_value = '"'
        jdbc._Connection(handle).swap_in(
            "staging", "people", self.TYPES, has_repeats=False
        )
        declared = f'CREATE TABLE people ("id" INTEGER, "Full Name" VARCHAR({length}), "Rate(%)" DECIMAL(5,2))'
        handle.createStatement().execute.assert_any_call(declared)

    def test_credentials_come_from_the_environment_and_are_never_printed(
        self, monkeypatch
    ):
        # The password is made up for the test.
        monkeypatch.setenv("TALLYHOUSE_DB_PASSWORD", "not-a-password")
        database = Database.from_environment("jdbc:derby:memory:unused")
        assert database.properties["password"] == "not-a-password"
        assert "not-a-password" not in repr(database)


class TestInputTables:
    PRODUCTS = [(1, "Box"), (2, None)]

    @pytest.fixture
    def products(self, spark):
        return make_df(spark, "sk_product bigint, product_name string", self.PRODUCTS)

    def test_from_a_catalog(self, spark, products):
        products.createOrReplaceGlobalTempView("dim_product")
        assert to_multiset(
            read_table(spark, "catalog:global_temp", "dim_product")
        ) == to_multiset(self.PRODUCTS)

    def test_from_a_database_with_narrower_types(self, spark, products, database):
        database.replace_table(
            products,
            "dim_product",
            {"sk_product": "INTEGER", "product_name": "VARCHAR(9)"},
        )
        found = read_table(spark, database.url, "dim_product")
        assert (found.dtypes, to_multiset(found)) == (
            products.dtypes,
            to_multiset(self.PRODUCTS),
        )

    def test_a_check_names_every_column_that_differs(self, spark, tmp_path):
        make_df(spark, "sk_product string", [("1",)]).write.parquet(
            f"{tmp_path}/dim_product.parquet"
        )
        with pytest.raises(
            SchemaError,
            match="sk_product is string, expected bigint; product_name is missing",
        ):
            read_table(spark, str(tmp_path), "dim_product", check=True)

    def test_declared_types_are_applied(self, spark):
        rows = cast_to_schema(
            make_df(spark, "n string, text int", [("12", 34)]),
            {"n": "INTEGER", "text": "VARCHAR(2)"},
        )
        assert to_multiset(rows) == to_multiset([(12, "34")])


class TestLiveService:
    TOTAL = 7

    @pytest.fixture
    def requests(self, tmp_path):
        """A file in which the stand-in service notes each requested offset, as it runs in other processes."""
        log = tmp_path / "requests.txt"
        log.touch()
        return log

    def service(self, requests, failures):
        total = self.TOTAL

        def get(url, timeout):
            query = dict(parse_qsl(urlsplit(url).query))
            offset = int(query["offset"])
            limit = int(query["limit"])
            with requests.open("a") as log:
                log.write(f"{offset}\n")
            if requests.read_text().split().count(str(offset)) <= failures.get(
                offset, 0
            ):
                return (200, "<html>busy</html>") if offset == 2 else (None, None)
            return 200, make_page_body(
                [{"_id": n + 1} for n in range(offset, min(offset + limit, total))],
                total,
            )

        pickle_module_by_value(frames.__name__)
        url = "https://service.invalid/search?sort=_id"
        return rest.HttpPageService(
            url, connections=2, backoff_seconds=0, pages_per_commit=2, get=get
        )

    def test_pages_are_retried_and_a_restart_requests_only_those_that_failed(
        self, spark, tmp_path, requests
    ):
        service = self.service(requests, failures={2: 1, 4: 2})
        starts = rest.list_starts(spark, ["list"], limit=2)
        landing = rest.LandingTable(spark, f"{tmp_path}/landing")

        status = landing.fetch_lists(starts, service, max_attempts=2)
        assert to_multiset(rest.get_failed_pages(status)) == to_multiset(
            [("list", 4, 2, 2)]
        )

        status = landing.fetch_lists(starts, service, max_attempts=3)
        assert to_multiset(
            status.select("page_offset", "attempts", "record_count")
        ) == to_multiset([(0, 1, 2), (2, 2, 2), (4, 3, 2), (6, 1, 1)])
        assert sorted(requests.read_text().split()) == [
            "0",
            "2",
            "2",
            "4",
            "4",
            "4",
            "6",
        ]

    def test_a_single_page_lands_unchanged(self, spark, tmp_path, requests):
        landing = rest.LandingTable(spark, f"{tmp_path}/landing")
        landing.fetch_lists(
            rest.list_starts(spark, ["list"], limit=1, offset=3),
            self.service(requests, {}),
            pages=1,
        )
        assert to_multiset(
            landing.landed_pages().select("page_offset", "body")
        ) == to_multiset([(3, make_page_body([{"_id": 4}], 7))])

    def test_page_addresses_are_escaped(self, spark):
        page = rest.list_starts(spark, ["a&b"], limit=20, offset=40)
        (address,) = page.select(
            rest.HttpPageService("https://service.invalid/search").page_url()
        ).first()
        assert (
            address
            == "https://service.invalid/search?resource_id=a%26b&limit=20&offset=40"
        )

    @pytest.mark.parametrize(
        ("outcome", "expected"),
        [
            ("é".encode(), (200, "é")),
            (HTTPError("", 503, "busy", Message(), None), (503, None)),
            (TimeoutError(), (None, None)),
        ],
    )
    def test_transport_failures_become_responses(self, monkeypatch, outcome, expected):
        def urlopen(url, timeout):
            if isinstance(outcome, Exception):
                raise outcome
            return addinfourl(io.BytesIO(outcome), Message(), url, 200)

        monkeypatch.setattr(rest, "urlopen", urlopen)
        assert rest.http_get("https://service.invalid", 1) == expected
