"""Test cleaning, loading and record linkage of pay disclosures. All people and malformed responses are synthetic."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyhouse.salary import cleaning, gate, linkage, open_schema
from tallyhouse.salary.pages import find_amendments, decode_pages, build_envelope_report
from tallyhouse.salary.warehouse import DIMENSIONS, PayWarehouse
from tallyhouse.sources.rest import ReplayPageService, list_starts
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table
from tests.frames import to_multiset, make_disclosure, fetch, make_page_body, table


def archive(spark, rows):
    return table(
        spark,
        "salary_records",
        [{"record_id": record_id, **row} for record_id, row in enumerate(rows)],
    )


def read_stored_table(spark, path):
    return StoredTable(spark, str(path)).read()


class TestCleaning:
    def test_award_percentage_rounds_half_to_even(self, spark):
        expected = {
            ("$100,000.00", "$1,234.56"): Decimal("1.235"),
            ("$160,000.00", "$100.00"): Decimal("0.062"),
            ("$160,000.00", "-$300.00"): Decimal("-0.188"),
            ("$1.00", "$99,999.99"): Decimal("9999999"),
            ("$1.00", "$100,000.00"): None,
            ("$120,000.00", ""): None,
            ("$0.00", "$5.00"): None,
        }
        records_df = archive(
            spark,
            [{"salary": salary, "benefits": benefits} for salary, benefits in expected],
        )
        actual = cleaning.with_award_percentage(
            cleaning.parse_numbers(records_df)
        ).collect()
        assert [row.award_percentage for row in actual] == list(expected.values())

    def test_blank_strings_become_null_and_remain_valid(self, spark):
        records_df = archive(spark, [{"salary": " $, ", "pay_year": " "}, {}])
        assert to_multiset(
            cleaning.clean(records_df, strict=True).select("salary", "is_valid")
        ) == to_multiset([(None, True)] * 2)

    def test_strict_mode_raises_on_invalid_number_even_if_column_is_not_selected(
        self, spark
    ):
        with pytest.raises(PySparkException, match="bad number text.*withheld"):
            cleaning.clean(
                archive(spark, [{"salary": "withheld"}]), strict=True
            ).select("record_id").collect()


class TestJsonAsWritten:
    def pages(self, spark, *records):
        return table(
            spark,
            "salary_pages",
            [fetch(1, '{"result": {"records": [%s]}}' % ", ".join(records))],
        )

    def test_preserving_numeric_literals_does_not_mask_malformed_json(self, spark):
        for malformed_json in ("{1.5: 2}", '{"a": 01.5}', '{"a": 1.}', '{"a": 1.5.5}'):
            assert (
                decode_pages(self.pages(spark, malformed_json)).first().outcome
                == "malformed"
            )

    def test_each_json_key_maps_to_a_column(self, spark):
        records = (
            '{"Job title": "a", "Notes": [1.5], "": true}',
            '{"Job Title": 2.50, "Fetch_ID": null}',
            "7",
        )
        result_df = open_schema.tabulate_records(self.pages(spark, *records))
        assert result_df.columns[2:] == [
            "Fetch_ID_2",
            "Job Title",
            "Job title_2",
            "Notes",
            "_2",
        ]
        assert to_multiset(result_df) == to_multiset(
            [
                (1, 1, None, None, "a", "[1.5]", "true"),
                (1, 2, None, "2.50", None, None, None),
            ]
        )


def test_load_records_evolves_schema_and_is_idempotent(spark, tmp_path):
    first_batch = [fetch(1, make_page_body([{"a": "x"}, 7])), fetch(2, "{")]
    second_batch = [fetch(3, make_page_body([{"A": "y", "b.`c": 1}]))]
    for batch in (first_batch, first_batch + second_batch, second_batch):
        loaded_df = open_schema.load_records(
            table(spark, "salary_pages", batch), str(tmp_path)
        )
    assert open_schema.get_key_column_mapping(loaded_df) == {
        "a": "a",
        "A": "A_2",
        "b.`c": "b.`c",
    }
    assert to_multiset(
        open_schema.unpivot_records(loaded_df).drop("record_position")
    ) == to_multiset(
        [
            (1, "a", "x"),
            (1, "A", None),
            (1, "b.`c", None),
            (3, "a", None),
            (3, "A", "y"),
            (3, "b.`c", "1"),
        ]
    )
    assert to_multiset(
        read_stored_table(spark, tmp_path / "quarantine")
    ) == to_multiset([(1, 2, "not_an_object"), (2, None, "malformed")])


def test_rejected_fetch_preserves_existing_rows_and_reports_invalid_value(
    spark, tmp_path
):
    valid_fetches = [fetch(2, make_page_body([make_disclosure(1), make_disclosure(1)]))]
    invalid_page_records = [
        make_disclosure(1, Sector="x" * 256),
        make_disclosure(2, Salary="withheld"),
        make_disclosure(3, Year="FY20"),
    ]
    records_by_fetch_id = {
        1: [make_disclosure(9)],
        3: invalid_page_records,
        4: [{"Salary": "1", "Year": 1}],
    }
    other_fetches = [
        fetch(fetch_id, make_page_body(records))
        for fetch_id, records in records_by_fetch_id.items()
    ]
    for batch in (valid_fetches, other_fetches, valid_fetches + other_fetches):
        report_df = gate.load_valid_pages(
            table(spark, "salary_pages", batch), str(tmp_path)
        )
        assert to_multiset(
            read_stored_table(spark, tmp_path / "disclosures").select(
                "fetch_id", "record_id"
            )
        ) == to_multiset([(2, 1)] * 2)
    assert to_multiset(report_df.select("fetch_id", "stored_rows")) == to_multiset(
        [(1, 0), (2, 2), (3, 0), (4, 0)]
    )
    assert to_multiset(
        read_stored_table(spark, tmp_path / "quarantine")
    ) == to_multiset(
        [
            (3, "bad_number", 2, 2, "salary", "withheld"),
            (4, "missing_field", None, None, "Benefits", None),
        ]
    )


def test_surrogate_keys_are_stable_across_failed_repeated_and_overlapping_loads(
    spark, tmp_path, monkeypatch
):
    dimension_values = ["Town", "town", None, "", "Town ", "Town", None, "Port"]
    rows = [
        {**dict.fromkeys(DIMENSIONS, value), "salary": "$1,000", "pay_year": "FY19"}
        for value in dimension_values
    ]
    records_df = archive(spark, rows)
    warehouse = PayWarehouse(spark, str(tmp_path))
    warehouse.load(records_df.filter("record_id < 3"))
    initial_facts = to_multiset(warehouse.joined_facts())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.facts, "append", lambda df: 1 / 0)
        warehouse.load(records_df)
    warehouse.load(records_df.union(records_df))

    facts_df = warehouse.joined_facts()
    assert initial_facts < to_multiset(facts_df)
    assert to_multiset(
        facts_df.drop(*[f"sk_{name}" for name in DIMENSIONS])
    ) == to_multiset(
        (record_id, value, value, value, None, 1000, None)
        for record_id, value in enumerate(dimension_values)
    )
    for dimension in warehouse.dimensions.values():
        surrogate_keys, members = zip(*dimension.read().collect())
        assert sorted(surrogate_keys) == [1, 2, 3, 4, 5, 6] and set(members) == set(
            dimension_values
        )


def test_amendments_compare_first_and_latest_fetch(spark):
    versions = [
        make_disclosure(1),
        make_disclosure(1, Sector="Ports", Year="2019"),
        make_disclosure(1, Sector=None),
    ]
    pages_df = table(
        spark,
        "salary_pages",
        [
            fetch(fetch_id, make_page_body([row, make_disclosure(2)]))
            for fetch_id, row in enumerate(versions)
        ],
    )
    assert to_multiset(find_amendments(pages_df)) == to_multiset(
        [("list", 1, "sector", "Schools", None, fetch(2, None)["fetched_at"])]
    )


class TestLinkage:
    COLUMNS = ("pay_year", "last_name", "first_name", "employer", "job_title", "salary")
    PEOPLE = {
        "stays, under other spellings, and skips a year": [
            ("2016", "Côté", "Ann", "North Hospital", "Nurse", "100000"),
            ("2017", "COTE", "ann ", "North Hospitl", "Nurse", "103000"),
            ("2019", "Côté", "Ann", "North  Hospital", "Head Nurse", "130000"),
        ],
        "returns after years": [
            (year, "Elm", "Pat", "Port", "Welder", "120000")
            for year in ("2010", "2020")
        ],
        "moves": [
            ("2016", "Birch", "Lee", "Harbour Board", "Pilot", "150000"),
            ("2017", "Birch", "Lee", "River Board", "Pilot", "160000"),
        ],
        "a namesake whose pay is nothing alike": [
            ("2018", "Birch", "Lee", "Town", "Chief", "400000")
        ],
        "misspelt once": [
            ("2016", "Alder", "Kim", "Town", "Planner", "110000"),
            ("2017", "Alderr", "Kim", "Town", "Planner", "112000"),
            ("2018", "Alder", "Kim", "Town", "Planner", "115000"),
        ],
        "a namesake told apart by title": [
            (year, "Oak", "Jo", "Town", "Clerk", "101000") for year in ("2016", "2017")
        ],
        "the other, who is all that is left": [
            ("2016", "Oak", "Jo", "Town", "Driver", "105000"),
            ("2017", "Oak", "Jo", "Town", "Dispatcher", "108000"),
        ],
        "one of two who cannot be told apart": [
            ("2016", "Yew", "Al", "Town", "Clerk", "100000")
        ],
        "the other of the two": [("2016", "Yew", "Al", "Town", "Clerk", "100000")],
        "who could be either": [("2017", "Yew", "Al", "Town", "Clerk", "100000")],
        "without a year": [("FY17", "Birch", "Lee", "River Board", "Pilot", "160000")],
        "without anything": [(None,) * 6],
    }

    def test_known_histories_are_recovered(self, spark):
        labelled_rows = [
            (person, row) for person, rows in self.PEOPLE.items() for row in rows
        ]
        records_df = archive(
            spark, [dict(zip(self.COLUMNS, row)) for _, row in labelled_rows]
        )
        histories = defaultdict(list)
        for row in (
            linkage.build_pay_histories(records_df.union(records_df))
            .orderBy("person_id", "history_position")
            .collect()
        ):
            histories[row.person_id].append(labelled_rows[row.record_id][1])
        assert list(histories.values()) == list(self.PEOPLE.values())

    def test_link_rule_distinguishes_missing_first_name_from_typo(self, spark):
        names = [
            ("2016", "Fir", None),
            ("2017", "Fir", "Zed"),
            ("2016", "Pine", "Zed"),
            ("2017", "Pine", "Zeb"),
        ]
        records_df = archive(
            spark,
            [
                dict(zip(self.COLUMNS, (*name, "Town", name[1], "100000")))
                for name in names
            ],
        )
        rules_df = (
            linkage.build_pay_histories(records_df)
            .orderBy("record_id")
            .select("link_rule")
        )
        assert [rule for (rule,) in rules_df.collect()] == [
            None,
            "first_name_unknown",
            None,
            "first_name_slip",
        ]

    def test_sample_histories_include_each_record_once_in_chronological_order(
        self, spark, medium_tables
    ):
        records_df = read_table(spark, medium_tables, "salary_records")
        rows = linkage.build_pay_histories(records_df).collect()
        rows_by_id = {row.record_id: row for row in rows}
        assert (
            len(rows)
            == len(rows_by_id)
            == records_df.select("record_id").distinct().count()
        )
        links = [
            (rows_by_id[row.prior_record_id], row)
            for row in rows
            if row.prior_record_id is not None
        ]
        assert (
            len({prior.record_id for prior, _ in links}) == len(links) > len(rows) / 2
        )
        for prior, row in links:
            assert prior.pay_year < row.pay_year
            assert (prior.person_id, prior.history_position + 1) == (
                row.person_id,
                row.history_position,
            )
