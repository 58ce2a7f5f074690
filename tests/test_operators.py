"""Test generic operators against brute-force implementations. Limits are lowered to exercise large-input code paths."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import accumulate, combinations, groupby, product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators import (
    intervals,
    itemsets,
    paging,
    profiling,
    quantiles,
    ranking,
    running,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import (
    as_of_join,
    join_groups,
    bloom_semi_join,
    bloom_filter_rows,
)
from tallyhouse.operators.spelling import with_spelling_cluster
from tallyhouse.operators.weeks import MAX_WEEKS, Calendar
from tests.frames import to_multiset, make_date_dim_rows, make_df, table


def group_by_label(labelled_members):
    groups = defaultdict(set)
    for member, label in labelled_members:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


class TestRanking:
    @pytest.fixture
    def scores(self, spark):
        return make_df(
            spark, "name string, score int", [("a", 5), ("b", 5), ("c", 1), ("d", None)]
        )

    def test_top_k_ranks_nulls_first_and_keeps_ties(self, scores):
        assert to_multiset(ranking.get_top_k(scores, [], "score", 2)) == to_multiset(
            [("d", None, 1), ("a", 5, 2), ("b", 5, 2)]
        )

    def test_bottom_k_ranks_nulls_last(self, scores):
        assert to_multiset(ranking.get_bottom_k(scores, [], "score", 1)) == to_multiset(
            [("c", 1, 1)]
        )

    def test_tie_skips_next_rank(self, scores):
        assert ranking.get_rows_at_rank(scores, [], "score", 3).isEmpty()

    def test_top_ranked_uses_same_null_ordering_and_keeps_ties(self, scores):
        assert to_multiset(ranking.get_top_ranked(scores, [], "score")) == to_multiset(
            [("d", None)]
        )
        assert to_multiset(
            ranking.get_top_ranked(scores.dropna(), [], "score")
        ) == to_multiset([("a", 5), ("b", 5)])
        assert to_multiset(
            ranking.get_top_ranked(scores, [], "score", lowest=True)
        ) == to_multiset([("c", 1)])

    def test_with_rank_matches_top_k(self, scores):
        assert to_multiset(running.with_rank(scores, "score", "rank")) == to_multiset(
            ranking.get_top_k(scores, [], "score", 9)
        )


class TestJoins:
    def test_join_groups_is_null_safe(self, spark):
        df = make_df(spark, "key string, id int", [("a", 1), (None, 2), ("b", 3)])
        groups_df = make_df(spark, "key string, size int", [("a", 10), (None, 20)])
        assert to_multiset(join_groups(df, groups_df, ["key"], "left")) == to_multiset(
            [("a", 1, 10), (None, 2, 20), ("b", 3, None)]
        )

    @pytest.mark.parametrize("words", [1, 1024])
    def test_bloom_filter_has_no_false_negatives_even_when_saturated(
        self, spark, monkeypatch, words
    ):
        monkeypatch.setattr("tallyhouse.operators.joins.FILTER_WORDS", words)
        df = make_df(spark, "key bigint", zip([None, *range(2000)]))
        keys_df = make_df(spark, "key bigint", zip([None, 7, *range(60)]))
        passed, rejected = (
            to_multiset(bloom_filter_rows(df, keys_df, ["key"], how))
            for how in ("semi", "anti")
        )
        assert passed + rejected == to_multiset(df) and (passed.total() < 70) == (
            words > 1
        )
        assert to_multiset(bloom_semi_join(df, keys_df, ["key"])) == to_multiset(
            keys_df.distinct()
        )

    def test_as_of_join_matches_latest_state_at_or_before_event_time(self, spark):
        events_df = make_df(
            spark, "key int, time int", [(1, 1), (1, 2), (1, 4), (1, 9), (2, 5)]
        )
        states_df = make_df(
            spark, "key int, time int, state string", [(1, 2, "old"), (1, 5, None)]
        )
        assert to_multiset(
            as_of_join(events_df, states_df, ["key"], "time")
        ) == to_multiset([(1, 2, "old"), (1, 4, "old"), (1, 9, None)])


class TestQuantiles:
    @given(
        rows=st.lists(
            st.tuples(
                st.sampled_from(["a", "b", None]), st.none() | st.floats(-1e9, 1e9)
            ),
            min_size=60,
        )
    )
    def test_exact_quantiles_match_numpy(self, spark, rows):
        probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
        result_df = quantiles.exact_quantiles(
            make_df(spark, "key string, value double", rows),
            ["key"],
            "value",
            probabilities,
        )
        groups = defaultdict(list)
        for key, value in rows:
            if value is not None:
                groups[key].append(value)
        assert {row.key: list(row[1:]) for row in result_df.collect()} == {
            key: pytest.approx(
                [len(values), *np.quantile(values, list(probabilities.values()))],
                abs=1e-6,
            )
            for key, values in groups.items()
        }

    def test_order_statistics_splits_oversized_buckets_until_ranks_resolve(self, spark):
        values = [
            *range(10**6, 10**6 + 300),
            *[10**9] * 300,
            *range(2**62, 2**62 + 300),
        ]
        ranks = [1, 150, 300, 301, 600, 601, 777, 900]
        result_df = quantiles.order_statistics(
            make_df(spark, "value bigint", zip(values)),
            [],
            "value",
            lambda count: {f"at_{rank}": F.lit(rank) for rank in ranks},
            max_band_values=10,
        )
        assert to_multiset(result_df) == to_multiset(
            [(900, *[values[rank - 1] for rank in ranks])]
        )

    def test_weights_are_treated_as_row_frequencies(self, spark):
        df = make_df(spark, "value int, weight int", [(1, 1), (2, 1), (9, 5)])
        assert to_multiset(
            quantiles.exact_quantiles(df, [], "value", {"median": 0.5}, weight="weight")
        ) == to_multiset([(7, 9)])


def test_running_totals_accumulate_across_buckets(spark):
    rows = [
        (key, bucket, n)
        for key in ("a", None)
        for bucket in (1, 2, None)
        for n in (1, 5, 20)
    ]
    unordered_df = make_df(
        spark, "key string, band int, n int", random.Random(1).sample(rows, len(rows))
    )
    result_df = running.with_running_totals(
        unordered_df, ["key"], ["band"], [F.asc("n")], {"sum": F.col("n")}
    )
    running_totals = list(accumulate([1, 5, 20] * 3))
    assert to_multiset(result_df) == to_multiset(
        (*row, running_total, 78)
        for row, running_total in zip(rows, running_totals * 2)
    )


class TestIntervals:
    def test_empty_range_expands_to_no_points(self, spark):
        ranges_df = make_df(
            spark, "first int, last int", [(1, 2), (3, 1), (5, 5), (None, 2)]
        )
        points_df = intervals.expand_range(
            ranges_df, F.col("first"), F.col("last"), "point"
        )
        assert to_multiset(points_df) == to_multiset([(1, 2, 1), (1, 2, 2), (5, 5, 5)])

    def test_rows_are_repeated_across_blocks(self, spark):
        df = make_df(
            spark, "times bigint", [(0,), (1,), (None,), (65_536,), (200_000,)]
        )
        grouped = intervals.repeat_rows(df, F.col("times"), "n").groupBy("times")
        stats_df = grouped.agg(
            F.count("n"), F.count_distinct("n"), F.min("n"), F.max("n")
        )
        assert to_multiset(stats_df) == to_multiset(
            (times, times, times, 0, times - 1) for times in (1, 65_536, 200_000)
        )

    @given(
        points=st.lists(
            st.integers(-3, 6)
            | st.integers(65_530, 65_540)
            | st.integers(0, 2**63 - 1),
            min_size=30,
        )
    )
    def test_missing_ranges_are_found_within_and_across_blocks(self, spark, points):
        gaps_df = intervals.find_missing_ranges(
            make_df(spark, "key int, n bigint", [(1, n) for n in points]), ["key"], "n"
        )
        sorted_points = sorted(points)
        assert to_multiset(gaps_df) == to_multiset(
            (1, a + 1, b - 1)
            for a, b in zip(sorted_points, sorted_points[1:])
            if b - a > 1
        )

    def test_longest_run_length_matches_brute_force(self, spark):
        subsets = [
            list(subset) for size in range(7) for subset in combinations(range(6), size)
        ]
        result_df = make_df(spark, "numbers array<int>", zip(subsets)).select(
            intervals.longest_run_length(F.col("numbers"))
        )
        run_lengths = [
            [len(list(run)) for _, run in groupby(n - i for i, n in enumerate(subset))]
            for subset in subsets
        ]
        assert [row[0] for row in result_df.collect()] == [
            max(lengths, default=0) for lengths in run_lengths
        ]


class TestCalendar:
    def test_weeks_after_cutoff_share_next_week_number(self, spark):
        dates_df = table(
            spark, "dim_date", make_date_dim_rows(date(2020, 12, 21), date(2021, 1, 17))
        )
        calendar = Calendar.until(dates_df, date(2020, 12, 28))
        weeks_df = calendar.days.select(
            "year_week", "week_no", "reported", calendar.label("week_no")
        ).distinct()
        assert sorted(weeks_df.collect()) == [
            ("2020-W52", 0, True, "2020-W52"),
            ("2020-W53", 1, True, "2020-W53"),
            ("2021-W01", 2, False, None),
            ("2021-W02", 2, False, None),
        ]

    def test_raises_when_week_labels_exceed_limit(self, spark):
        dates_df = spark.range(MAX_WEEKS + 1).selectExpr(
            "string(id) AS year_week", "current_date() AS calendar_date"
        )
        with pytest.raises(ValueError, match="week labels"):
            Calendar.whole(dates_df)


class TestPaging:
    IDS = [1, 2, 2, 2, 2, 2, 2, 2, 7, 8, 2**60]

    @pytest.mark.parametrize("max_skipped", [0, 100])
    def test_consecutive_pages_return_all_rows_in_order(self, spark, max_skipped):
        df = make_df(spark, "id bigint", zip(reversed(self.IDS)))
        pages = [
            paging.page(df, "id", 4, offset, max_skipped).collect()
            for offset in (0, 4, 8, 12)
        ]
        assert [[row.id for row in page] for page in pages] == [
            self.IDS[:4],
            self.IDS[4:8],
            self.IDS[8:],
            [],
        ]

    def test_tail_is_sorted_ascending(self, spark):
        tail_df = paging.tail(
            make_df(spark, "id bigint", zip(reversed(self.IDS))), "id"
        )
        assert [row.id for row in tail_df.collect()] == self.IDS[-5:]

    def test_rejects_negative_offset(self, spark):
        with pytest.raises(ValueError, match="negative"):
            paging.page(spark.range(3), "id", 1, -1)


class TestClusters:
    def test_connected_components_handles_long_chains_hubs_and_self_loops(self, spark):
        edges = [
            *zip(range(60), range(1, 61)),
            *[(100, n) for n in range(101, 150)],
            (7, 6),
            (200, 200),
            (-1, -2),
        ]
        components_df = connected_components(
            make_df(spark, "a bigint, b bigint", edges)
        )
        assert group_by_label(components_df.collect()) == find_connected_components(
            {node for edge in edges for node in edge}, edges
        )

    def test_spelling_clusters_link_single_edits_transitively(self, spark):
        def is_one_edit_apart(a, b):
            a, b = sorted((a, b), key=len)
            if len(a) == len(b):
                return sum(x != y for x, y in zip(a, b)) == 1
            return any(a == b[:n] + b[n + 1 :] for n in range(len(b)))

        words = [
            "".join(letters)
            for size in range(6)
            for letters in product("abé\U0001f3e0", repeat=size)
        ]
        texts = ["", "a", *random.Random(2).sample(words[5:], 90)]
        df = make_df(
            spark,
            "text string, uses int",
            [(text, 1 + 7 * len(text)) for text in texts],
        )
        clusters_df = with_spelling_cluster(df, "text", "uses").select(
            "text", "cluster"
        )
        edges = [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
        assert group_by_label(clusters_df.collect()) == find_connected_components(
            texts, edges
        )


@pytest.mark.parametrize("width", [3, 256])
class TestItemsets:
    CONTENTS = [
        random.Random(n).choices("abcdefghij", k=[1, 2, 3, 4, 14][n % 5])
        for n in range(30)
    ]

    def baskets(self, spark, width):
        rows = [
            (basket_id, item)
            for basket_id, items in enumerate(self.CONTENTS)
            for item in [*items, None]
        ]
        return itemsets.Baskets.of(
            make_df(spark, "basket int, item string", rows), "basket", "item", width
        )

    def counts(self, sizes):
        basket_items = [sorted(set(items)) for items in self.CONTENTS]
        return Counter(
            subset
            for items in basket_items
            for size in sizes
            for subset in combinations(items, size)
        )

    def test_frequent_pairs_match_brute_force(self, spark, width):
        item_counts = self.counts([1])
        expected = [
            (a, b, n, item_counts[a,], item_counts[b,])
            for (a, b), n in self.counts([2]).items()
            if n >= 3
        ]
        assert to_multiset(
            itemsets.find_frequent_pairs(self.baskets(spark, width), 3)
        ) == to_multiset(expected)

    def test_frequent_itemsets_match_brute_force(self, spark, width):
        actual = itemsets.find_frequent_itemsets(
            self.baskets(spark, width), 4
        ).collect()
        expected = [
            (subset, n) for subset, n in self.counts(range(1, 11)).items() if n >= 4
        ]
        assert to_multiset(
            (tuple(row.itemset), row.baskets) for row in actual
        ) == to_multiset(expected)


class TestProfiles:
    def test_numeric_profile_matches_pandas_describe(self, spark):
        values = [1.0, 2.0, 3.0, 4.0, -50.5, None, float("nan")]
        df = make_df(spark, "`rate.net(%)` double", zip(values))
        profile = profiling.profile_numeric(df, df.columns).first()
        assert list(profile) == [
            "rate.net(%)",
            *map(pytest.approx, pd.Series(values).describe()),
        ]

    def test_describes_dates_timestamps_and_booleans_regardless_of_time_zone(
        self, spark
    ):
        # These timestamps fall in a daylight saving gap in the session time zone.
        values = [
            ("1969-12-31", "2022-03-13 02:29:58.5", True),
            ("1970-01-01", "2022-03-13 02:30", False),
            (None,) * 3,
        ]
        df = make_df(spark, "day date, time timestamp_ntz, flag boolean", values)
        day_stats, time_stats, flag_stats = (
            profiling.describe(df).orderBy("column_position").collect()
        )
        assert (day_stats.mean_time, day_stats.p25_time) == (
            datetime(1969, 12, 31, 12),
            datetime(1969, 12, 31, 6),
        )
        assert (time_stats.mean_time, time_stats.max_time) == (
            datetime(2022, 3, 13, 2, 29, 59),
            datetime(2022, 3, 13, 2, 30),
        )
        assert (
            flag_stats.unique_count,
            flag_stats.top_value,
            flag_stats.mean_time,
        ) == (2, "false", None)

    def test_mode_ties_resolve_to_smallest_value(self, spark):
        df = make_df(
            spark,
            "word string, blank string",
            [(word, None) for word in ["b", "b", "a", "a", "", None]],
        )
        profile_df = profiling.profile_categorical(df, df.columns)
        assert to_multiset(profile_df) == to_multiset(
            [("word", 5, 3, "a", 2), ("blank", 0, 0, None, None)]
        )

    def test_sketches_count_empty_strings_and_skip_nulls(self, spark):
        df = make_df(
            spark,
            "word string, blank string",
            [(word, None) for word in ["", "", "a", None, None, None]],
        )
        profile_df = profiling.sketch_categorical(df, df.columns)
        assert to_multiset(profile_df) == to_multiset(
            [("word", 3, 2, "", 2), ("blank", 0, 0, None, None)]
        )
