"""Test source mixing against a reference earliest-deadline-first (EDF) scheduler."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.llm.mixing import MixtureConfig, mix_sources, schedule_sources
from tests.frames import to_multiset
from tests.llm.corpus import documents

COLUMNS = "doc_id long, source string"


def sources(spark, doc_counts):
    return documents(spark, enumerate(Counter(doc_counts).elements()), COLUMNS)


def schedule_earliest_deadline_first(weights, num_slots):
    scheduled, order = Counter(), []
    for slot in range(num_slots):
        released = [
            source
            for source, weight in weights.items()
            if math.floor(scheduled[source] / weight) <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: (
                    math.ceil((scheduled[source] + 1) / weights[source]),
                    source,
                ),
            )
        )
        scheduled[order[-1]] += 1
    return order


def schedule_until_all_exhausted(weights, block_counts):
    num_slots = max(
        math.ceil(block_counts[source] / weight) for source, weight in weights.items()
    )
    remaining, order = Counter(block_counts), []
    for source in schedule_earliest_deadline_first(weights, num_slots):
        if remaining[source]:
            order.append(source)
            remaining[source] -= 1
    return order


@pytest.mark.parametrize("parts", [(5, 3, 2), (90, 2, 2, 2, 2, 2), (1, 1, 1)])
def test_schedule_follows_edf_with_lag_below_one_block(spark, parts):
    weights = {f"s{i}": Fraction(part, sum(parts)) for i, part in enumerate(parts)}
    config = MixtureConfig(
        {source: float(weight) for source, weight in weights.items()}, block_documents=2
    )
    rows = (
        schedule_sources(sources(spark, dict.fromkeys(weights, 400)), config)
        .orderBy("position")
        .collect()
    )
    assert all(
        row.release <= row.slot < row.deadline
        and row.weight == float(weights[row.source])
        for row in rows
    )
    selected = [row for row in rows if row.selected]
    assert [row.position for row in selected] == list(range(len(selected)))
    order = [row.source for row in selected[::2]]
    assert selected == rows and order == schedule_until_all_exhausted(
        weights, dict.fromkeys(weights, 200)
    )
    unbounded_order = schedule_earliest_deadline_first(weights, len(order) + 1)
    first_empty_slot = next(
        slot
        for slot, source in enumerate(unbounded_order)
        if unbounded_order[:slot].count(source) == 200
    )
    assert order[:first_empty_slot] == unbounded_order[:first_empty_slot]
    for num_slots in range(first_empty_slot + 1):
        assert all(
            abs(order[:num_slots].count(source) - weight * num_slots) < 1
            for source, weight in weights.items()
        )


def test_cycle_repeats_and_weights_default_to_sqrt_of_source_size(spark):
    config = MixtureConfig(block_documents=1, resolution=6)
    doc_counts = {"hot": 900, "warm": 400, "cool": 100}
    mixed_rows = mix_sources(sources(spark, doc_counts), config).collect()
    weights = {"hot": Fraction(1, 2), "warm": Fraction(1, 3), "cool": Fraction(1, 6)}
    assert len(mixed_rows) == 1400 and [
        row.source for row in mixed_rows
    ] == schedule_until_all_exhausted(weights, doc_counts)


def test_single_null_source_row_does_not_truncate_mix(spark):
    doc_counts = {f"s{i}": 500 for i in range(20)}
    assert mix_sources(sources(spark, doc_counts)).count() == 10_000
    with_null_df = sources(spark, {**doc_counts, None: 1})
    assert (
        mix_sources(with_null_df).count()
        == schedule_sources(with_null_df).where("selected").count()
        == 10_001
    )


def test_budget_selects_prefix_of_full_mix(spark):
    df = sources(spark, {"a": 316, "b": 80, None: 1})
    all_ids = [row.doc_id for row in mix_sources(df).collect()]
    budgeted_rows = mix_sources(
        df, MixtureConfig(budget=0.55), position_column="position"
    ).collect()
    assert [row.doc_id for row in budgeted_rows] == all_ids[: 54 * 4 + 1]
    assert {row.position // 4 for row in budgeted_rows} == set(range(55))


def test_schedule_depends_on_seed_but_not_partitioning(spark):
    many_partitions_spark = spark.newSession()
    many_partitions_spark.conf.set("spark.sql.shuffle.partitions", "17")
    runs = [(spark, 0), (many_partitions_spark, 0), (spark, 1)]
    schedules = [
        to_multiset(
            schedule_sources(
                sources(session, {"a": 60, "b": 30}), MixtureConfig(seed=seed)
            )
        )
        for session, seed in runs
    ]
    assert schedules[0] == schedules[1] != schedules[2]


def test_handles_nulls_duplicates_and_unweighted_sources(spark):
    df = documents(
        spark,
        [(1, "a"), (1, "a"), (None, None), (None, None), (2, "unnamed"), (3, "zero")],
        COLUMNS,
    )
    config = MixtureConfig({"a": 1, None: 1, "zero": 0, "absent": 5}, block_documents=1)
    assert to_multiset(
        schedule_sources(df, config).select("source", "weight", "position", "selected")
    ) == to_multiset(
        [
            (None, 0.5, 0, True),
            ("a", 0.5, 1, True),
            (None, 0.5, 2, True),
            ("a", 0.5, 3, True),
        ]
        + [("unnamed", 0, None, False), ("zero", 0, None, False)]
    )
    mixed_df = mix_sources(df, config)
    assert mixed_df.dtypes == df.dtypes and to_multiset(mixed_df) == to_multiset(
        df.where("source = 'a' OR source IS NULL")
    )
    assert [
        row.position
        for row in mix_sources(df, config, position_column="position").collect()
    ] == [0, 1, 2, 3]


def test_empty_input_or_weights_return_no_rows(spark):
    assert schedule_sources(sources(spark, {})).isEmpty()
    assert mix_sources(sources(spark, {"a": 2}), MixtureConfig({})).isEmpty()


def test_rejects_invalid_mixture_config(spark):
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"a": -1})
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=0)
    with pytest.raises(ValueError, match="more than 2 sources"):
        schedule_sources(
            sources(spark, {"a": 1, "b": 1, "c": 1}), MixtureConfig(resolution=2)
        )


def test_plan_has_no_python_udfs_and_prunes_text_column(spark, small_tables):
    schedule_df = schedule_sources(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    )
    plan = schedule_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "text"))
