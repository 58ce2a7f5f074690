"""Interleave sources so that every prefix of the output matches the target proportions until a source is exhausted.

This is proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996). A source of weight
``w`` is split into blocks. Its zero-based block ``k`` is released at slot ``floor(k / w)`` and must be
scheduled before slot ``ceil((k + 1) / w)``. Each slot is assigned to the released block with the
earliest deadline. After any number of slots, every source is less than one block from its target share.

Weights are integer slot counts per cycle, so the schedule is periodic. One cycle is computed with a SQL
fold, and each block's turn (its index in the periodic schedule) is derived arithmetically. Only built-in
Spark functions are used.

The turns of an exhausted source are skipped, which redistributes its weight proportionally among the
remaining sources. Each of those stays less than one block from its weight times the number of elapsed turns.
Output slots are numbered consecutively over the turns that are used.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.llm.frames import as_long_id, make_unique_column_name
from tallyhouse.operators.intervals import repeat_rows
from tallyhouse.operators.running import with_range_band, with_running_totals
from tallyhouse.plans.scratch import materialize, materialize_coalesced
from tallyhouse.plans.shaping import get_shuffle_partitions


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for the target proportion of documents from each source.

    ``weights`` are relative. Sources that are omitted or have weight 0 are not scheduled, and the weights
    of empty sources are redistributed among the rest. If ``weights`` is None, a source of ``n`` documents
    has weight ``n ** (1 / temperature)``. Proportions are rounded to whole slots in a cycle of about
    ``resolution`` slots, with at least one per source. Scheduling more than ``resolution`` sources raises
    ``ValueError``.

    ``budget`` is the fraction of scheduled blocks to include, rounded up to a whole block. By default all
    blocks are included, so the weights only affect the order.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    block_documents: int = 4
    resolution: int = 3600
    seed: int = 0
    budget: float = 1.0

    def __post_init__(self):
        if self.temperature <= 0 or self.block_documents < 1 or self.resolution < 1:
            raise ValueError(
                "temperature, block_documents and resolution must be positive"
            )
        if any(not 0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("weights must be finite and not negative")
        if not 0 < self.budget <= 1:
            raise ValueError("budget must be above 0 and at most 1")


def schedule_sources(
    documents: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return one row per input row, with its scheduled position in the mixture.

    Columns: ``doc_id``, ``source``, the source's ``weight`` before any source is exhausted, the row's ``block``
    within the source, that block's ``release``, ``deadline`` and ``slot``, the row's ``position`` in the
    mixture, and ``selected``, which flags the rows within the budget. When a source is exhausted, the others
    continue. A source's last block may be partial, which leaves a gap in the positions.

    Rows within a source are ordered by a seeded hash of their ids. Rows of one source with duplicate or
    null ids are consecutive, in unspecified order. Null is treated as a regular source. Rows of unscheduled
    sources have weight 0 and a null slot, and are not selected. Empty input returns an empty DataFrame.
    """
    rows, plan = _assign_blocks(documents, mixture, id_column, source_column)
    return _apply_schedule(rows, plan, mixture).drop("row")


def mix_sources(
    documents: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    *,
    position_column: str | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, with all input columns, sorted by mixture position.

    ``position_column`` adds or replaces a column with that position, so that later steps can restore the order.
    """
    rows, plan = _assign_blocks(documents, mixture, id_column, source_column)
    if position_column is None and mixture.budget == 1:
        # Turns sort in the same order as slots and can be computed without another shuffle of the full rows.
        # The plan is safe to broadcast: it has at most ``resolution`` rows and stores each turn of the cycle once.
        turn = _scheduled_slot(F.col("block"), F.col("turns"), F.col("cycle")).alias(
            "turn"
        )
        scheduled = rows.join(F.broadcast(plan), "origin").select("row", turn, "place")
        return scheduled.orderBy("turn", "place").select("row.*")
    selected = _apply_schedule(rows, plan, mixture).filter("selected")
    temp_column = make_unique_column_name(documents, "_position")
    mixed = selected.select("row.*", F.col("position").alias(temp_column)).orderBy(
        temp_column
    )
    if position_column is None:
        return mixed.drop(temp_column)
    return mixed.select(
        *map(named, documents.drop(position_column).columns),
        F.col(temp_column).alias(position_column),
    )


def _assign_blocks(
    documents: DataFrame, mixture: MixtureConfig, id_column: str, source_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their ``block`` and offset within it (``place``), and the mixing plan for their sources."""
    rows = documents.select(
        F.struct("*").alias("row"),
        as_long_id(id_column).alias("doc_id"),
        F.struct(named(source_column).cast("string").alias("name")).alias("origin"),
    )
    plan = _build_mixing_plan(
        rows.groupBy("origin").agg(F.count("*").alias("documents")), mixture
    )
    rank = F.col("rank_through") - 1
    block_size = mixture.block_documents
    block_columns = {
        "block": _floor_divide(rank, F.lit(block_size)),
        "place": rank % block_size,
    }
    return _rank_within_sources(rows, mixture.seed).withColumns(block_columns), plan


def _apply_schedule(
    rows: DataFrame, plan: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    # Round the product so that floating-point error cannot add an extra block.
    in_budget = F.col("slot") < F.greatest(
        F.round(F.col("slots") * mixture.budget, 6), F.lit(1)
    )
    return rows.join(_slots(plan), ["origin", "block"], "left").select(
        "doc_id",
        F.col("origin.name").alias("source"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        "block",
        "release",
        "deadline",
        "slot",
        (F.col("slot") * mixture.block_documents + F.col("place")).alias("position"),
        F.coalesce(in_budget, F.lit(False)).alias("selected"),
        "row",
    )


def _slots(plan: DataFrame) -> DataFrame:
    """Compute each block's ``release``, ``deadline`` and ``slot``, and the total ``slots``, counting only used turns."""
    block = F.col("block")
    quota = F.size("turns")
    cycle_length = F.col("cycle")
    turns = {
        "release": _release_slot(block, quota, cycle_length),
        "deadline": _deadline_slot(block, quota, cycle_length),
        "slot": _scheduled_slot(block, F.col("turns"), cycle_length),
    }
    events = repeat_rows(plan, F.col("blocks"), "block").select(
        "origin",
        "block",
        (quota / cycle_length).alias("weight"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("mark"), turn.alias("turn"))
                    for name, turn in turns.items()
                ]
            )
        ),
    )
    is_slot_event = F.col("mark") == "slot"
    sort_keys = [F.col("turn"), is_slot_event]
    banded = with_range_band(events, sort_keys, "band")
    running_counts = with_running_totals(
        banded, [], ["band"], sort_keys, {"taken": is_slot_event.cast("long")}
    )
    preceding_slots = F.col("taken_through") - is_slot_event.cast("long")
    return running_counts.groupBy("origin", "block").agg(
        F.max("weight").alias("weight"),
        F.max("taken_total").alias("slots"),
        *[
            F.max(F.when(F.col("mark") == name, preceding_slots)).alias(name)
            for name in turns
        ],
    )


def _rank_within_sources(rows: DataFrame, seed: int) -> DataFrame:
    """Number each source's rows from 1. The hash's leading bits split each source into uniform bands to avoid skew."""
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    band_bits = get_shuffle_partitions(rows.sparkSession).bit_length() + 1
    banded = rows.withColumn("band", F.shiftright(id_hash, 64 - band_bits))
    return with_running_totals(
        banded, ["origin"], ["band"], [id_hash, F.col("doc_id")], {"rank": F.lit(1)}
    )


def _build_mixing_plan(source_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return one row per scheduled source, with its number of ``blocks`` and its ``turns`` in the ``cycle``."""
    weighted = materialize_coalesced(
        source_counts.withColumn("weight", _source_weight(mixture)).filter(
            F.col("weight") > 0
        )
    )
    if weighted.count() > mixture.resolution:
        raise ValueError(
            f"more than {mixture.resolution} sources: group them, or raise the resolution"
        )
    num_blocks = _floor_divide(
        F.col("documents") + mixture.block_documents - 1, F.lit(mixture.block_documents)
    )
    aggregated = weighted.agg(
        F.sort_array(
            F.collect_list(F.struct("origin", "weight", num_blocks.alias("blocks")))
        ).alias("sources"),
        F.sum("weight").alias("total"),
    ).filter(F.col("total") > 0)

    def compute_quota(source: Column) -> Column:
        # Round twice so that floating-point error in the total cannot change how a .5 tie is rounded.
        return F.greatest(
            F.round(F.round(source.weight / F.col("total") * mixture.resolution, 6)),
            F.lit(1),
        )

    cycle_schedule = materialize(
        aggregated.withColumn(
            "quotas",
            F.transform("sources", lambda source: compute_quota(source).cast("long")),
        )
        .withColumn(
            "cycle",
            F.aggregate(
                "quotas", F.lit(0).cast("long"), lambda acc, quota: acc + quota
            ),
        )
        .withColumn("owners", _earliest_deadline_first(F.col("quotas"), F.col("cycle")))
    )

    def with_turns(source: Column, source_index: Column) -> Column:
        slots = F.sequence(F.lit(0), F.size("owners") - 1)
        return source.withField(
            "turns", F.filter(slots, lambda slot: F.col("owners")[slot] == source_index)
        )

    sources = cycle_schedule.select(
        F.inline(F.transform("sources", with_turns)), "cycle"
    )
    return sources.select("origin", "blocks", "turns", "cycle")


def _source_weight(mixture: MixtureConfig) -> Column:
    if mixture.weights is None:
        return F.pow("documents", 1 / mixture.temperature)
    map_args = [
        F.lit(arg)
        for name, weight in mixture.weights.items()
        if name is not None
        for arg in (name, weight * 1.0)
    ]
    lookup = F.try_element_at(
        F.create_map(*map_args).cast("map<string,double>"), F.col("origin.name")
    )
    return F.when(
        F.col("origin.name").isNull(), float(mixture.weights.get(None, 0))
    ).otherwise(lookup)


def _earliest_deadline_first(quotas: Column, cycle_length: Column) -> Column:
    """Return the index of the source assigned to each slot of one cycle. Ties go to the lowest index."""

    def assign_slot(state: Column, slot: Column) -> Column:
        def build_candidate(block: Column, source_index: Column) -> Column:
            is_released = (
                _release_slot(block, quotas[source_index], cycle_length) <= slot
            )
            deadline = _deadline_slot(block, quotas[source_index], cycle_length)
            return F.when(
                is_released,
                F.struct(deadline.alias("deadline"), source_index.alias("source")),
            )

        def update_state(selected_index: Column) -> Column:
            block_counts = F.transform(
                state.placed,
                lambda count, i: count + (i == selected_index).cast("long"),
            )
            return F.struct(
                block_counts.alias("placed"),
                F.concat(state.owners, F.array(selected_index)).alias("owners"),
            )

        # Wrap the selected index in a one-element array so it is evaluated once rather than once per source.
        return F.transform(
            F.array(F.array_min(F.transform(state.placed, build_candidate)).source),
            update_state,
        )[0]

    initial_state = F.struct(
        F.array_repeat(F.lit(0).cast("long"), F.size(quotas)).alias("placed"),
        F.array().cast("array<int>").alias("owners"),
    )
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), cycle_length - 1),
        initial_state,
        assign_slot,
        lambda state: state.owners,
    )


def _release_slot(block: Column, quota: Column, cycle_length: Column) -> Column:
    return _floor_divide(block * cycle_length, quota)


def _deadline_slot(block: Column, quota: Column, cycle_length: Column) -> Column:
    return _floor_divide((block + 1) * cycle_length + quota - 1, quota)


def _scheduled_slot(block: Column, turns: Column, cycle_length: Column) -> Column:
    return (
        _floor_divide(block, F.size(turns)) * cycle_length
        + turns[(block % F.size(turns)).cast("int")]
    )


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend.cast("long"), divisor.cast("long"))
