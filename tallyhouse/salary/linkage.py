"""Link disclosure records into per-person pay histories, since the source has no person id.

Linkage is deterministic and favours precision over recall. Under each match rule, from strict to loose,
two records form a candidate pair only if each is the *only* match in its year, so people who share a
name are counted rather than compared pairwise. Two records are linked when they are mutual best
matches, so a history is a chain with at most one record per year. People are absent from the data
while they earn less than the disclosure threshold, so a link may span any number of years.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.text import normalize_name, strip_accents
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.spelling import with_spelling_cluster
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import broadcast_if_small
from tallyhouse.salary.pay import deduplicate_records

# Under a loose rule, the salary may change by at most this factor.
MAX_PAY_FACTOR = 1.4

_MATCH_COLUMNS = ("last_name", "first_name", "employer", "job_title")


@dataclass(frozen=True)
class _MatchRule:
    name: str
    same: tuple[str, ...]
    loose: bool = False
    # The name column that may differ by one edit. If it is null, the link is reported as a weaker match.
    slip: str | None = None

    def block(self) -> Column:
        """Hash the exact-match columns into a blocking key, or return null if any of them is null.

        Hash collisions are far rarer than people sharing a name.
        """
        return F.when(
            reduce(and_, [F.col(name).isNotNull() for name in self.same]),
            F.xxhash64(*self.same),
        )

    def evidence(self, earlier: Column, later: Column) -> Column:
        """Return the ``link_rule`` label for two records matched by this rule."""
        if not self.slip:
            return F.lit(self.name)
        is_name_missing = earlier[self.slip].isNull() | later[self.slip].isNull()
        return F.when(is_name_missing, f"{self.slip}_unknown").otherwise(self.name)


_STRICT_RULES = (
    _MatchRule("same_position", ("last_name", "first_name", "employer", "job_title")),
    _MatchRule("same_employer", ("last_name", "first_name", "employer")),
)
_ALL_RULES = (
    *_STRICT_RULES,
    _MatchRule(
        "moved_with_title", ("last_name", "first_name", "job_title"), loose=True
    ),
    _MatchRule("moved", ("last_name", "first_name"), loose=True),
    _MatchRule(
        "first_name_slip",
        ("last_name", "employer", "job_title"),
        loose=True,
        slip="first_name",
    ),
    _MatchRule(
        "last_name_slip",
        ("first_name", "employer", "job_title"),
        loose=True,
        slip="last_name",
    ),
)


def build_pay_histories(records: DataFrame) -> DataFrame:
    """Return each distinct record with its ``person_id`` and a link to that person's previous record.

    ``person_id`` is the id of the person's first record, ``history_position`` is 1-based, and
    ``link_rule`` identifies the match rule. A record without a year forms a single-record history.
    """
    deduped_df = materialize(
        deduplicate_records(records, *_MATCH_COLUMNS, "pay_year", "salary")
    )
    match_keys = materialize(_build_match_keys(deduped_df))
    # Most people stay with their employer. Linking them first leaves fewer ambiguous names for the other rules.
    unlinked_df = match_keys.withColumns(
        {"has_next": F.lit(False), "has_prior": F.lit(False)}
    )
    links = materialize(
        _find_mutual_best_links(unlinked_df, _STRICT_RULES, F.col("years_apart") == 1)
    )
    links = links.union(
        materialize(
            _find_mutual_best_links(
                materialize(_find_chain_endpoints(match_keys, links)),
                _ALL_RULES,
                F.lit(True),
            )
        )
    )

    prior_df = match_keys.select(
        F.col("record_id").alias("prior_record_id"),
        F.col("salary").alias("prior_salary"),
    )
    linked_df = links.join(prior_df, "prior_record_id").join(
        _find_chain_roots(links), "record_id"
    )
    return deduped_df.join(linked_df, "record_id", "left").select(
        "record_id",
        F.coalesce("first_record_id", "record_id").alias("person_id"),
        F.coalesce(F.col("steps") + 1, F.lit(1)).alias("history_position"),
        "pay_year",
        *_MATCH_COLUMNS,
        "salary",
        "prior_record_id",
        "prior_salary",
        "link_rule",
    )


def _build_match_keys(records: DataFrame) -> DataFrame:
    """Normalize case, whitespace and accents in the match columns, and map each employer to its spelling cluster."""

    def normalize_key(name: str) -> Column:
        return F.when(F.trim(name) != "", normalize_name(strip_accents(name)))

    spellings = materialize(
        records.groupBy("employer")
        .count()
        .withColumn("name", normalize_key("employer"))
        .dropna()
    )
    name_counts = spellings.groupBy("name").agg(F.sum("count").alias("records"))
    clusters = spellings.join(
        with_spelling_cluster(name_counts, "name", "records"), "name"
    ).select("employer", "cluster")
    return join_groups(
        records, broadcast_if_small(materialize(clusters)), ["employer"], "left"
    ).select(
        "record_id",
        "pay_year",
        "salary",
        F.col("cluster").alias("employer"),
        *[
            normalize_key(name).alias(name)
            for name in _MATCH_COLUMNS
            if name != "employer"
        ],
    )


def _find_chain_endpoints(match_keys: DataFrame, links: DataFrame) -> DataFrame:
    """Return records that are unlinked in at least one direction, with ``has_next`` and ``has_prior`` flags."""
    has_next_df = links.select(
        F.col("prior_record_id").alias("record_id"), F.lit(True).alias("has_next")
    )
    has_prior_df = links.select("record_id", F.lit(True).alias("has_prior"))
    flagged_df = match_keys.join(has_next_df, "record_id", "left").join(
        has_prior_df, "record_id", "left"
    )
    return flagged_df.fillna({"has_next": False, "has_prior": False}).filter(
        ~F.col("has_next") | ~F.col("has_prior")
    )


def _find_mutual_best_links(
    endpoints: DataFrame, rules: Sequence[_MatchRule], candidate_filter: Column
) -> DataFrame:
    """Return ``(record_id, prior_record_id, link_rule)`` for chain endpoints that are mutual best matches."""
    candidates = _find_candidate_pairs(endpoints, rules).filter(candidate_filter)
    if any(loose_flags := [rule.loose for rule in rules]):
        attributes = endpoints.select(
            "record_id", F.struct("last_name", "first_name", "salary")
        )
        candidates = (
            candidates.join(
                attributes.toDF("prior_record_id", "earlier"), "prior_record_id"
            )
            .join(attributes.toDF("record_id", "later"), "record_id")
            .filter(
                ~F.get(F.lit(loose_flags), "rule_no")
                | _is_plausible_match(F.col("earlier"), F.col("later"))
            )
        )
    order_columns = ["years_apart", "rule_no", "record_id", "prior_record_id"]
    for id_column in ("record_id", "prior_record_id"):
        rank = F.row_number().over(Window.partitionBy(id_column).orderBy(order_columns))
        candidates = candidates.withColumn(f"place_for_{id_column}", rank)
    rule_labels = F.array(
        *[rule.evidence(F.col("earlier"), F.col("later")) for rule in rules]
    )
    link_rule = F.get(rule_labels, "rule_no").alias("link_rule")
    is_mutual_best = (F.col("place_for_record_id") == 1) & (
        F.col("place_for_prior_record_id") == 1
    )
    return candidates.filter(is_mutual_best).select(
        "record_id", "prior_record_id", link_rule
    )


def _find_candidate_pairs(
    endpoints: DataFrame, rules: Sequence[_MatchRule]
) -> DataFrame:
    """Pair unambiguous records from successive years of a block, at most once per record, direction and rule."""

    def get_id_if_unique(is_unlinked: Column) -> Column:
        return F.when(
            F.count_if(is_unlinked) == 1, F.max(F.when(is_unlinked, F.col("record_id")))
        )

    block_years = (
        endpoints.filter(F.col("pay_year").isNotNull())
        .select(
            "*",
            F.posexplode(F.array(*[rule.block() for rule in rules])).alias(
                "rule_no", "block"
            ),
        )
        .filter(F.col("block").isNotNull())
        .groupBy("rule_no", "block", "pay_year")
        .agg(
            get_id_if_unique(~F.col("has_next")).alias("ending_id"),
            get_id_if_unique(~F.col("has_prior")).alias("record_id"),
        )
    )
    block_window = Window.partitionBy("rule_no", "block").orderBy("pay_year")
    return block_years.select(
        "rule_no",
        "record_id",
        F.lag("ending_id").over(block_window).alias("prior_record_id"),
        (F.col("pay_year") - F.lag("pay_year").over(block_window)).alias("years_apart"),
    ).dropna()


def _is_plausible_match(earlier: Column, later: Column) -> Column:
    """Check that salaries are within ``MAX_PAY_FACTOR`` and names are within edit distance 1. Nulls pass."""
    is_similar = F.coalesce(
        safe_divide(later.salary, earlier.salary), F.lit(1.0)
    ).between(1 / MAX_PAY_FACTOR, MAX_PAY_FACTOR)
    for name in ("last_name", "first_name"):
        is_similar &= F.coalesce(
            F.levenshtein(earlier[name], later[name], 1) >= 0, F.lit(True)
        )
    return is_similar


def _find_chain_roots(links: DataFrame) -> DataFrame:
    """Return each linked record's root (``first_record_id``) and its distance from it (``steps``).

    Uses pointer jumping, which doubles the distance covered on each iteration.
    """
    ancestors = links.select(
        "record_id",
        F.col("prior_record_id").alias("first_record_id"),
        F.lit(1).alias("steps"),
    )
    while True:
        next_ancestors = ancestors.toDF("first_record_id", "earlier_id", "more_steps")
        joined_df = materialize(
            ancestors.join(next_ancestors, "first_record_id", "left")
        )
        if joined_df.filter(F.col("earlier_id").isNotNull()).isEmpty():
            return ancestors
        ancestors = joined_df.select(
            "record_id",
            F.coalesce("earlier_id", "first_record_id").alias("first_record_id"),
            (F.col("steps") + F.coalesce("more_steps", F.lit(0))).alias("steps"),
        )
