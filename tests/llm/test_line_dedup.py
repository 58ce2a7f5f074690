"""Test line deduplication against a pure-Python reference on synthetic text."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tests.frames import to_multiset
from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows, prose

SHARED_LINES = [
    "Accept cookies",
    " accept COOKIES\r",
    "É",
    "é",
    "ab",
    "",
    "\t",
    " x",
    "x",
]


def corpus():
    rng = random.Random(1)
    lines = [*SHARED_LINES, *(prose(seed, 5) for seed in range(60))]
    return make_edge_case_rows() + [
        (200 + i, "\n".join(rng.choices(lines, k=6))) for i in range(40)
    ]


def reference_line_dedup(rows, min_documents, min_length, keep_first):
    def normalize_line(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_counts = Counter(
        key
        for _, text in rows
        for key in set(map(normalize_line, (text or "").split("\n")))
    )
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, kept_lines = (text or "").split("\n"), []
        for line, key in zip(lines, map(normalize_line, lines)):
            if (
                len(key) < min_length
                or doc_counts[key] < min_documents
                or (keep_first and key not in seen)
            ):
                kept_lines.append(line)
            seen.add(key)
        results[doc_id, text] = (
            doc_id,
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return to_multiset(results[row] for row in rows)


@pytest.mark.parametrize(
    ("rule", "tuning"),
    [
        ((2, 1, True), {}),
        ((4, 2, False), {}),
        ((3, 0, False), {"max_broadcast_words": 0}),
        ((2, 1, True), {"filter_bits_per_line": 0.01}),
    ],
    ids=[
        "first kept",
        "all dropped",
        "filter too large to broadcast",
        "saturated filter",
    ],
)
def test_line_dedup_matches_reference(spark, rule, tuning):
    options = dict(zip(("min_documents", "min_length", "keep_first"), rule))
    assert to_multiset(
        remove_repeated_lines(documents(spark, corpus()), **options, **tuning)
    ) == reference_line_dedup(corpus(), *rule)


def test_keeps_lines_repeated_only_within_one_document(spark):
    result_df = remove_repeated_lines(
        documents(spark, [(1, "a\na\nmenu\nMenu"), (2, "menu")])
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, "a\na\nmenu", 4, 1), (2, "", 1, 1)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(30_000, numPartitions=3).union(
        spark.range(300, numPartitions=1)
    )
    hashes_df = hashes_df.withColumn("hash", F.xxhash64("id"))
    num_words = 30_000 // 4
    candidates_df = line_dedup._apply_bloom_filter(
        hashes_df,
        line_dedup.build_duplicate_bloom_filter(hashes_df, num_words),
        num_words,
    )
    counts = dict(candidates_df.groupBy(F.col("id") < 300).count().collect())
    assert counts[True] == 600 and counts[False] < 300


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
