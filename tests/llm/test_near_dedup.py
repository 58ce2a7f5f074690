"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import near_dedup, near_links
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.frames import to_multiset, make_df
from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows, prose


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def corpus():
    rng = random.Random(3)
    texts = [
        *[apply_random_edits(prose(1, 150), rng.randint(0, 6), rng) for _ in range(80)],
        *[apply_random_edits(prose(2, 150), rng.randint(2, 3), rng) for _ in range(40)],
        *[make_numbered_words("chain", 8 * step, 8 * step + 100) for step in range(25)],
        *[f"{prose(3, 60)} {prose(seed, 15)}" for seed in range(10, 50)],
        *[make_numbered_words("exactly", 0, end) for end in (83, 103)],
        *[make_numbered_words("short", 0, end) for end in (82, 103)],
        *["two words", "Two\tWORDS", "two words more", "a a a a a", "a a a a", "a a a"],
        apply_random_edits(prose(0, 60_000), 500, rng),
    ]
    return make_edge_case_rows() + list(
        zip(rng.sample(range(200, 9000), len(texts)), texts)
    )


def reference_near_dedup(rows, width):
    def get_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 5 * overlap >= 4 * (len(left) + len(right) - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for row_index, (doc_id, _) in enumerate(rows):
        members = [
            member for member, label in enumerate(labels) if label == labels[row_index]
        ]
        representative = min(
            members, key=lambda member: (rows[member][0] is None, rows[member][0])
        )
        yield doc_id, len(shingle_sets[row_index]), rows[representative][
            0
        ], row_index == representative


@pytest.mark.parametrize(("width", "block_places"), [(4, 256), (5, 7)])
def test_components_match_all_pairs_reference(spark, width, block_places):
    result_df = find_near_duplicates(
        documents(spark, corpus()), SimilarityConfig(width), block_places=block_places
    )
    assert to_multiset(result_df.drop("row_key")) == to_multiset(
        reference_near_dedup(corpus(), width)
    )


def test_keeps_one_complete_row_per_component(spark):
    text = prose(1, 100)
    df = documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (None, text),
            (4, None),
            (5, ""),
        ],
    )
    assert to_multiset(drop_near_duplicates(df)) == to_multiset(
        df.filter("doc_id IN (2, 4, 5)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_skips_comparisons_within_large_component(spark):
    side_col = F.least("id", F.lit(3)).alias("side")
    members_df = spark.range(20_000).select(F.col("id").alias("node"), side_col)
    members_df = members_df.withColumns(
        {"bucket": F.lit(0), "band": F.lit(0), "size": F.lit(100)}
    )
    tile_sizes = to_multiset(
        near_links._assign_tiles(
            members_df, near_links.compute_bucket_layouts(members_df, 256)
        ).select("second_block")
    )
    assert tile_sizes.total() < 21_000 and max(tile_sizes.values()) < 350


def test_large_bucket_connects_via_another_hub_when_first_is_dissimilar(
    spark, monkeypatch
):
    def verified_links_spy(members_df, layouts_df, *args):
        max_minor_blocks.append(layouts_df.agg(F.max("minor_blocks")).first()[0])
        return near_links.verified_links(members_df, layouts_df, *args)

    max_minor_blocks = []
    config = SimilarityConfig(shingle_words=1)
    monkeypatch.setattr(near_dedup, "verified_links", verified_links_spy)
    # Identical sketches put all texts in the same LSH buckets, with the unrelated document as the first hub.
    config.sketch, config.bands = lambda hashes: bytes(288), 2
    rows = [
        (0, "stranger"),
        *[(n, f"{make_numbered_words('w', 0, 30)} own{n}") for n in range(1, 200)],
    ]
    result_df = find_near_duplicates(
        make_df(spark, "doc_id long, text string", rows), config, block_places=8
    )
    assert to_multiset(result_df.select("component_id")) == to_multiset(
        [(0,), *[(1,)] * 199]
    ) and max_minor_blocks == [1, 1, 1]


def test_heavily_edited_copies_avoid_all_pairs_comparison_without_losing_edges(
    spark, monkeypatch
):
    def verified_links_spy(members_df, layouts_df, *args):
        tile_row_counts.append(near_links._assign_tiles(members_df, layouts_df).count())
        return near_links.verified_links(members_df, layouts_df, *args)

    tile_row_counts = []
    config = SimilarityConfig(shingle_words=1)
    rng = random.Random(4)
    monkeypatch.setattr(near_dedup, "verified_links", verified_links_spy)
    # Identical sketches put all texts in the same LSH buckets and prevent sketch-based pruning.
    config.sketch, config.bands = lambda hashes: bytes(288), 2
    heavily_edited = [
        apply_random_edits(make_numbered_words("w", 0, 100), 15, rng)
        for _ in range(200)
    ]
    lightly_edited = [
        apply_random_edits(make_numbered_words("w", 0, 100), num_edits, rng)
        for num_edits in range(13)
    ]
    rows = list(
        enumerate(
            [
                *heavily_edited,
                *lightly_edited,
                apply_random_edits(heavily_edited[7], 11, rng),
                " ".join(heavily_edited[9].split()[:80]),
            ]
        )
    )
    result_df = find_near_duplicates(
        make_df(spark, "doc_id long, text string", rows), config, block_places=8
    )
    assert to_multiset(result_df.drop("row_key")) == to_multiset(
        reference_near_dedup(rows, 1)
    ) and sum(tile_row_counts) < 10 * len(rows)


class TestSequentialTest:
    SIMILARITY = SimilarityConfig(shingle_words=1)

    def survivors(self, shared, num_pairs=400):
        num_unique = (200 - shared) // 2
        texts = [
            make_numbered_words(f"p{pair}w", start, start + shared + num_unique)
            for pair in range(num_pairs)
            for start in (0, num_unique)
        ]
        sketches = [
            list(self.SIMILARITY.sketch(self.SIMILARITY.shingle_hashes(text.encode())))
            for text in texts
        ]
        return len(
            self.SIMILARITY.plausible_pairs(
                np.array(sketches), np.arange(2 * num_pairs).reshape(-1, 2)
            )
        )

    def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(self):
        assert (self.survivors(shared=160), self.survivors(shared=100)) == (400, 0)

    def test_higher_miss_probability_prunes_earlier(self):
        aggressive = SimilarityConfig(miss_probability=0.01)
        assert all(
            min_matches > self.SIMILARITY.least_matches[num_compared]
            for num_compared, min_matches in aggressive.least_matches.items()
        )
        assert (
            (1 - 0.8**6) ** aggressive.bands
            <= 0.01
            < (1 - 0.8**6) ** (aggressive.bands - 1)
        )
