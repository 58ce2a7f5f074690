"""Test inner-product nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallyhouse.llm import dimension_scan
from tallyhouse.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    estimate_probes_for_recall,
    search,
)
from tests.frames import to_multiset
from tests.llm.corpus import documents


def embeddings(spark, rows, element_type="double"):
    return documents(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_knn(vectors, k):
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


def compute_recall(results, vectors, k):
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_knn(vectors, k)
    }
    assert len(results) == len(ground_truth)
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12)
        for row in results
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_recall_on_unclustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((2000, 50)) * rng.lognormal(0, 0.5, (2000, 1))
    df = embeddings(spark, enumerate(vectors))
    assert (
        compute_recall(
            find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10).collect(),
            vectors,
            10,
        )
        >= 0.93
    )


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((30, 64))[np.arange(1500) % 30]
        + rng.normal(0, 0.3, (1500, 64))
    ).astype("f4")
    df = embeddings(spark, enumerate(vectors), "float")
    index = build_index(df)
    queries_df = df.filter("vec_id % 20 = 0")
    probes = estimate_probes_for_recall(index, queries_df, 10, 0.97)
    assert probes <= len(index.centroids) / 5
    assert (
        compute_recall(
            search(index, queries_df, 10, probes=probes).collect(),
            vectors.astype(float),
            10,
        )
        >= 0.93
    )


def test_identical_vectors_do_not_skew_shards_and_ties_break_by_id(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 20))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors))
    index = build_index(df, shard_rows=100)
    shard_sizes = to_multiset(
        index.segments.selectExpr("shard", "explode(ids)").select("shard")
    )
    assert shard_sizes.total() == 900 and max(shard_sizes.values()) < 140
    exact_df = search(
        index,
        df.filter("vec_id % 20 = 0"),
        5,
        probes=len(index.centroids),
        significance=0,
        group_rows=20,
    )
    assert to_multiset(exact_df) == to_multiset(brute_force_knn(vectors, 5))


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = list(enumerate(np.random.default_rng(3).standard_normal((600, 20))))
    index = build_index(embeddings(spark, rows + rows[:1] * 300), shard_rows=100)
    shard_sizes = to_multiset(
        index.segments.selectExpr("shard", "explode(ids)").select("shard")
    )
    assert shard_sizes.total() == 900 and max(shard_sizes.values()) < 140


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [(10, [1.0, 0.0]), (11, [-2.0, 1e150]), (12, [3.0]), (12, [3.0])]
    df = embeddings(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 1.0]), *valid_rows]
    )
    assert to_multiset(
        find_nearest_neighbours(df, df.filter("vec_id IS DISTINCT FROM 11"), 20)
    ) == to_multiset(
        [
            (10, 1, 12, 3),
            (10, 2, 12, 3),
            (10, 3, 11, -2),
            (12, 1, 10, 3),
            (12, 2, 11, -6),
        ]
    )


def test_empty_candidates_or_queries_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ]:
        assert not find_nearest_neighbours(vectors_df, queries_df, 3).collect()


def test_prunes_most_candidates_early_with_false_negative_rate_at_significance_level():
    rng = np.random.default_rng(3)
    rotation = dimension_scan.random_rotation(128, 0)
    thresholds = dimension_scan.compute_pruning_thresholds(8, 0.01)
    unit_vectors, _ = dimension_scan.normalize_vectors(
        rng.standard_normal((20_000, 128))
    )
    vectors = dimension_scan.rotate_vectors(np.arange(20_000), unit_vectors, rotation)
    partial_sq_norms = (vectors.blocks.astype(float) ** 2).sum(2).cumsum(0)
    assert (partial_sq_norms[:-1] > thresholds[:-1, None]).mean(1) == pytest.approx(
        [0.01] * 7, abs=0.003
    )
    halfway_candidates, _ = dimension_scan.prune_candidate_pairs(
        vectors.pick(slice(1)), np.array([0.5]), vectors, thresholds[:4]
    )
    assert 1 <= len(halfway_candidates) < 400
