"""Block-wise vector scanning with early pruning of candidates that are already too distant.

Implements adaptive dimension sampling (Gao and Long, 2023). After a random rotation, the fraction of
any squared distance in the first ``m`` of ``d`` dimensions follows Beta(m / 2, (d - m) / 2).
A candidate is pruned when its partial distance rejects the hypothesis that it beats the query's
current k-th best. Vectors are stored as unit vectors and norms, because an inner product exceeds
``t`` exactly when the squared distance between the unit vectors is below ``2 - 2 t / (|q| |x|)``.
"""

from typing import NamedTuple

import numpy as np

BLOCK_DIMENSIONS = 16

# Keeps float32 rounding error in the unit vectors from pruning a valid candidate.
_ROUNDING_TOLERANCE = 1e-4
# Below this fraction of active pairs, indexing them directly is cheaper than a dense matrix product.
_DENSITY_THRESHOLD = 1 / 32
_ELEMENTS_PER_BATCH = 1 << 20


class Vectors(NamedTuple):
    """Ids, original vectors, norms, and rotated unit vectors with shape ``[block, vector, dimension]``."""

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    blocks: np.ndarray

    def pick(self, indices: np.ndarray | slice) -> "Vectors":
        """Return the vectors at the given indices."""
        return Vectors(
            self.ids[indices],
            self.originals[indices],
            self.lengths[indices],
            self.blocks[:, indices],
        )


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a random matrix with orthonormal rows that rotates vectors and pads them to whole blocks."""
    padded_dimensions = -(-dimensions // BLOCK_DIMENSIONS) * BLOCK_DIMENSIONS
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_dimensions, dimensions))
    )
    return (q * np.sign(np.diag(r))).T


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms. Components are scaled first to avoid overflow and underflow."""
    scale = np.abs(vectors).max(1, keepdims=True).astype(np.float64)
    scaled = vectors / scale
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (norms * scale)[:, 0]


def rotate_vectors(
    ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray
) -> Vectors:
    """Normalize and rotate query or candidate vectors, and split them into blocks for scanning."""
    unit_vectors, norms = normalize_vectors(vectors)
    blocks = (unit_vectors @ rotation).reshape(
        -1, rotation.shape[1] // BLOCK_DIMENSIONS, BLOCK_DIMENSIONS
    )
    return Vectors(
        ids, vectors, norms, np.ascontiguousarray(blocks.transpose(1, 0, 2), np.float32)
    )


def compute_pruning_thresholds(num_blocks: int, significance: float) -> np.ndarray:
    """Return, per block, the cumulative fraction of squared distance exceeded with probability ``significance``."""
    thresholds = np.ones(num_blocks, np.float32)
    grid = (np.arange(8192) + 0.5) / 8192
    for num_scanned in range(1, num_blocks if significance else 0):
        alpha = num_scanned * BLOCK_DIMENSIONS / 2
        beta = (num_blocks - num_scanned) * BLOCK_DIMENSIONS / 2
        log_density = (alpha - 1) * np.log(grid) + (beta - 1) * np.log1p(-grid)
        cumulative = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds[num_scanned - 1] = grid[
            np.searchsorted(cumulative, (1 - significance) * cumulative[-1])
        ]
    return thresholds


def prune_candidate_pairs(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass the pruning test after every block."""
    # Distances and bounds are halved: the distance is (|q|^2 + |x|^2) / 2 - q.x over the blocks scanned so far.
    cosines = (min_scores / queries.lengths)[:, None] / candidates.lengths
    bounds = (1 + _ROUNDING_TOLERANCE - np.clip(cosines, -1e6, 1e6)).astype(np.float32)
    distances = np.zeros_like(bounds)
    block_iter = zip(queries.blocks, candidates.blocks, thresholds)
    for query_block, candidate_block, threshold in block_iter:
        distances += (
            _augment_with_norms(query_block, 1)
            @ _augment_with_norms(-candidate_block, -1).T
        )
        is_active = distances <= bounds * threshold
        if np.count_nonzero(is_active) < _DENSITY_THRESHOLD * is_active.size:
            break
        np.putmask(distances, ~is_active, np.inf)
    rows, columns = np.nonzero(is_active)
    distances = distances[rows, columns]
    bounds = bounds[rows, columns]
    for query_block, candidate_block, threshold in block_iter:
        diffs = query_block[rows] - candidate_block[columns]
        distances += np.einsum("pd,pd->p", diffs, diffs) / 2
        is_active = distances <= bounds * threshold
        rows = rows[is_active]
        columns = columns[is_active]
        distances = distances[is_active]
        bounds = bounds[is_active]
    return rows, columns


def _augment_with_norms(block: np.ndarray, column_order: int) -> np.ndarray:
    """Append two columns so that a single matrix product also adds both halved squared norms."""
    extra_columns = [
        np.einsum("vd,vd->v", block, block) / 2,
        np.ones(len(block), np.float32),
    ]
    return np.column_stack([block, *extra_columns[::column_order]])


class TopKCandidates:
    """Running top-k candidates per query, ranked by exact score and then by smaller id. Empty slots have list -1."""

    def __init__(self, queries: Vectors, k: int):
        self._queries = queries
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).max)
        self.lists = np.full(self.scores.shape, -1, np.int32)

    def scan(
        self,
        query_rows: np.ndarray,
        candidates: Vectors,
        list_id: int,
        thresholds: np.ndarray,
    ) -> None:
        """Update the top k of the queries at ``query_rows`` with the candidates, excluding each query's own id."""
        rows, columns = prune_candidate_pairs(
            self._queries.pick(query_rows),
            self.scores[query_rows, -1],
            candidates,
            thresholds,
        )
        rows = query_rows[rows]
        ids = candidates.ids[columns]
        scores = _inner_products(
            self._queries.originals, rows, candidates.originals, columns
        )
        kth_score = self.scores[rows, -1]
        kth_id = self.ids[rows, -1]
        qualifies = (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        ) & (ids != self._queries.ids[rows])
        self._merge(rows[qualifies], scores[qualifies], ids[qualifies], list_id)

    def _merge(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, list_id: int
    ) -> None:
        changed = np.flatnonzero(np.bincount(rows))
        k = self.scores.shape[1]
        scores = np.append(self.scores[changed], scores)
        ids = np.append(self.ids[changed], ids)
        list_ids = np.append(self.lists[changed], np.full(len(rows), list_id))
        rows = np.append(changed.repeat(k), rows)
        order = np.lexsort((ids, -scores, rows))
        top_k = order[np.searchsorted(rows[order], changed)[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed], self.lists[changed] = (
            scores[top_k],
            ids[top_k],
            list_ids[top_k],
        )


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products in double precision with a fixed summation order, so equal vectors tie exactly."""
    scores = np.empty(len(left_rows))
    batch_size = max(1, _ELEMENTS_PER_BATCH // left.shape[1])
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.multiply(
            left[left_rows[batch]], right[right_rows[batch]], dtype=np.float64
        ).sum(1)
    return scores
