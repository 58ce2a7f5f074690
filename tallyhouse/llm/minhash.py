"""Word shingling, MinHash sketches, and sequential Bayesian tests on pairs of sketches.

The test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search" (2012), in the pruning-only variant that verifies remaining candidates exactly.
"""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

Count = Column | np.ndarray | int

_HASHES_PER_BATCH = 32
_SHINGLES_PER_BATCH = 512
_MIXER_64 = np.uint64(0x9E3779B97F4A7C15)
_MIXER_32 = np.uint32(0x9E3779B1)
# A sketch stores one byte per minimum, so different minima collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


class SimilarityConfig:
    """Similarity and recall settings for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its
    distinct n-grams of ``shingle_words`` words; a shorter text is a single shingle, and a text without
    words has none. Texts are near-duplicates if their sets' Jaccard similarity is at least ``threshold``.

    ``miss_probability`` controls both banding and pruning. There are enough bands of ``band_hashes`` hashes
    that a pair exactly at the threshold shares none with at most this probability. A candidate is
    pruned once its posterior probability of reaching the threshold falls below it.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-6,
        band_hashes: int = 6,
    ):
        if (
            shingle_words < 1
            or band_hashes < 1
            or not 0 < threshold < 1
            or not 0 < miss_probability < 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold and the probability between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.band_hashes = band_hashes
        self.bands = math.ceil(
            math.log(miss_probability) / math.log1p(-(threshold**band_hashes))
        )
        num_hashes = _HASHES_PER_BATCH * math.ceil(
            self.bands * band_hashes / _HASHES_PER_BATCH
        )
        self.least_matches = {
            num_compared: _compute_min_matches(
                num_compared, threshold, miss_probability
            )
            for num_compared in range(
                _HASHES_PER_BATCH, num_hashes + 1, _HASHES_PER_BATCH
            )
        }
        self._multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=(num_hashes, 1), dtype=np.uint32
            )
            | 1
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's set of word shingles."""
        words = text.lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes[:-1] * _MIXER_64
            hashes ^= hashes >> 29
            hashes += word_hashes[offset:]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sketch(self, hashes: np.ndarray) -> bytes:
        """Compute the MinHash sketch, storing one byte of the minimum under each permutation."""
        elements = (hashes >> 32).astype(np.uint32) | 1
        minima = np.full(len(self._multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(elements), _SHINGLES_PER_BATCH):
            np.minimum(
                minima,
                (self._multipliers * elements[start : start + _SHINGLES_PER_BATCH]).min(
                    1
                ),
                out=minima,
            )
        return (minima * _MIXER_32 >> 24).astype(np.uint8).tobytes()

    def plausible_pairs(self, sketches: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Compare row pairs of ``sketches`` in batches of hashes, pruning each as soon as it has too few matches."""
        matches = np.zeros(len(pairs), np.int64)
        for num_compared, min_matches in self.least_matches.items():
            if not len(pairs):
                break
            batch = sketches[:, num_compared - _HASHES_PER_BATCH : num_compared]
            matches += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def share_band_before(
        self, band: int, sketches: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that also collide in an earlier band."""
        earlier_bands = sketches[:, : band * self.band_hashes]
        is_match = earlier_bands[pairs[:, 0]] == earlier_bands[pairs[:, 1]]
        return is_match.reshape(len(pairs), band, self.band_hashes).all(2).any(1)

    def is_reached(
        self, intersection: Count, size_sum: Count
    ) -> Column | np.ndarray | bool:
        """Check the Jaccard threshold in exact arithmetic, given the intersection size and the sum of the set sizes."""
        return (
            intersection * self.threshold.denominator
            >= (size_sum - intersection) * self.threshold.numerator
        )


def _compute_min_matches(
    num_compared: int, threshold: float, miss_probability: float
) -> int:
    """Return the fewest matches where P(similarity >= threshold) reaches ``miss_probability``, under a flat prior."""
    similarity = (np.arange(4000) + 0.5) / 4000
    match_probability = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    matches = np.arange(num_compared + 1)[:, None]
    log_likelihood = matches * np.log(match_probability) + (
        num_compared - matches
    ) * np.log1p(-match_probability)
    posterior = np.exp(log_likelihood - log_likelihood.max(1, keepdims=True))
    tail_probability = posterior[:, similarity >= threshold - 1 / 4000].sum(
        1
    ) / posterior.sum(1)
    return int(np.argmax(tail_probability >= miss_probability))
