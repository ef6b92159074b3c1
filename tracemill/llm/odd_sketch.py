"""MinHash signatures, LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014) for shingle sets.

Each MinHash value flips one bit of a bitmap. Values shared by two sets cancel in the XOR of their bitmaps, so its
population count estimates how many differ. The estimate is most precise when similarity is high.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tracemill.llm.arrays import GOLDEN_GAMMA, count_values, mix64
from tracemill.llm.words import hash_strings, split_words

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

# For a pair exactly at the threshold, the band and sketch filters each have a false negative rate of about 1e-6.
MISS_PROBABILITY = 1e-6
_STANDARD_ERRORS = 5.5

_SALTS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_GAMMA)
_PERMUTATIONS = _SALTS.astype(np.uint32) | np.uint32(1)
_SHINGLES_PER_BATCH = 512


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes. Text shorter than `shingle_size` words forms one shingle."""
    words = split_words(texts)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    shingle_hashes = _hash_shingles(word_hashes, shingle_size)
    shingle_sets = []
    for start, stop in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        doc_shingles = (
            shingle_hashes[start : stop - shingle_size + 1]
            if stop - start >= shingle_size
            else _hash_shingles(word_hashes[start:stop], stop - start)
        )
        shingle_sets.append(count_values(doc_shingles)[0])
    return shingle_sets


def compute_minhashes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute each set's MinHash signature: its minimum under each permutation, hashed with a per-permutation salt."""
    minima = np.full((len(shingle_sets), NUM_PERMUTATIONS), 2**32 - 1, np.uint32)
    for set_minima, shingles in zip(minima, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = shingles[start : start + _SHINGLES_PER_BATCH, None].astype(
                np.uint32
            )
            np.minimum(set_minima, (batch * _PERMUTATIONS).min(axis=0), out=set_minima)
    return mix64(minima + _SALTS)


def build_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Build a parity bitmap for each MinHash signature, packed into 64-bit words."""
    sketches = np.zeros((len(minhashes), SKETCH_BITS // 64), np.uint64)
    word, bit = np.divmod(minhashes % np.uint64(SKETCH_BITS), np.uint64(64))
    flat_indices = np.arange(len(minhashes))[:, None] * sketches.shape[1] + word.view(
        np.int64
    )
    np.bitwise_xor.at(
        sketches.ravel(), flat_indices.ravel(), np.uint64(1) << bit.ravel()
    )
    return sketches


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity for each pair of sketches. Dissimilar sets score 0 or slightly above."""
    hamming_distance = np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)
    parity_bias = np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


@dataclass(frozen=True)
class Screen:
    """Prefilter for exact comparison: a pair must share one of `bands` bands of `rows` rows and reach `least_estimate`."""

    bands: int
    rows: int
    least_estimate: float

    @classmethod
    def for_threshold(cls, threshold: float) -> "Screen":
        """Return the strictest prefilter that still accepts pairs with similarity `threshold`."""
        if not 0.1 <= threshold <= 1:
            raise ValueError("The threshold must be from 0.1 to 1.")
        n_differing = 2 * NUM_PERMUTATIONS * (1 - threshold)
        parity_variance = (
            SKETCH_BITS / 4 * math.expm1(4 * n_differing / SKETCH_BITS) - n_differing
        ) / (2 * NUM_PERMUTATIONS) ** 2
        std_error = math.sqrt(
            (threshold * (1 - threshold) + 1 / NUM_PERMUTATIONS) / NUM_PERMUTATIONS
            + parity_variance
        )
        shapes = (
            (bands, rows)
            for rows in range(NUM_PERMUTATIONS, 0, -1)
            for bands in range(1, NUM_PERMUTATIONS // rows + 1)
        )
        bands, rows = next(
            shape
            for shape in shapes
            if (1 - threshold ** shape[1]) ** shape[0] <= MISS_PROBABILITY
        )
        return cls(bands, rows, threshold - _STANDARD_ERRORS * std_error)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        return (
            minhashes[:, : self.bands * self.rows]
            .reshape(len(minhashes), self.rows, self.bands)
            .sum(axis=1)
        )


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    shingle_hashes = word_hashes
    for offset in range(1, shingle_size):
        shingle_hashes = shingle_hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
    return mix64(shingle_hashes)
