"""Min-max hashing of shingle sets (Ji et al., ICDM 2013) and exact comparison of small batches.

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations for a
given signature length. Since they are different elements, the estimate also has lower variance.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from adlogs.llm.arrays import distinct, parent_indices
from adlogs.llm.texts import Words, mix64, permutations

PERMUTATIONS_PER_BAND = 3
# Probability that two sets exactly at the similarity threshold have no matching band.
FALSE_NEGATIVE_RATE = 1e-6

_COLUMNS_PER_PRODUCT = 4096


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
    shingles = Words.between_spaces(texts).shingles(shingle_words, whole_if_short=True)
    return distinct(*shingles)[:2]


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute the signature matrix: one column per set, with a min and a max row per permutation."""
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    signatures = np.zeros((num_permutations, 2, len(offsets) - 1), np.uint32)
    for (minima, maxima), multiplier in zip(
        signatures, permutations(num_permutations), strict=True
    ):
        permuted = hashes * multiplier
        minima[non_empty] = np.minimum.reduceat(permuted, starts)
        maxima[non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * num_permutations, -1)


def bands_needed(similarity: float) -> int:
    """Return the number of LSH bands needed to meet ``FALSE_NEGATIVE_RATE`` at this similarity."""
    band_match_prob = similarity ** (2 * PERMUTATIONS_PER_BAND)
    return (
        math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-band_match_prob))
        if similarity < 1
        else 1
    )


def compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, num_bands: int
) -> np.ndarray:
    """Hash each signature band, returning a matrix of shape (sets, bands)."""
    signatures = compute_signatures(
        shingles, offsets, num_bands * PERMUTATIONS_PER_BAND
    )
    keys = mix64(np.arange(num_bands, dtype=np.uint64))[:, None]
    for values in signatures.reshape(num_bands, 2 * PERMUTATIONS_PER_BAND, -1).swapaxes(
        0, 1
    ):
        keys = mix64(keys + values)
    return keys.T


def find_component_roots(
    shingles: np.ndarray, sizes: np.ndarray, similarity: float
) -> np.ndarray:
    """Return the lowest set index in each set's connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``similarity``.
    """
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    overlaps = _intersection_sizes(shingles, sizes)
    adjacency = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    roots = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        frontier = np.array([root] if roots[root] < 0 else [], int)
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    is_shared = equals_previous | np.append(is_duplicate, False)
    row_idx = parent_indices(sizes)[order][is_shared]
    col_idx = np.cumsum(~equals_previous[is_shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    split_points = np.flatnonzero(np.diff(col_idx // _COLUMNS_PER_PRODUCT)) + 1
    for rows, columns in zip(
        np.split(row_idx, split_points), np.split(col_idx, split_points), strict=True
    ):
        columns = columns % _COLUMNS_PER_PRODUCT
        incidence = np.zeros((len(sizes), columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
