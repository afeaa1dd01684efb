"""Scan a block of vectors for a batch of queries, pruning candidates early by partial distance.

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions
follows Beta(d / 2, (D - d) / 2), regardless of the input vectors. A hypothesis test on the partial
distance can therefore rule out distant candidates (Gao and Long, SIGMOD 2023). Vectors are stored
in column blocks, so the remaining dimensions of a pruned candidate are never read.
"""

from typing import NamedTuple

import numpy as np

from adlogs.llm.arrays import concat_ranges

# Allows for float32 rounding error in distances so that ties are not pruned.
_TOLERANCE = 1e-4
# Far enough outside the cosine range that every test passes or every test fails, depending on sign.
_SENTINEL_DISTANCE = 1e6
_NUM_DRAWS = 100_000
_VALUES_PER_STEP = 1 << 20


class Checkpoints(NamedTuple):
    """End offset of each column block and an upper confidence bound on the distance fraction so far."""

    ends: np.ndarray
    shares: np.ndarray


class Vectors(NamedTuple):
    """Original vectors, plus their rotated unit vectors as one matrix per column block."""

    ids: np.ndarray
    originals: np.ndarray
    column_blocks: list[np.ndarray]


def compute_checkpoints(dimensions: int, significance: float) -> Checkpoints:
    """Compute the pruning checkpoints.

    Each rejects a candidate exactly at the threshold with probability at most ``significance``.
    """
    block_width = min(max(dimensions // 4, 8), 64)
    ends = np.append(np.arange(block_width, dimensions, block_width), dimensions)
    rng = np.random.default_rng(0)
    quantiles = [
        np.quantile(
            rng.beta(end / 2, (dimensions - end) / 2, _NUM_DRAWS), 1 - significance
        )
        for end in ends[:-1]
    ]
    return Checkpoints(ends, np.append(quantiles, 1))


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return vectors / _norms(vectors)[:, None]


def column_blocks(rotated: np.ndarray, checkpoints: Checkpoints) -> list[np.ndarray]:
    """Split the columns at the checkpoints into contiguous float32 blocks."""
    return [
        np.ascontiguousarray(block, np.float32)
        for block in np.hsplit(rotated, checkpoints.ends[:-1])
    ]


def scan(
    queries: Vectors,
    thresholds: np.ndarray,
    block: Vectors,
    checkpoints: Checkpoints,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's top ``k`` rows that meet its score threshold, excluding self-matches.

    Returns arrays of query indices, row indices and exact scores.
    """
    left = queries.column_blocks[0]
    right = block.column_blocks[0]
    partial_dist = (
        _squared_norms(left)[:, None] + _squared_norms(right) - 2 * (left @ right.T)
    )
    partial_dist[queries.ids[:, None] == block.ids] = np.inf
    thresholds = _initialise_score_thresholds(
        queries, thresholds, block, partial_dist, k
    )
    # An inner product meets the threshold iff the unit vectors are within this squared distance.
    min_cosine = np.outer(
        thresholds / _norms(queries.originals), 1 / _norms(block.originals)
    )
    max_dist = (
        2
        + _TOLERANCE
        - 2
        * np.clip(min_cosine, -_SENTINEL_DISTANCE, _SENTINEL_DISTANCE).astype(
            np.float32
        )
    )
    active = partial_dist <= np.float32(checkpoints.shares[0]) * max_dist
    (query_idx, row_idx), partial_dist, max_dist = (
        np.nonzero(active),
        partial_dist[active],
        max_dist[active],
    )
    for step in range(1, len(checkpoints.ends)):
        left = queries.column_blocks[step]
        right = block.column_blocks[step]
        partial_dist += _squared_norms(
            left.take(query_idx, axis=0) - right.take(row_idx, axis=0)
        )
        active = np.flatnonzero(
            partial_dist <= np.float32(checkpoints.shares[step]) * max_dist
        )
        query_idx = query_idx[active]
        row_idx = row_idx[active]
        partial_dist = partial_dist[active]
        max_dist = max_dist[active]
    scores = _inner_products(queries.originals, query_idx, block.originals, row_idx)
    order = np.lexsort((block.ids[row_idx], -scores, query_idx))
    order = order[
        (concat_ranges(0, np.bincount(query_idx)) < k)
        & (scores[order] >= thresholds[query_idx[order]])
    ]
    return query_idx[order], row_idx[order], scores[order]


def _initialise_score_thresholds(
    queries: Vectors,
    thresholds: np.ndarray,
    block: Vectors,
    partial_dist: np.ndarray,
    k: int,
) -> np.ndarray:
    """Fill each unset threshold with the lowest score of the ``k`` nearest rows by partial distance."""
    unset = np.flatnonzero(np.isneginf(thresholds))
    if len(block.ids) <= k or not len(unset):
        return thresholds
    candidates = np.argpartition(partial_dist[unset], k - 1, axis=1)[:, :k].ravel()
    scores = _inner_products(
        queries.originals, np.repeat(unset, k), block.originals, candidates
    )
    thresholds = thresholds.copy()
    thresholds[unset] = scores.reshape(-1, k).min(axis=1)
    return thresholds


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(_squared_norms(rows), np.finfo(rows.dtype).tiny))


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing in dimension order so equal vectors tie exactly on any machine."""
    scores = np.empty(len(left_rows))
    batch_size = _VALUES_PER_STEP // left.shape[1] + 1
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            left[left_rows[batch]] * right[right_rows[batch]], axis=1
        )[:, -1]
    return scores
