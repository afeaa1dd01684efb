"""Detect benchmark contamination in documents using MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. As in LSH Ensemble (Zhu et al., VLDB 2016), items are therefore partitioned by size.
Each partition is searched with overlapping windows of twice its maximum item size. This converts
the containment threshold into a minimum Jaccard similarity, which determines the partition's number
of permutations. An item that shares a MinHash value with a window is a candidate, and is verified
against the shingles of the whole document. Items shorter than a shingle are looked up directly by
the hash of all their words.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlogs.llm.arrays import (
    sizes_to_offsets,
    distinct,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from adlogs.llm.texts import Words, map_texts, permutations, sanitise_text
from adlogs.operators.frames import union_all
from adlogs.sources.scratch import materialize, materialize_and_aggregate

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BLOCK_BYTES = 8 * 1024 * 1024
# Probability of missing an item when a single passage just meets the containment threshold.
FALSE_NEGATIVE_RATE = 1e-6

# Index overhead per item, expressed in equivalent bytes of text.
_ITEM_BYTES = 200
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, shared_shingles: long, item_shingles: long>>"
)
_MATCH_TYPE = pa.struct(
    dict.fromkeys(["item_id", "shared_shingles", "item_shingles"], pa.int64())
)


class _SizePartition(NamedTuple):
    """MinHash index of the items whose shingle count is in ``(size / 2, size]``.

    ``may_be_minimum`` is a prefilter on a hash's low bits that lets most lookups skip binary search.
    """

    size: int
    permutations: int
    minima: np.ndarray
    items: np.ndarray
    may_be_minimum: np.ndarray


class _ShortItemIndex(NamedTuple):
    """Sorted hash index of the items with exactly ``width`` words, too few to form a shingle."""

    width: int
    hashes: np.ndarray
    item_ids: np.ndarray


class _BenchmarkIndex(NamedTuple):
    item_ids: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray
    partitions: list[tuple]
    short_items: list[tuple]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per match between a document and a benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and
    ``containment``, the exact fraction of the item's distinct shingles found in the document.
    Case and punctuation are ignored.

    Documents are never shuffled. The benchmark is indexed and broadcast in blocks of about
    ``block_bytes`` of text, and each block costs one pass over the documents.

    An item shorter than a shingle counts as one shingle and matches any document that contains its
    words consecutively. An item consisting of one common word therefore matches many documents.

    Null texts, texts with no words and items with a null id never match. Benchmark items are
    deduplicated; duplicate documents and documents with a null id are reported as usual. Other
    columns are ignored. The result is empty if either input is empty.
    """
    block_results = [
        documents.select("doc_id", F.inline(match_column))
        for match_column in _build_match_columns(
            benchmark, shingle_words, min_containment, block_bytes
        )
    ]
    return union_all(block_results).selectExpr(
        "*", "shared_shingles / item_shingles AS containment"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    *earlier_columns, last_column = _build_match_columns(
        benchmark, shingle_words, min_containment, block_bytes
    )
    for match_column in earlier_columns:
        # Materialize between passes so that no task holds more than one block's index.
        documents = materialize(documents.filter(F.size(match_column) == 0))
    return documents.filter(F.size(last_column) == 0)


def _build_match_columns(
    benchmark: DataFrame, shingle_words: int, min_containment: float, block_bytes: int
) -> list[Column]:
    """Build one column per benchmark block, listing the items matched in ``text``."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitise_text("text").alias("text")
    )
    items, total_bytes = materialize_and_aggregate(
        items.dropna().distinct(),
        F.sum(F.octet_length("text") + _ITEM_BYTES),
        materialize,
    )
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def build_match_column(block: int) -> Column:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        # Use plain tuples because executors unpickle the broadcast without this package.
        index = items.sparkSession.sparkContext.broadcast(
            (*_build_index(block_items, shingle_words, min_containment),)
        )
        return map_texts(
            "text",
            lambda texts: _search(
                texts, _BenchmarkIndex(*index.value), shingle_words, min_containment
            ),
            _MATCHES_SCHEMA,
        )

    return [build_match_column(block) for block in range(num_blocks)]


def _build_index(
    items: pa.Table, shingle_words: int, min_containment: float
) -> _BenchmarkIndex:
    words = Words.alphanumeric(items["text"].combine_chunks())
    shingles, offsets, _ = distinct(*words.shingles(shingle_words))
    sizes = np.diff(offsets)
    upper_bounds = np.array(
        [1 << (size - 1).bit_length() for size in sizes.tolist()], int
    )
    partitions = []
    for size in np.unique(upper_bounds[sizes > 0]).tolist():
        members = np.flatnonzero((upper_bounds == size) & (sizes > 0))
        num_permutations = _permutations_needed(
            sizes[members].min(), 2 * size, min_containment
        )
        hashes = shingles[concat_ranges(offsets[members], sizes[members])].astype(
            np.uint32
        )
        starts = sizes_to_offsets(sizes[members])[:-1]
        minhashes = np.ravel(
            [
                np.minimum.reduceat(hashes * perm, starts)
                for perm in permutations(num_permutations)
            ]
        )
        order = np.argsort(minhashes)
        prefilter = np.zeros(1 << min(len(minhashes).bit_length() + 6, 25), bool)
        prefilter[minhashes & (len(prefilter) - 1)] = True
        item_indices = np.tile(members.astype(np.int32), num_permutations)[order]
        partitions.append(
            (size, num_permutations, minhashes[order], item_indices, prefilter)
        )
    item_ids = items["item_id"].to_numpy()
    return _BenchmarkIndex(
        item_ids,
        shingles,
        offsets,
        partitions,
        _index_short_items(words, item_ids, shingle_words),
    )


def _index_short_items(
    words: Words, item_ids: np.ndarray, shingle_words: int
) -> list[tuple]:
    sizes, groups = np.diff(words.bounds), []
    for size in np.unique(sizes[(sizes > 0) & (sizes < shingle_words)]).tolist():
        members = np.flatnonzero(sizes == size)
        hashes = words.run_hashes(words.bounds[members], words.bounds[members + 1])
        order = np.argsort(hashes)
        groups.append((size, hashes[order], item_ids[members[order]]))
    return groups


def _permutations_needed(item_size: int, window_size: int, containment: float) -> int:
    overlap = containment * item_size
    jaccard = overlap / (window_size + item_size - overlap)
    return math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-jaccard))


def _search(
    texts: pa.Array, index: _BenchmarkIndex, shingle_words: int, min_containment: float
) -> pa.Array:
    words = Words.alphanumeric(texts)
    shingles, offsets = words.shingles(shingle_words)
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for partition in map(_SizePartition._make, index.partitions):
        for text_idx, candidates in _find_candidates(
            shingles.astype(np.uint32), offsets, partition
        ):
            text_shingles = np.sort(shingles[offsets[text_idx] : offsets[text_idx + 1]])
            sizes = index.bounds[candidates + 1] - index.bounds[candidates]
            item_shingles = index.shingles[
                concat_ranges(index.bounds[candidates], sizes)
            ]
            is_present = (
                text_shingles.take(
                    text_shingles.searchsorted(item_shingles), mode="clip"
                )
                == item_shingles
            )
            overlaps = segment_sums(is_present, sizes_to_offsets(sizes))
            candidate_rows = np.column_stack(
                [index.item_ids[candidates], overlaps, sizes]
            )
            matches[text_idx].extend(
                map(tuple, candidate_rows[overlaps / sizes >= min_containment].tolist())
            )
    for short_index in map(_ShortItemIndex._make, index.short_items):
        for text_idx, item_id in _find_short_matches(words, short_index):
            matches[text_idx].append((item_id, 1, 1))
    return pa.array(matches, pa.list_(_MATCH_TYPE))


def _find_short_matches(
    words: Words, index: _ShortItemIndex
) -> Iterator[tuple[int, int]]:
    """Return one (text index, item id) pair per short item in a text, ignoring repeat occurrences."""
    ngrams, offsets = words.shingles(index.width)
    positions = index.hashes.searchsorted(ngrams)
    hits = np.flatnonzero(index.hashes.take(positions, mode="clip") == ngrams)
    text_indices = offsets.searchsorted(hits, "right") - 1
    text_indices, positions = np.divmod(
        np.unique(text_indices * len(index.hashes) + positions[hits]), len(index.hashes)
    )
    item_counts = (
        index.hashes.searchsorted(index.hashes[positions], "right") - positions
    )
    item_ids = index.item_ids[concat_ranges(positions, item_counts)]
    return zip(
        np.repeat(text_indices, item_counts).tolist(), item_ids.tolist(), strict=True
    )


def _find_candidates(
    hashes: np.ndarray, offsets: np.ndarray, partition: _SizePartition
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (text index, item indices) for each text whose windows share a MinHash with any item."""
    window_to_text, minhashes = _compute_window_minhashes(hashes, offsets, partition)
    minhashes = minhashes.T.ravel()
    prefiltered = np.flatnonzero(
        partition.may_be_minimum[minhashes & (len(partition.may_be_minimum) - 1)]
    )
    positions = partition.minima.searchsorted(minhashes[prefiltered])
    is_hit = partition.minima.take(positions, mode="clip") == minhashes[prefiltered]
    text_indices, starts = np.unique(
        window_to_text[prefiltered[is_hit] // partition.permutations], True
    )
    for text_idx, hits in zip(
        text_indices.tolist(), np.split(positions[is_hit], starts)[1:], strict=True
    ):
        hits = np.unique(hits)
        item_counts = (
            partition.minima.searchsorted(partition.minima[hits], "right") - hits
        )
        yield text_idx, np.unique(partition.items[concat_ranges(hits, item_counts)])


def _compute_window_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, partition: _SizePartition
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and a MinHash matrix of shape (permutations, windows).

    Texts are split into chunks of ``partition.size`` shingles. A window spans a chunk and the next.
    """
    chunk_counts = -(-np.diff(offsets) // partition.size)
    text_indices = parent_indices(chunk_counts)
    starts = offsets[text_indices] + partition.size * concat_ranges(0, chunk_counts)
    last = offsets[text_indices + 1] - 1
    chunks = hashes[np.minimum(np.arange(partition.size)[:, None] + starts, last)]
    minhashes = np.stack(
        [(chunks * perm).min(axis=0) for perm in permutations(partition.permutations)]
    )
    boundary_mask = np.where(
        text_indices[1:] == text_indices[:-1], np.uint32(0), ~np.uint32(0)
    )
    minhashes[:, :-1] = np.minimum(minhashes[:, :-1], minhashes[:, 1:] | boundary_mask)
    return text_indices, minhashes
