"""Find the campaigns with the highest audience overlap.

The overlap of two campaigns is the sum, over all audiences, of the smaller of their impression
shares. Campaigns are partitioned into blocks and each pair of blocks is compared once, so the
result is exact. Comparisons grow quadratically with the number of campaigns, but a task holds only
two blocks at a time.

Campaigns with the same main audiences share a block, so each has close rivals in its own block.
These give it a lower bound (floor) on overlap, and each block comparison emits only the few
candidates above that bound.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.frames import sum_columns
from adlogs.operators.grouping import group_by_campaign
from adlogs.operators.joins import broadcast_if_small, join_null_safe
from adlogs.operators.ranking import (
    top_per_group,
    with_row_numbers,
    with_running_totals,
)
from adlogs.schema import AUDIENCE_COLUMNS
from adlogs.sources.cleaned import read_cleaned_export
from adlogs.sources.scratch import checkpoint, materialize, materialize_and_aggregate

# Approximate limits on campaigns and shares per block. Neither affects the results.
BLOCK_CAMPAIGNS = 16_384
SHARES_PER_BLOCK = 1_000_000

_OVERLAP_SCHEMA = "campaign_id long, rival_id long, overlap double"


class _CampaignBlock(NamedTuple):
    """A sparse (CSR) matrix of impression shares, with one row per campaign, sorted by ID.

    ``bounds`` holds each campaign's offsets into ``audiences`` and ``shares``, sorted by audience.
    ``floors`` holds an exclusive lower bound on each campaign's overlap with its top rivals.
    """

    campaign_ids: np.ndarray
    bounds: np.ndarray
    audiences: np.ndarray
    shares: np.ndarray
    floors: np.ndarray


# A block's arrays are serialised as raw bytes, which Spark passes through without conversion.
_BLOCK_DTYPES = ("<i8", "<i8", "<i8", "<f8", "<f8")


def find_top_rivals(cleaned_df: DataFrame, count: int = 5) -> DataFrame:
    """Return up to ``count`` rivals per campaign by ``overlap``, among those sharing an audience."""
    top_k = max(count, 1)

    def compare_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, arrays, other_block, other_arrays in zip(
                *batch.columns, strict=True
            ):
                left = _deserialise_block(arrays)
                right = (
                    left if block == other_block else _deserialise_block(other_arrays)
                )
                yield from _compare_blocks(left, right, top_k)

    blocks = _build_blocks(cleaned_df, top_k)
    # This hint makes tasks read the checkpointed blocks instead of shuffling a copy for each pair.
    other_blocks = blocks.toDF("other_block", "other_arrays").hint(
        "shuffle_replicate_nl"
    )
    candidates = blocks.join(other_blocks, F.expr("block <= other_block")).mapInArrow(
        compare_block_pairs, _OVERLAP_SCHEMA
    )
    top_rivals = top_per_group(
        candidates, ["campaign_id"], [F.desc("overlap"), "rival_id"], count
    )
    return top_rivals.select("campaign_id", "place", "rival_id", "overlap")


def audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return each campaign's top five rivals by audience overlap in the latest export."""
    return find_top_rivals(read_cleaned_export(spark, source, drop_empty=False))


def _build_blocks(cleaned_df: DataFrame, count: int) -> DataFrame:
    """Return one row of serialised ``arrays`` per ``block``, with floors for ``count`` rivals."""

    def serialise_block(table: pa.Table) -> pa.Table:
        arrays_with_dtypes = zip(
            _create_block(table, count), _BLOCK_DTYPES, strict=True
        )
        arrays = [array.astype(dtype).tobytes() for array, dtype in arrays_with_dtypes]
        return pa.table({"block": table["block"][:1], "arrays": [arrays]})

    served_ads = cleaned_df.filter("xyz_campaign_id IS NOT NULL AND impressions > 0")
    reach = materialize(
        group_by_campaign(served_ads, *AUDIENCE_COLUMNS).agg(
            *sum_columns("impressions")
        )
    )
    campaigns, num_blocks = _assign_blocks(reach)
    audiences = broadcast_if_small(
        with_row_numbers(
            reach.select(*AUDIENCE_COLUMNS).distinct(), [], AUDIENCE_COLUMNS
        )
    )
    return checkpoint(
        join_null_safe(
            reach.join(audiences, list(AUDIENCE_COLUMNS)), campaigns, ["campaign_id"]
        )
        .selectExpr(
            "block",
            "campaign_id",
            "position AS audience",
            "impressions / total AS share",
        )
        # Each pair of partitions becomes a task, so use one partition per block.
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(serialise_block, "block int, arrays array<binary>")
    )


def _assign_blocks(reach: DataFrame) -> tuple[DataFrame, int]:
    """Return each campaign's ``block`` and ``total`` impressions, and the number of blocks."""
    campaigns, total_size = materialize_and_aggregate(
        reach.groupBy("campaign_id").agg(
            *sum_columns(total="impressions"),
            F.greatest(F.count("*"), F.lit(SHARES_PER_BLOCK // BLOCK_CAMPAIGNS)).alias(
                "room"
            ),
            F.max_by(F.xxhash64("interest"), "impressions").alias("main_interest"),
            F.max_by(F.xxhash64(*AUDIENCE_COLUMNS), "impressions").alias(
                "main_audience"
            ),
        ),
        F.expr("coalesce(sum(room), 1)"),
    )
    num_blocks = math.ceil(total_size / SHARES_PER_BLOCK)
    order_by = ["main_interest", "main_audience", "campaign_id"]
    block_expr = (
        f"int((running_room - room) div {math.ceil(total_size / num_blocks)}) AS block"
    )
    running_totals = with_running_totals(campaigns, [], order_by, ["room"])
    return (
        broadcast_if_small(
            running_totals.selectExpr("campaign_id", "total", block_expr)
        ),
        num_blocks,
    )


def _create_block(table: pa.Table, count: int) -> _CampaignBlock:
    """Build a block, with each campaign's floor just below its top ``count`` in-block overlaps."""
    table = table.sort_by([("campaign_id", "ascending"), ("audience", "ascending")])
    campaign_ids, starts = np.unique(table["campaign_id"].to_numpy(), return_index=True)
    audiences = table["audience"].to_numpy()
    shares = table["share"].to_numpy()
    floors = np.zeros(len(campaign_ids))
    block = _CampaignBlock(
        campaign_ids, np.append(starts, len(table)), audiences, shares, floors
    )
    if len(campaign_ids) > count:
        chunk_starts = np.arange(count) * len(campaign_ids) // count
        for campaign_idx, overlaps in enumerate(_compute_overlaps(block, block)):
            # The chunk maxima already give ``count`` candidates, so lower values need no sorting.
            candidates = overlaps[
                overlaps >= np.maximum.reduceat(overlaps, chunk_starts).min()
            ]
            floors[campaign_idx] = np.nextafter(np.sort(candidates)[-count], 0)
    return block


def _deserialise_block(arrays: pa.ListScalar) -> _CampaignBlock:
    arrays_with_dtypes = zip(arrays.values, _BLOCK_DTYPES, strict=True)
    return _CampaignBlock(
        *(
            np.frombuffer(array.as_buffer(), dtype)
            for array, dtype in arrays_with_dtypes
        )
    )


def _compute_overlaps(
    left: _CampaignBlock, right: _CampaignBlock
) -> Iterator[np.ndarray]:
    """For each campaign in ``left``, yield its overlaps with all rivals in ``right``."""
    num_rivals = len(right.campaign_ids)
    index_dtype = np.min_scalar_type(num_rivals)
    order = pc.sort_indices(right.audiences).to_numpy()
    right_indices = np.repeat(
        np.arange(num_rivals, dtype=index_dtype), np.diff(right.bounds)
    )
    encoded = pc.dictionary_encode(left.audiences)
    audiences = encoded.dictionary.to_numpy()
    audience_codes = encoded.indices.to_numpy()
    spans = np.searchsorted(
        right.audiences[order], [audiences, audiences + 1]
    ).T.tolist()

    def gather_by_audience(values: np.ndarray) -> list[bytes]:
        # Short slices are much faster to concatenate as bytes than as arrays.
        slices = np.array([values[start:end].tobytes() for start, end in spans], object)
        return slices[audience_codes].tolist()

    rival_indices = gather_by_audience(right_indices[order])
    rival_shares = gather_by_audience(right.shares[order])
    match_counts = np.diff(spans)[audience_codes, 0]
    for campaign_idx, (start, end) in enumerate(pairwise(left.bounds.tolist())):
        min_shares = left.shares[start:end].repeat(match_counts[start:end])
        np.minimum(
            min_shares, np.frombuffer(b"".join(rival_shares[start:end])), out=min_shares
        )
        overlaps = np.bincount(
            np.frombuffer(b"".join(rival_indices[start:end]), index_dtype),
            min_shares,
            num_rivals,
        )
        if right is left:
            overlaps[campaign_idx] = 0
        yield overlaps


def _compare_blocks(
    left: _CampaignBlock, right: _CampaignBlock, count: int
) -> Iterator[pa.RecordBatch]:
    """For each campaign in either block, yield its top rivals in the other that exceed its floor."""
    left_top = _TopRivals(left, min(count, len(right.campaign_ids)))
    right_top = _TopRivals(right, min(count, len(left.campaign_ids)))
    for campaign_idx, overlaps in enumerate(_compute_overlaps(left, right)):
        left_top.choose_for(campaign_idx, right.campaign_ids, overlaps)
        if right is not left:
            right_top.offer_to_all(left.campaign_ids[campaign_idx], overlaps)
    yield left_top.rows()
    yield right_top.rows()


class _TopRivals:
    """The running top-k rivals of each campaign in a block. Ties go to the rival seen first."""

    def __init__(self, block: _CampaignBlock, count: int) -> None:
        self.block = block
        self.overlaps = np.tile(block.floors, (count, 1))
        self.rival_ids = np.zeros(self.overlaps.shape, np.int64)

    def choose_for(
        self, campaign_idx: int, rival_ids: np.ndarray, overlaps: np.ndarray
    ) -> None:
        """Select one campaign's top-k rivals from all of its candidates."""
        (above_floor,) = (overlaps > self.block.floors[campaign_idx]).nonzero()
        if len(above_floor):
            top_indices = above_floor[
                (-overlaps[above_floor]).argsort(kind="stable")[: len(self.overlaps)]
            ]
            self.overlaps[: len(top_indices), campaign_idx] = overlaps[top_indices]
            self.rival_ids[: len(top_indices), campaign_idx] = rival_ids[top_indices]

    def offer_to_all(self, rival_id: int, overlaps: np.ndarray) -> None:
        """Insert a rival into the top-k of every campaign where it outranks the last entry."""
        (to_update,) = (overlaps > self.overlaps[-1]).nonzero()
        if len(to_update):
            self.overlaps[-1, to_update], self.rival_ids[-1, to_update] = (
                overlaps[to_update],
                rival_id,
            )
            order = (-self.overlaps[:, to_update]).argsort(axis=0, kind="stable")
            self.overlaps[:, to_update] = self.overlaps[order, to_update]
            self.rival_ids[:, to_update] = self.rival_ids[order, to_update]

    def rows(self) -> pa.RecordBatch:
        """Return one row per selected campaign-rival pair."""
        selected = np.nonzero(self.overlaps > self.block.floors)
        return pa.record_batch(
            [
                self.block.campaign_ids[selected[1]],
                self.rival_ids[selected],
                self.overlaps[selected],
            ],
            ["campaign_id", "rival_id", "overlap"],
        )
