"""Group near-duplicate documents using min-max LSH and exact verification on full shingle sets.

Sets that match on a band share a *bucket*. Every pair in a bucket must be compared unless it is
already known to be in the same group. Buckets can be huge, so their pairs are never enumerated.
Instead, sets are partitioned into *blocks* of bounded size. Each task compares a pair of blocks (a
*tile*) exactly and emits at most one edge per set. There are two passes:

1. Each set is assigned a primary bucket, keyed by the smallest set id it shares any bucket with
   (``home``). The blocks of a primary bucket are compared in a ring, and each is also compared with
   the ``hub``: the set with the largest total bucket size, which is most likely the original. This
   connects a group of near duplicates with work linear in its size.
2. Buckets that still span multiple groups are pooled by ``home``. Sets with too little overlap with
   the other groups in their pool are pruned, such as those that share only a passage or a template.
   The rest are compared in all tiles, except those within the pool's largest group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlogs.llm.arrays import list_array, struct_array, segment_sums
from adlogs.llm.minmax import (
    compute_band_keys,
    bands_needed,
    find_component_roots,
    build_shingle_sets,
)
from adlogs.llm.texts import map_texts, mix64
from adlogs.operators.components import connected_components
from adlogs.operators.joins import broadcast_if_small, join_null_safe
from adlogs.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SETS_PER_BLOCK = 512

# Larger sets occupy multiple slots in a block, which bounds the block's memory usage.
_SHINGLES_PER_SLOT = 1024
_ROUNDING_TOLERANCE = 1e-7
_SET_ID_SCHEMA = "set_id long, set_check long, n_shingles long"


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are connected if the Jaccard similarity of their word shingle sets is at least
    ``similarity``. Each component is labelled with its smallest id, which is the document to keep.
    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than a shingle
    counts as one shingle.

    Null texts and texts with no words never match. Rows with a null id never match either, and get
    a null component. Rows that share an id are treated as one document, which can match through any
    of their texts. Other columns are ignored. Empty input produces an empty result.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketch = _sketch_column(shingle_words, bands_needed(similarity)).alias("sketch")
    sketches = materialize(
        documents.select("doc_id", sketch).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = _copies(valid_sketches)
    deduplicated = valid_sketches.join(exact_duplicates, ["doc_id", "set_id"], "anti")
    bucket_entries = _find_shared_buckets(deduplicated)
    shingle_sets = _assign_primary_buckets(
        documents, deduplicated, bucket_entries, shingle_words, sets_per_block
    )

    blocked_sets = _assign_blocks(shingle_sets, sets_per_block)
    edges = _links(
        _assign_ring_tiles(blocked_sets), ["home", "tile"], "doc_id", similarity
    )
    components = _find_connected_components(
        edges.union(exact_duplicates.select("doc_id", "original_id"))
    )

    labelled_sets = _relabel_components(
        blocked_sets.withColumn("component_id", F.col("doc_id")), components
    )
    pooled = _filter_by_overlap_bound(
        _pool_unresolved_buckets(bucket_entries, labelled_sets), similarity
    )
    tiles = _assign_cross_group_tiles(pooled, sets_per_block)
    merged_components = _find_connected_components(
        _links(tiles, ["pool", "tile"], "component_id", similarity)
    )

    initial_labels = sketches.selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id"
    )
    return _relabel_components(
        _relabel_components(initial_labels, components), merged_components
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Keep one row per component from ``find_near_duplicate_groups``, preserving all columns.

    If multiple rows share a retained id, only one is kept. All rows with a null id are kept.
    """
    duplicate_ids = broadcast_if_small(
        find_near_duplicate_groups(documents, shingle_words, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (count > 1 OR NOT kept)")
    )
    rows = documents.selectExpr("doc_id", "struct(*) AS row")
    deduplicated = (
        join_null_safe(
            rows, broadcast_if_small(duplicate_ids.filter("kept")), ["doc_id"], "semi"
        )
        .groupBy("doc_id")
        .agg(F.expr("min_by(row, xxhash64(string(row))) AS row"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "anti").union(deduplicated).select("row.*")
    )


def _sketch_column(shingle_words: int, num_bands: int) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, shingle_words)
        keys = compute_band_keys(shingles, offsets, num_bands).ravel().view(np.int64)
        buckets = list_array(keys, num_bands * np.arange(len(offsets)))
        return struct_array(**_fingerprint_sets(shingles, offsets), buckets=buckets)

    return map_texts("text", compute_sketches, f"{_SET_ID_SCHEMA}, buckets array<long>")


def _shingle_set_column(shingle_words: int) -> Column:
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, shingle_words)
        shingle_lists = list_array(shingles.view(np.int64), offsets)
        return struct_array(
            **_fingerprint_sets(shingles, offsets), shingles=shingle_lists
        )

    return map_texts(
        "text", compute_shingle_sets, f"{_SET_ID_SCHEMA}, shingles array<long>"
    )


def _fingerprint_sets(
    shingles: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute a 128-bit fingerprint and a shingle count for each set.

    Partitioning uses only the first 64 bits, where a collision just adds a comparison.
    """
    return {
        "set_id": segment_sums(shingles, offsets).view(np.int64),
        "set_check": segment_sums(mix64(shingles), offsets).view(np.int64),
        "n_shingles": np.diff(offsets),
    }


def _copies(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to ``original_id``, the smallest id with the same shingle set."""
    duplicate_sets = (
        sketches.groupBy("set_id", "set_check")
        .agg(F.min("doc_id").alias("original_id"), F.max("doc_id").alias("last_id"))
        .filter("original_id < last_id")
    )
    duplicates = sketches.join(
        broadcast_if_small(duplicate_sets), ["set_id", "set_check"]
    )
    return broadcast_if_small(
        duplicates.filter("doc_id > original_id").select(
            "doc_id", "set_id", "original_id"
        )
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the (``bucket``, ``set_id``) entries of buckets with more than one entry.

    Each row also has the bucket's ``size`` and its smallest set id, ``first``.
    """
    bucket_entries = sketches.select("set_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("set_id").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return materialize(
        bucket_entries.join(broadcast_if_small(shared_buckets), "bucket")
    )


def _assign_primary_buckets(
    documents: DataFrame,
    sketches: DataFrame,
    bucket_entries: DataFrame,
    shingle_words: int,
    slots_per_block: int,
) -> DataFrame:
    """Return the full shingle set of each document that shares a bucket.

    Each row also has the set's primary bucket (``home``) and slot count (``places``).
    """
    primary_buckets = bucket_entries.groupBy("set_id").agg(
        F.min("first").alias("home"), F.sum("size").alias("company")
    )
    candidates = broadcast_if_small(
        sketches.select("doc_id", "set_id").distinct().join(primary_buckets, "set_id")
    )
    num_slots = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT), F.lit(slots_per_block)
    )
    return materialize(
        join_null_safe(
            documents,
            broadcast_if_small(candidates.select("doc_id")),
            ["doc_id"],
            "semi",
        )
        .distinct()
        .select("doc_id", _shingle_set_column(shingle_words).alias("set"))
        .select("doc_id", "set.set_id", "set.n_shingles", "set.shingles")
        .join(candidates, ["doc_id", "set_id"])
        .withColumn("places", num_slots)
    )


def _assign_blocks(shingle_sets: DataFrame, slots_per_block: int) -> DataFrame:
    """Hash-partition each primary bucket into ``blocks`` based on slot count, and pick its ``hub``."""
    bucket_stats = shingle_sets.groupBy("home").agg(
        F.ceil(F.sum("places") / slots_per_block).alias("blocks"),
        F.max_by("set_id", "company").alias("hub"),
    )
    return shingle_sets.join(broadcast_if_small(bucket_stats), "home").withColumn(
        "block", F.pmod("set_id", "blocks")
    )


def _assign_ring_tiles(blocked_sets: DataFrame) -> DataFrame:
    """Assign each set to its block's ``tile`` and the next, and each hub to all tiles of its ``home``."""
    adjacent_tiles_expr = "array_distinct(array(block, (block + 1) % blocks))"
    tiles = F.expr(f"if(set_id = hub, sequence(0, blocks - 1), {adjacent_tiles_expr})")
    return blocked_sets.withColumn("tile", F.explode(tiles))


def _pool_unresolved_buckets(
    bucket_entries: DataFrame, labelled_sets: DataFrame
) -> DataFrame:
    """Pool the sets from buckets that span both multiple groups and multiple blocks."""
    assignments = labelled_sets.select("set_id", "home", "component_id", "block")
    bucket_entries = bucket_entries.join(broadcast_if_small(assignments), "set_id")
    unresolved_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(
            F.min("home").alias("pool"),
            F.expr(
                "min(component_id) < max(component_id)"
                " AND (min(home) < max(home) OR min(block) < max(block)) AS is_open"
            ),
        )
        .filter("is_open")
    )
    pools = (
        bucket_entries.join(broadcast_if_small(unresolved_buckets), "bucket")
        .select("pool", "set_id")
        .distinct()
    )
    pooled = labelled_sets.join(broadcast_if_small(pools), "set_id")
    return pooled.select(
        "pool", "set_id", "component_id", "places", "n_shingles", "shingles"
    )


def _filter_by_overlap_bound(pooled: DataFrame, similarity: float) -> DataFrame:
    """Keep the sets that share enough shingles with other groups in their pool to possibly match.

    Similarity ``s`` requires an intersection of ``s / (1 + s)`` times the sum of the two set sizes.
    Each shingle's contribution is bounded by assuming that the other set is the smallest one that
    contains the shingle and is large enough to match.
    """
    exploded = pooled.select("*", F.explode("shingles").alias("shingle")).drop(
        "shingles"
    )
    exploded = exploded.withColumn("shingle", F.xxhash64("pool", "shingle"))
    cross_group_shingles = (
        exploded.groupBy("shingle")
        .agg(
            F.expr("min(component_id) < max(component_id) AS is_shared"),
            F.min("n_shingles").alias("smallest"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    size = F.col("n_shingles")
    candidates = (
        exploded.join(broadcast_if_small(cross_group_shingles), "shingle")
        .groupBy("pool", "set_id")
        .agg(
            F.sum(1 / (size + F.greatest("smallest", similarity * size))).alias(
                "at_best"
            )
        )
        .filter(F.col("at_best") >= similarity / (1 + similarity) - _ROUNDING_TOLERANCE)
    )
    return materialize(
        pooled.join(broadcast_if_small(candidates), ["pool", "set_id"], "semi")
    )


def _assign_cross_group_tiles(pooled: DataFrame, slots_per_block: int) -> DataFrame:
    """Assign each set to every ``tile`` of its block, skipping block pairs within the largest group."""
    pool_layout = (
        pooled.groupBy("pool", "component_id")
        .agg(F.sum("places").alias("places"))
        .groupBy("pool")
        .agg(
            F.expr("max(struct(places, component_id)).component_id AS largest"),
            F.ceil(F.max("places") / slots_per_block).alias("largest_blocks"),
            F.ceil((F.sum("places") - F.max("places")) / slots_per_block).alias(
                "other_blocks"
            ),
        )
        .filter("other_blocks > 0")
    )
    # Blocks in the largest group get negative ids.
    block_expr = "if(component_id = largest, ~pmod(set_id, largest_blocks), pmod(set_id, other_blocks))"
    partners_expr = "sequence(if(block < 0, 0, -largest_blocks), other_blocks - 1)"
    tile_expr = "shiftleft(least(block, partner), 32) + greatest(block, partner)"
    return (
        pooled.join(broadcast_if_small(pool_layout), "pool")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner", F.explode(F.array_remove(F.expr(partners_expr), F.col("block")))
        )
        .withColumn("tile", F.expr(tile_expr))
    )


def _links(
    tiles: DataFrame, keys: list[str], node: str, similarity: float
) -> DataFrame:
    """Compare the sets in each tile and return edges from nodes (``a``) to component roots (``b``)."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(node)
        nodes = tile[node].to_numpy()
        shingle_sets = tile["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        roots = nodes[
            find_component_roots(shingle_sets.flatten().to_numpy(), sizes, similarity)
        ]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    # Hash the keys to force a shuffle. Otherwise each tile would stay in the task that joined its
    # entire primary bucket or pool.
    grouped = tiles.select(F.xxhash64(*keys).alias("tile"), node, "shingles").groupBy(
        "tile"
    )
    return grouped.applyInArrow(find_tile_edges, "a long, b long")


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (as ``component_id``) to the ``smallest`` node in its connected component."""
    nodes = connected_components(edges)
    min_nodes = nodes.groupBy("leader").agg(F.min("node").alias("smallest"))
    labelled_nodes = nodes.join(broadcast_if_small(min_nodes), "leader")
    return broadcast_if_small(
        labelled_nodes.selectExpr("node AS component_id", "smallest")
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "component_id", "left")
        .withColumn("component_id", F.coalesce("smallest", "component_id"))
        .drop("smallest")
    )
