"""Approximate nearest neighbours by inner product: an IVF index with an adaptive dimension scan.

Vectors are rotated, assigned to the inverted list of their nearest centroid, and stored in blocks
of bounded size. Queries are shuffled to the blocks of the lists that they probe, where
``dimension_scan`` scores them. A query first scans its nearest lists; its k-th best score there
becomes the threshold (``floor``) for pruning candidates in its remaining lists.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlogs.llm.arrays import sizes_to_offsets, list_array
from adlogs.llm.dimension_scan import (
    Checkpoints,
    Vectors,
    compute_checkpoints,
    column_blocks,
    l2_normalise,
    scan,
)
from adlogs.llm.sampling import bounded_sample
from adlogs.sources.scratch import materialize, materialize_and_aggregate

NEIGHBOURS = 20
TARGET_RECALL = 0.97
SAMPLE_VALUES = 2**24
SIGNIFICANCE = 0.002
ROWS_PER_BLOCK = 4096

_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_STEPS = 6
_CALIBRATION_QUERIES = 512
_PAIRS_PER_SCAN = 1 << 17
# Fraction of a query's probed lists scanned in the first pass to set its score threshold.
_INITIAL_PROBE_FRACTION = 0.08
_BLOCKS_SCHEMA = (
    "list long, part long, ids binary, originals binary, columns array<binary>"
)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index.

    ``blocks`` holds every vector. The other fields are bounded by the sample and sent to tasks.
    """

    blocks: DataFrame
    rotation: np.ndarray
    centroids: np.ndarray
    probes: int
    tests: Checkpoints
    rows_per_block: int


def build_index(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    sample_values: int = SAMPLE_VALUES,
    significance: float = SIGNIFICANCE,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> VectorIndex:
    """Build an index over all rows with a valid ``vec_id`` and ``embedding``.

    Centroids are fitted on a sample, selected by id hash, of at most ``sample_values`` values
    (rows times dimensions). A brute-force search of the same sample estimates how many lists a
    query must probe to reach ``target_recall`` on its ``k`` nearest neighbours.

    Rows with a null id are dropped, as are vectors that are null, zero, or have a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate ids keep the lexicographically
    greatest vector. Other columns are ignored, and empty input produces an empty index.
    """
    shape = F.struct(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1)))
    valid_df, (row_count, dimensions) = materialize_and_aggregate(
        _filter_valid_vectors(vectors), shape, materialize
    )
    sample_df = bounded_sample(valid_df, "id", max(sample_values // dimensions, 1))
    sample = _to_matrix(sample_df.toArrow()["vector"], dimensions)
    num_lists = min(math.isqrt(row_count), len(sample) // _SAMPLE_ROWS_PER_LIST)
    centroids = (
        _fit_centroids(sample, num_lists)
        if num_lists > 1
        else np.ones((1, dimensions), np.float32)
    )
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    )[0]
    checkpoints = compute_checkpoints(dimensions, significance)

    def encode_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        originals = _to_matrix(block["vector"], dimensions)
        columns = column_blocks(l2_normalise(originals) @ rotation, checkpoints)
        record = {
            "list": key[0].as_py(),
            "part": key[1].as_py(),
            "ids": block["id"].to_numpy().tobytes(),
            "originals": originals.tobytes(),
            "columns": [column_block.tobytes() for column_block in columns],
        }
        return pa.Table.from_pylist([record])

    assigned_df = valid_df.withColumn(
        "list", _select_probe_lists(centroids, F.lit(0), F.lit(1))[0]
    )
    blocks = (
        _salt_lists(materialize(assigned_df), "part", rows_per_block)
        .groupBy("list", "part")
        .applyInArrow(encode_block, _BLOCKS_SCHEMA)
    )
    num_probes = _estimate_probe_count(sample, centroids, k, target_recall)
    return VectorIndex(
        materialize(blocks),
        rotation,
        centroids,
        num_probes,
        checkpoints,
        rows_per_block,
    )


def search(index: VectorIndex, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the input schema of ``build_index``, and invalid ones are dropped. The score is
    the exact inner product in double precision, and ties go to the smaller id. A query never
    matches its own id, and gets fewer than ``k`` results only if the index has no more candidates.
    """
    queries = materialize(_filter_valid_vectors(queries))
    initial_probes = F.lit(math.ceil(_INITIAL_PROBE_FRACTION * index.probes))
    initial_queries = queries.withColumn("floor", F.lit(-math.inf))
    initial_matches = materialize(
        _select_top_k(
            _scan_lists(index, initial_queries, F.lit(0), initial_probes, k), k
        )
    )
    thresholds = initial_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    queries_with_threshold = queries.join(thresholds, "id", "left").fillna(
        {"floor": -math.inf}
    )
    # A query with fewer than k matches in the first pass probes all remaining lists.
    total_probes = F.when(F.col("floor") > -math.inf, index.probes).otherwise(
        len(index.centroids)
    )
    remaining_matches = _scan_lists(
        index, queries_with_threshold, initial_probes, total_probes, k
    )
    return _select_top_k(remaining_matches.unionByName(initial_matches.drop("rank")), k)


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = NEIGHBOURS
) -> float:
    """Return the recall@k of ``search``, or 1 if there are no true neighbours.

    The ground truth requires a full scan without pruning, so pass a sample of the queries.
    """
    exact_checkpoints = index.tests._replace(shares=np.ones_like(index.tests.shares))
    ground_truth = search(
        replace(index, probes=len(index.centroids), tests=exact_checkpoints), queries, k
    )
    matches = search(index, queries, k).selectExpr("query_id", "vec_id", "1D AS hit")
    joined_df = ground_truth.join(matches, ["query_id", "vec_id"], "left")
    return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
        .filter("id IS NOT NULL AND exists(vector, it -> it != 0)")
        .filter("forall(vector, it -> abs(double(it)) < double('infinity'))")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``dimensions``.

    Truncation preserves inner products, as the extra components would be multiplied by zero.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _iter_cosine_similarities(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield cosine similarities between vectors and centroids, in chunks to bound memory."""
    for chunk in np.array_split(vectors, len(vectors) * len(centroids) // 2**22 + 1):
        yield l2_normalise(chunk).astype(np.float32) @ centroids.T


def _find_nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            similarities.argmax(axis=1)
            for similarities in _iter_cosine_similarities(vectors, centroids)
        ]
    )


def _fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit spherical k-means, initialised from the sample's first distinct unit vectors."""
    sample = l2_normalise(sample).astype(np.float32)
    seed_indices = np.sort(
        np.unique(sample[: 4 * num_centroids], axis=0, return_index=True)[1]
    )
    centroids = sample[seed_indices[:num_centroids]]
    for _ in range(_KMEANS_STEPS):
        cluster_sums = 1e-3 * centroids
        np.add.at(cluster_sums, _find_nearest_centroid(sample, centroids), sample)
        centroids = l2_normalise(cluster_sums)
    return centroids


def _estimate_probe_count(
    sample: np.ndarray, centroids: np.ndarray, k: int, target_recall: float
) -> int:
    """Estimate how many lists must be probed to reach ``target_recall`` on the sample.

    The estimate is conservative, as neighbours are closer in the full dataset than in a sample.
    """
    if len(sample) <= k:
        return len(centroids)
    assignments = _find_nearest_centroid(sample, centroids)
    probe_ranks = []
    # Skip the first rows: they seeded the centroids and would inflate recall.
    for row in range(
        max(len(sample) - _CALIBRATION_QUERIES, len(centroids)), len(sample)
    ):
        query = sample[row]
        scores = sample @ query
        scores[row] = -np.inf
        centroid_scores = centroids @ query
        neighbour_list_scores = centroid_scores[
            assignments[np.argpartition(-scores, k - 1)[:k]]
        ]
        probe_ranks.append(
            (centroid_scores >= neighbour_list_scores[:, None]).sum(axis=1)
        )
    return int(np.quantile(probe_ranks, target_recall, method="higher"))


def _select_probe_lists(centroids: np.ndarray, start: Column, end: Column) -> Column:
    """Return the ids of the lists ranked in ``[start, end)`` by similarity to ``vector``."""

    def select_lists(vectors: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        starts = starts.to_numpy()
        ends = ends.to_numpy()
        ranks = np.arange(len(centroids))
        list_ids, offset = [], 0
        for similarities in _iter_cosine_similarities(
            _to_matrix(vectors, centroids.shape[1]), centroids
        ):
            chunk = slice(offset, offset := offset + len(similarities))
            in_range = (starts[chunk, None] <= ranks) & (ranks < ends[chunk, None])
            list_ids.append(np.argsort(-similarities, axis=1)[in_range])
        return list_array(np.concatenate(list_ids), sizes_to_offsets(ends - starts))

    return F.arrow_udf(select_lists, "array<long>").asNondeterministic()(
        "vector", start, end
    )


def _salt_lists(df: DataFrame, salt_col: str, rows_per_salt: int) -> DataFrame:
    """Add a hash-based salt column so that a skewed list is spread over many tasks."""
    salt_counts = df.groupBy("list").agg(
        F.ceil(F.count("*") / rows_per_salt).alias("parts")
    )
    # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
    joined_df = df.join(F.broadcast(salt_counts), "list")
    return joined_df.withColumn(salt_col, F.pmod(F.xxhash64("id"), "parts")).drop(
        "parts"
    )


def _replicate_across_salts(
    df: DataFrame, salted_df: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row for every salt value up to its list's maximum in ``salted_df``."""
    max_salts = F.broadcast(
        salted_df.groupBy("list").agg(F.max(salt_col).alias(salt_col))
    )
    return df.join(max_salts, "list").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_col))
    )


def _scan_lists(
    index: VectorIndex, queries: DataFrame, start: Column, end: Column, k: int
) -> DataFrame:
    """Scan each query's lists ranked in ``[start, end)``.

    Returns the top ``k`` matches per query and block that score at least the query's ``floor``.
    """
    rotation = index.rotation
    checkpoints = index.tests

    def scan_block(block_table: pa.Table, query_table: pa.Table) -> pa.Table:
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for block in map(_decode_vectors, block_table.to_pylist()):
            for batch in query_table.to_batches(_PAIRS_PER_SCAN // len(block.ids) + 1):
                originals = _to_matrix(batch["vector"], len(rotation))
                columns = column_blocks(l2_normalise(originals) @ rotation, checkpoints)
                query_vectors = Vectors(batch["id"].to_numpy(), originals, columns)
                query_indices, row_indices, scores = scan(
                    query_vectors, batch["floor"].to_numpy(), block, checkpoints, k
                )
                matches.append(
                    (query_vectors.ids[query_indices], block.ids[row_indices], scores)
                )
        columns = [np.concatenate(parts) for parts in zip(*matches, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    routed_queries = materialize(
        queries.withColumn("list", _select_probe_lists(index.centroids, start, end))
    )
    probes = _salt_lists(
        routed_queries.withColumn("list", F.explode("list")),
        "batch",
        index.rows_per_block,
    )
    cogroup_keys = ("list", "part", "batch")
    return (
        _replicate_across_salts(index.blocks, probes, "batch")
        .groupBy(*cogroup_keys)
        .cogroup(
            _replicate_across_salts(probes, index.blocks, "part").groupBy(*cogroup_keys)
        )
        .applyInArrow(scan_block, "query_id long, vec_id long, score double")
    )


def _decode_vectors(block: dict) -> Vectors:
    ids = np.frombuffer(block["ids"], np.int64)
    columns = [
        np.frombuffer(buffer, np.float32).reshape(len(ids), -1)
        for buffer in block["columns"]
    ]
    return Vectors(
        ids, np.frombuffer(block["originals"]).reshape(len(ids), -1), columns
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
