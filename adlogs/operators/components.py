"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogs.operators.joins import broadcast_if_small
from adlogs.sources.scratch import materialize, materialize_and_aggregate

_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its component's representative, ``leader``.

    Each pass contracts every node into the lowest-hashing node in its neighbourhood, using a new
    seed. On average this removes a constant fraction of the nodes regardless of graph diameter,
    and it never collects a node's adjacency list. The first passes order by node ID instead, which
    contracts a star centred on its smallest node in a single pass.
    """
    mappings = []
    edges, _ = _distinct_edges(edges)
    while True:
        representatives = broadcast_if_small(
            _choose_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        contracted = (
            edges.join(representatives.toDF("a", "leader_a"), "a")
            .join(representatives.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )
        edges, edge_count = _distinct_edges(contracted.filter("a != b"))
        if not edge_count:
            return _resolve_representatives(mappings)


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return materialize_and_aggregate(
        canonical_edges.distinct(), F.count("*"), materialize
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    sort_key = "candidate" if seed < _ORDERED_PASSES else f"xxhash64({seed}, candidate)"
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)")
        .groupBy("node")
        .agg(F.expr(f"min_by(candidate, {sort_key}) AS leader"))
    )


def _resolve_representatives(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-pass mappings in reverse order, starting with the smallest."""
    resolved = mappings[-1]
    for representatives in reversed(mappings[:-1]):
        resolved = broadcast_if_small(
            representatives.join(
                resolved.toDF("leader", "next"), "leader", "left"
            ).selectExpr("node", "coalesce(next, leader) AS leader")
        )
    return resolved
