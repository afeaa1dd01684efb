"""Test sharding against a reference implementation that splits buckets recursively."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlogs.llm import queries
from adlogs.llm.sharding import ROW_BYTES, assign_shards, write_shards
from adlogs.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import documents, sort_rows, collect_sorted


def reference_shards(
    rows: list[tuple[int, str, int]], limit: int, prefix: str = ""
) -> list:
    if len(rows) <= 1 or sum(size for _, _, size in rows) <= limit:
        return [(doc_id, f"s{prefix}", len(prefix), size) for doc_id, _, size in rows]
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return [
        row
        for bit in "01"
        for row in reference_shards(buckets[bit], limit, prefix + bit)
    ]


@pytest.mark.parametrize(
    ("limit", "broadcast_bytes"), [(10**7, 10**8), (9000, 10**8), (900, 0)]
)
def test_splits_only_oversized_buckets(spark, setting, limit, broadcast_bytes):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    rng = random.Random(1)
    docs_df = documents(
        spark, [(n, "é" * int(20 * rng.paretovariate(1))) for n in range(600)]
    )
    rows = [
        (doc_id, f"{id_hash % 2**64:064b}", len(text.encode()) + ROW_BYTES)
        for doc_id, id_hash, text in docs_df.select(
            "doc_id", F.xxhash64("doc_id"), "text"
        ).collect()
    ]
    actual = collect_sorted(
        assign_shards(docs_df, limit), "doc_id", "shard", "depth", "n_bytes"
    )
    assert actual == sorted(reference_shards(rows, limit))


def test_corpus_growth_only_splits_existing_shards(spark):
    def get_shard_assignments(num_docs):
        sharded_df = assign_shards(
            documents(spark, [(n, "x" * 50) for n in range(num_docs)]), 2000
        )
        return dict(collect_sorted(sharded_df, "doc_id", "shard"))

    before = get_shard_assignments(200)
    after = get_shard_assignments(500)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_edge_case_rows_round_trip_through_size_limited_shards(
    spark, many_partitions, tmp_path
):
    rows = [(1, "same")] * 300 + [(None, "x" * size) for size in range(60)]
    rows += [
        (2, None),
        (3, ""),
        (4, "long " * 400_000),
        *((n, "other") for n in range(5, 50)),
    ]
    docs_df = documents(spark, rows)
    stored_df = write_shards(docs_df, str(tmp_path / "shards"), 500)
    assert sorted(stored_df.columns) == sorted(docs_df.columns)
    assert collect_sorted(stored_df, "doc_id", "text") == sort_rows(rows)
    shard_sizes = Counter()
    for shard, size in collect_sorted(stored_df, "shard", "n_bytes"):
        shard_sizes[shard] += size
    assert [size for size in shard_sizes.values() if size > 500] == [
        2_000_000 + ROW_BYTES
    ]
    assert len(list(tmp_path.glob("shards/shard=*"))) == len(shard_sizes)
    assert stored_df.filter("doc_id = 1").select("shard").distinct().count() == 12


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).collect() == []


def test_query_assigns_every_document_to_a_shard(spark, small_source):
    docs_df = spark.read.parquet(f"{small_source}/documents.parquet")
    assert collect_sorted(
        queries.document_shards(spark, small_source), "doc_id"
    ) == collect_sorted(docs_df, "doc_id")
