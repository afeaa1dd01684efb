"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from adlogs.llm import minmax, near_duplicates, queries
from adlogs.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from adlogs.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    get_physical_plan,
    make_text,
    collect_sorted,
)


def brute_force_groups(rows: list[tuple[int, str | None]], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + width]) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in itertools.combinations(shingles.items(), 2):
        if groups[a] is not groups[b] and 0 < 0.8 * len(left) <= len(
            right
        ) <= 1.25 * len(left):
            overlap = len(left & right)
            if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    )


def test_query_matches_brute_force(spark, medium_source):
    table = pq.read_table(f"{medium_source}/documents.parquet").to_pydict()
    expected = brute_force_groups(
        list(zip(table["doc_id"], table["text"], strict=True)), 2
    )
    assert collect_sorted(queries.duplicate_groups(spark, medium_source)) == expected


@pytest.mark.parametrize(
    ("width", "sets_per_block", "broadcast_bytes"), [(2, 8, 0), (5, 30, 10**8)]
)
def test_finds_all_duplicates_near_similarity_threshold(
    spark, setting, many_partitions, width, sets_per_block, broadcast_bytes
):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    rng, max_edits = random.Random(width), 24 // width
    texts = [
        replace_words(make_text(n % 3), rng.randint(max_edits // 3, max_edits), n)
        for n in range(200)
    ]
    chain = [make_text(9)]
    for seed in range(40):
        chain.append(replace_words(chain[-1], 8 // width, seed))
    texts += [
        *chain,
        *[make_text(10)] * 50,
        *(f"{make_text(11)} {make_text(n, 1)}" for n in range(20, 60)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicate_groups(
        documents(spark, rows), width, sets_per_block=sets_per_block
    )
    assert collect_sorted(result_df) == brute_force_groups(rows, width)


SKEW_CASES = {
    "near copies of each other": (
        [replace_words(make_text(0, 30), 1, n) for n in range(400)],
        1,
    ),
    "near only their original": (
        [replace_words(make_text(0, 30), 6 * bool(n), n) for n in range(400)],
        1,
    ),
    "a template": (
        [f"{make_text(0)} {replace_words('slot ' * 16, 17, n)}" for n in range(400)],
        400,
    ),
    "a shared passage": (
        [f"{make_text(0)} {make_text(n, 4)}" for n in range(1, 401)],
        400,
    ),
}


@pytest.mark.parametrize(("texts", "groups"), SKEW_CASES.values(), ids=SKEW_CASES)
def test_tile_row_count_stays_linear_under_skew(spark, monkeypatch, texts, groups):
    row_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    result_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), sets_per_block=16
    )
    assert result_df.filter("kept").count() == groups
    assert sum(row_counts) <= 2.1 * len(texts)


def test_hot_key_is_partitioned_by_tile_without_broadcast(spark, setting):
    setting(BROADCAST_BYTES_SETTING, -1)
    shingle_sets_df = spark.range(100).selectExpr(
        "id doc_id",
        "id set_id",
        "id % 2 home",
        "1 places",
        "1 company",
        "array(id) shingles",
    )
    tiles_df = near_duplicates._assign_ring_tiles(
        near_duplicates._assign_blocks(shingle_sets_df, 10)
    )
    edges_df = near_duplicates._links(tiles_df, ["home", "tile"], "doc_id", 0.8)
    assert "Exchange hashpartitioning(tile" in get_physical_plan(edges_df)


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    pairs = np.random.default_rng(1).integers(2**63, size=(4000, 8), dtype=np.uint64)
    sets = np.concatenate([pairs[:, :6], pairs[:, 2:]])
    signatures = minmax.compute_signatures(sets.ravel(), 6 * np.arange(8001), 16)
    estimates = (signatures[:, :4000] == signatures[:, 4000:]).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.95 * 0.5 * 0.5 / 32


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 20_000)
    retained = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t"),
        (None, "One"),
        (None, "One"),
        (5, "One"),
    ]
    retained += [(7, "É"), (8, "é"), (9, long_text), (11, "a b c d e f g h")]
    duplicates = [
        (5, "One"),
        (6, "oNE\n"),
        (10, replace_words(long_text, 50, 1)),
        (12, "a b c d e f g h i"),
    ]
    docs_df = documents(spark, retained + duplicates)
    groups = collect_sorted(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
    )
    expected = [(doc_id, doc_id, True) for doc_id, _ in retained + duplicates[:1]]
    assert groups == sort_rows(
        [*expected, (6, 5, False), (10, 9, False), (12, 11, False)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(retained)


def test_id_with_two_texts_merges_their_duplicate_groups(spark):
    rows = [
        (1, make_text(1)),
        (2, make_text(2)),
        (3, make_text(1)),
        (3, replace_words(make_text(2), 1, 0)),
    ]
    assert (
        collect_sorted(
            find_near_duplicate_groups(documents(spark, rows)), "component_id"
        )
        == [(1,)] * 4
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
