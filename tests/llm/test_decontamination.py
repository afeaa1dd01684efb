"""Test the containment search against a brute-force comparison of documents and benchmark items."""

import random
import re

import pyarrow.parquet as pq
import pytest

from adlogs.llm import queries
from adlogs.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    documents,
    replace_words,
    make_df,
    sort_rows,
    get_physical_plan,
    make_text,
    make_sentence,
    collect_sorted,
)


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def brute_force_matches(docs, items, threshold):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    shingled_items = [(item_id, get_shingles(text)) for item_id, text in items]
    return sort_rows(
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in ((doc_id, get_shingles(text)) for doc_id, text in docs)
        for item_id, item in shingled_items
        if item and len(item & doc) / len(item) >= threshold
    )


@pytest.mark.parametrize(("threshold", "block_bytes"), [(0.8, 10**6), (0.4, 4000)])
def test_finds_exact_and_edited_items_of_varying_length(spark, threshold, block_bytes):
    rng = random.Random(1)
    items = list(
        enumerate(
            make_sentence(rng, size) for size in (5, 6, 9, 14, 21, 36, 37, 60, 400)
        )
    )
    docs = []
    for seed in range(150):
        item = replace_words(rng.choice(items)[1], rng.randrange(4), seed)
        prefix = make_text(seed, rng.randrange(40))
        suffix = make_text(1000 + seed, seed % 3)
        docs.append((seed, f"{prefix} {item} {suffix}"))
    inputs = documents(spark, docs), benchmark(spark, items)
    expected = brute_force_matches(docs, items, threshold)
    assert 30 < len(expected) < 140
    assert (
        collect_sorted(find_contamination(*inputs, 5, threshold, block_bytes))
        == expected
    )
    clean_df = drop_contaminated(*inputs, 5, threshold, block_bytes)
    assert clean_df.columns == inputs[0].columns
    assert {row.doc_id for row in clean_df.collect()} == set(range(150)) - {
        match[0] for match in expected
    }


def test_query_matches_brute_force_without_shuffle(spark, medium_source):
    def read_rows(table_name, id_column):
        table = pq.read_table(f"{medium_source}/{table_name}.parquet")
        return list(
            zip(table[id_column].to_pylist(), table["text"].to_pylist(), strict=True)
        )

    leaks_df = queries.benchmark_leaks(spark, medium_source)
    expected = brute_force_matches(
        read_rows("documents", "doc_id"), read_rows("benchmark", "item_id"), 0.8
    )
    assert collect_sorted(leaks_df) == expected
    assert "Exchange" not in get_physical_plan(leaks_df)


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_items_shorter_than_shingle_require_full_match(spark, block_bytes):
    items = ["quokka", "red fox", "Red, fox!", "one two three", "north south east west"]
    clean = list(enumerate(["quokkas", "fox red", "north south east one two", "three"]))
    contaminated = [
        (4, "Quokka"),
        (5, f"{make_text(1)} RED fox, red fox. {make_text(2)}"),
        (6, "one, two, three: north south east west"),
    ]
    inputs = documents(spark, clean + contaminated).coalesce(1), benchmark(
        spark, list(enumerate(items))
    )
    expected = [(*pair, 1, 1, 1.0) for pair in [(4, 0), (5, 1), (5, 2), (6, 3), (6, 4)]]
    assert (
        collect_sorted(find_contamination(*inputs, block_bytes=block_bytes)) == expected
    )
    assert (
        collect_sorted(
            drop_contaminated(*inputs, block_bytes=block_bytes), "doc_id", "text"
        )
        == clean
    )


def test_handles_edge_case_rows(spark):
    item = make_text(1, 2)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    clean = [(1, None), (2, ""), (6, "too brief")]
    contaminated = [(4, item.upper().replace(" ", "!! ")), (None, item)]
    contaminated += [(5, f"{make_text(2, 20_000)} {item}"), (3, "too short")]
    inputs = documents(spark, [*clean, *contaminated, contaminated[0]]), benchmark(
        spark, items
    )
    actual = collect_sorted(find_contamination(*inputs), "doc_id", "item_id")
    long_item_matches = [
        (doc_id, item_id) for doc_id in (None, 4, 4, 5) for item_id in (1, 2)
    ]
    assert actual == sort_rows([*long_item_matches, (3, 5)])
    assert collect_sorted(drop_contaminated(*inputs), "doc_id", "text") == clean


def test_handles_empty_input(spark):
    rows = [(1, make_text(1))]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert (
        find_contamination(documents(spark, rows), benchmark(spark, [])).collect() == []
    )
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
