"""Test the quality classifier against hand-computed statistics and held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adlogs.llm import queries
from adlogs.llm.boosting import fit_forest
from adlogs.llm.quality import filter_by_quality, quality_score, train_quality_model
from adlogs.llm.statistics import text_statistics
from tests.llm.corpus import documents, make_df, make_text, collect_sorted


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_statistics_match_hand_computed_values():
    statistics = text_statistics(
        pa.array(["", "Go go home!\n#1\ngo go home!", "home!"])
    )
    assert all(values[0] == 0 for values in statistics.values())
    expected = {
        "characters": 26,
        "upper_case_share": 1 / 26,
        "exclamation_share": 2 / 26,
        "symbol_share": 1 / 26,
        "words": 7,
        "mean_word_bytes": 20 / 7,
        "stutter_share": 2 / 7,
        "distinct_word_share": 3 / 7,
        "equal_word_pair_share": 7 / 21,
        "repeated_line_share": 1 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert statistics["stutter_share"][2] == 0


def test_forest_learns_feature_interaction_and_matches_per_row_traversal():
    features = np.random.default_rng(1).uniform(size=(3000, 4))
    targets = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    forest = fit_forest(features[500:], targets[500:].astype(float), trees=20, depth=3)
    probabilities = forest.probabilities(features[:500])
    assert np.mean((probabilities > 0.5) == targets[:500]) > 0.98
    trees = list(zip(forest.feature, forest.threshold, forest.leaf, strict=True))
    for row, probability in zip(features[:20], probabilities, strict=False):
        log_odds = forest.prior
        for feature, threshold, leaf in trees:
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            log_odds += leaf[node - len(feature)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_predicts_held_out_labels_without_leakage(spark, medium_source, tmp_path):
    label_rows = pq.read_table(f"{medium_source}/labels.parquet").to_pylist()
    result = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_source).collect()
    }
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in result.items())
    assert all(row.predicted == (row.score >= 0.3) for row in result.values())
    held_out = [row for row in label_rows if is_held_out(row["doc_id"])]
    assert (
        np.mean([result[row["doc_id"]].predicted == row["quality"] for row in held_out])
        >= 0.95
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_source}/documents.parquet")
    rescored_rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert {row.doc_id: row for row in rescored_rows} == result


def test_handles_edge_case_rows(spark):
    # Simulate low-quality text with uppercase letters and exclamation marks.
    rows = [
        (n, make_text(n) if n % 2 else make_text(n).upper().replace(" ", "!! "))
        for n in range(60)
    ]
    edge_cases = [
        (None, make_text(1)),
        (1, make_text(1)),
        (61, make_text(2, 20_000)),
        (62, None),
        (63, ""),
    ]
    label_rows = [(n, n % 2) for n in range(60)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (62, 0),
        (99, 1),
    ]
    docs_df = documents(spark, rows + edge_cases)
    model = train_quality_model(docs_df, labels(spark, label_rows), max_examples=50)
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    expected_ids = [None, 1, *range(1, 62, 2)]
    assert collect_sorted(filtered_df.filter("length(text) > 0"), "doc_id") == list(
        zip(expected_ids)
    )
    (null_score,), (empty_score,) = (
        docs_df.filter("doc_id > 61").select(quality_score("text", model)).collect()
    )
    assert 0 < null_score == empty_score < 1


def test_handles_empty_input(spark):
    model = train_quality_model(documents(spark, []), labels(spark, []))
    assert collect_sorted(
        documents(spark, [(1, "a")]).select(quality_score("text", model))
    ) == [(0.5,)]
    assert filter_by_quality(documents(spark, []), model).collect() == []
