"""Tests for URL filtering: rule matching, feature extraction and holdout accuracy."""

import math
import random

import numpy as np
import pytest

from adlogs.llm import queries, urls
from adlogs.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import WORDS, make_df, get_physical_plan, collect_sorted


def pages(spark, page_urls):
    return make_df(spark, enumerate(page_urls), "page_id long, url string")


def classify_urls(pages_df):
    model = urls.train_url_model(urls.label_urls(pages_df, queries.URL_RULES))
    return urls.judge_urls(pages_df, model, queries.URL_RULES)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.org/x": ("a.org", "/x", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://M.Example.ORG/es/5?q=/#a": (
            "m.example.org",
            "/es/5",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17#/es/": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://É.com/de/a://b.org/\n": ("É.com", "/de/a://b.org/\n", "com/de/", "block"),
        "http://a.org?/": ("a.org", "", None, None),
        "http://a.org:80/": ("a.org:80", "/", None, None),
        "http://borg/": ("borg", "/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = urls.apply_rules(pages(spark, cases), queries.URL_RULES)
    actual = collect_sorted(result_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(cases.values())


def test_features_match_hand_computed_values(spark):
    url = "ab://a-1.casino.net/b/22?x=1&y#&z"
    row = (
        classify_urls(pages(spark, [url, "http://b.net/"])).where("page_id = 0").first()
    )
    char_freqs = [url.count(char) / len(url) for char in set(url)]
    entropy = -sum(freq * math.log2(freq) for freq in char_freqs)
    expected = [33, 14, 5, 3, 2, 1, 4 / 33, 1 / 14, 2, entropy, 2, 1 / 22, 1, 1 / 21]
    assert [row[name] for name in urls.FEATURES] == pytest.approx(expected)


def test_model_classifies_holdout_urls_accurately(spark):
    # Synthetic URLs: the blocked ones have random hostnames or many query parameters.
    rng, rows = random.Random(1), []
    for page_id in range(900):
        word, kind = rng.choice(WORDS), rng.randrange(4)
        host = f"{rng.getrandbits(48):x}.{word}" if kind == 0 else f"www.{word}"
        query = "&".join(
            f"{key}=1" for key in rng.choices(WORDS, k=5 if kind == 1 else kind % 2)
        )
        url = f"https://{host}.{rng.choice(['test', 'invalid'])}/{rng.choice(WORDS)}?{query}"
        rows.append((page_id, url, urls.BLOCK if kind < 2 else urls.ALLOW))
    labelled_df = make_df(spark, rows, "page_id long, url string, verdict string")
    model = urls.train_url_model(labelled_df.where("page_id >= 200"), max_examples=500)
    predictions = urls.judge_urls(labelled_df.where("page_id < 200"), model).collect()
    assert np.mean([row.verdict == rows[row.page_id][2] for row in predictions]) >= 0.97
    features = np.array([[row[name] for name in urls.FEATURES] for row in predictions])
    numpy_scores = model.forest.probabilities(features)
    assert [row.block_score for row in predictions] == pytest.approx(numpy_scores)


def test_url_verdicts_uses_no_python_udfs(spark, medium_source):
    result_df = queries.url_verdicts(spark, medium_source)
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Pandas", "Arrow")
    )
    assert (
        result_df.count()
        == spark.read.parquet(f"{medium_source}/pages.parquet").count()
    )
    assert {row.verdict for row in result_df.where("rule IS NULL").collect()} == {
        "allow",
        "block",
    }


def test_avoids_shuffle_by_tld_when_domains_exceed_broadcast_threshold(spark, setting):
    pages_df = pages(
        spark, [f"http://site{n}.{'com' if n % 9 else 'net'}/de/" for n in range(300)]
    )
    expected = collect_sorted(classify_urls(pages_df))
    setting(BROADCAST_BYTES_SETTING, 1000)
    result_df = classify_urls(pages_df)
    assert "hashpartitioning(domain#" in get_physical_plan(result_df)
    assert "hashpartitioning(top#" not in get_physical_plan(result_df)
    assert collect_sorted(result_df) == expected


def test_handles_edge_case_rows(spark):
    rows = [(None, "http://a.org/"), (1, None), (1, None), (2, "")]
    rows.append((3, "http://a.org/" + "x/" * 10**5))
    pages_df = make_df(spark, rows, "page_id long, url string")
    assert collect_sorted(classify_urls(pages_df), "page_id", "verdict") == [
        (row[0], "allow") for row in rows
    ]


def test_allows_all_urls_without_training_labels(spark):
    unlabelled_df = make_df(
        spark, [("http://a.net/", None)], "url string, verdict string"
    )
    model = urls.train_url_model(unlabelled_df)
    assert collect_sorted(
        urls.judge_urls(pages(spark, ["http://b.io/"]), model), "verdict"
    ) == [("allow",)]
    assert classify_urls(pages(spark, [])).collect() == []
