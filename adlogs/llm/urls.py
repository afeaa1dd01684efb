"""A URL filter: hand-written rules first, then gradient-boosted trees on lexical features.

Features, suffix statistics and the trees themselves are Spark SQL expressions, so inference runs no
Python on the executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogs.llm.boosting import Forest, fit_forest
from adlogs.llm.sampling import bounded_sample
from adlogs.operators.joins import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 20_000
# Blocking a good site costs more than allowing a bad page, which later filters may still catch.
BLOCK_THRESHOLD = 0.7
# Hostname keywords that indicate gambling, pornography, drugs or advertising.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Smoothing added to each suffix's URL count, so a rare suffix's block rate does not leak labels.
_PRIOR_URLS = 20

_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "length(host) - length(replace(host, '-'))",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+')",
    "entropy": """if(url = '', 0D, aggregate(
        transform(array_distinct(split(url, '')), it -> 1 - length(replace(url, it)) / length(url)),
        0D, (bits, share) -> bits - share * log2(share)))""",
}
# The host's top-level domain and its last two labels.
_SUFFIXES = {
    "top": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
}
FEATURES = [
    *_LEXICAL_FEATURES,
    *(f"{suffix}_{stat}" for suffix in _SUFFIXES for stat in ("urls", "block_rate")),
]


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.org/es/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The fitted trees, plus the URL count (``urls``) and ``block_rate`` for each ``suffix``."""

    forest: Forest
    suffixes: DataFrame


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the matching ``rule`` and ``verdict``.

    The longest rule takes precedence, with ties going to the one listed first. If no rule matches,
    ``rule`` and ``verdict`` are null.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    with_rule = _parse_urls(pages, "page_id").withColumn(
        "best", F.coalesce(*rule_matches, no_match)
    )
    return with_rule.select("page_id", "url", "host", "path", "best.*")


def label_urls(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels: a matching rule's ``verdict``, else block if the host has a spam word.

    All other URLs are labelled as allowed. The spam words are not features, so the trees learn what
    such URLs look like and generalise to similar ones.
    """
    keywords = F.lit(list(spam_words)).cast("array<string>")
    keyword_verdict = F.when(
        F.arrays_overlap(F.split("host", "[^a-z]+"), keywords), BLOCK
    ).otherwise(ALLOW)
    return apply_rules(pages, rules).select(
        "url", F.coalesce("verdict", keyword_verdict).alias("verdict")
    )


def train_url_model(
    urls: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 30,
    max_depth: int = 4,
) -> UrlModel:
    """Train a model on rows of ``url`` and ``verdict`` (allow, block, or null if unlabelled).

    Suffix statistics use every row. The trees are fitted on at most ``max_examples`` labelled
    rows, sampled by URL hash. With no labelled rows, the model allows everything.
    """
    urls = _parse_urls(urls, "verdict").withColumn(
        "blocked",
        F.expr(f"CASE verdict WHEN '{BLOCK}' THEN 1 WHEN '{ALLOW}' THEN 0 END"),
    )
    suffix_sql = (
        f"explode(array_distinct(array({', '.join(_SUFFIXES.values())}))) AS suffix"
    )
    block_rate = F.count_if(F.col("blocked") == 1) / (F.count("*") + _PRIOR_URLS)
    suffix_stats = broadcast_if_small(
        urls.selectExpr(suffix_sql, "blocked")
        .groupBy("suffix")
        .agg(F.count("*").alias("urls"), block_rate.alias("block_rate"))
    )
    sampled = bounded_sample(urls.filter("blocked IS NOT NULL"), "url", max_examples)
    examples = _with_features(sampled, suffix_stats).select("blocked", *FEATURES)
    train_data = np.array(sorted(examples.collect()), float).reshape(
        -1, 1 + len(FEATURES)
    )
    return UrlModel(
        fit_forest(train_data[:, 1:], train_data[:, 0], n_trees, max_depth),
        suffix_stats,
    )


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score`` and the
    features. A matching rule sets the verdict; otherwise the URL is blocked if the model's
    ``block_score`` is at least ``threshold``.

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. Duplicate
    rows and rows with a null id are classified as usual, other columns are ignored, and empty input
    returns no rows.
    """
    with_features = _with_features(apply_rules(pages, rules), model.suffixes)
    scored = with_features.withColumn(
        "block_score", F.expr(model.forest.probability_sql(FEATURES))
    )
    verdict_sql = f"coalesce(verdict, if(block_score >= {threshold}, '{BLOCK}', '{ALLOW}')) AS verdict"
    return scored.selectExpr(
        "page_id", "host", "path", "rule", verdict_sql, "block_score", *FEATURES
    )


def _parse_urls(df: DataFrame, passthrough_col: str) -> DataFrame:
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    host = F.regexp_extract("url", _HOST_AND_PATH, 1)
    return df.select(passthrough_col, url.alias("url")).withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": F.regexp_extract("url", _HOST_AND_PATH, 2),
        }
    )


def _with_features(urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    # Size the small TLD lookup separately, so it is broadcast even if there are too many domains.
    lookups = {
        "top": broadcast_if_small(suffix_stats.filter("NOT contains(suffix, '.')")),
        "domain": suffix_stats,
    }
    for name, suffix_sql in _SUFFIXES.items():
        stats = lookups[name].toDF(name, f"{name}_urls", f"{name}_block_rate")
        urls = urls.withColumn(name, F.expr(suffix_sql)).join(stats, name, "left")
        urls = urls.fillna(0, stats.columns[1:])
    return urls.withColumns(
        {name: F.expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
    )
