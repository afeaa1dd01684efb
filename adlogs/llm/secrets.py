"""Detect and redact secrets using known patterns and tokenisation efficiency.

A BPE vocabulary has long tokens for substrings that are common in natural text. A random key lacks
these substrings, so it splits into tokens of one or two characters.
"""

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.llm.texts import map_texts
from adlogs.llm.vocabularies import broadcast_vocabulary

VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_CHARACTERS_PER_TOKEN = 2.0
PLACEHOLDER = "<SECRET>"

ASSIGN = "assign"
ACCESS = "access"
HEX = "hex"
RANDOM = "random"
KNOWN_SECRET_KINDS = (ASSIGN, ACCESS, HEX)


class _SecretPattern(NamedTuple):
    """A ``lead`` prefix regex followed by at least ``length`` characters from ``alphabet``."""

    lead: str
    alphabet: str
    length: int


_SECRET_PATTERNS = {
    ASSIGN: _SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]",
        6,
    ),
    ACCESS: _SecretPattern("AKIA", "[A-Z0-9]", 16),
    HEX: _SecretPattern("", "[0-9a-f]", 24),
    RANDOM: _SecretPattern("", "[A-Za-z0-9+/_-]", 20),
}
# Digests and ids, which look random or tokenise poorly but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""(?:0x)?(?:[0-9A-Fa-f]{8}){4,16}
    | [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}
    | (?:md5|sha1|sha256|sha384|sha512)-.*
    """,
    re.VERBOSE,
)
# Matches numbers, names and paths. Single-case keys match too, so the letters are also checked.
_IDENTIFIER = re.compile(
    r"""(?:[+/_-]*+(?:[A-Z]?[a-z]++|[A-Z]*+)[0-9]*+(?![A-Za-z]))++
    | [a-z]*+(?:[A-Z]{1,5}[a-z]{2,}+[0-9]{0,4}+)++
    """,
    re.VERBOSE,
)
_LETTER_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}+")
# Splits the text before BPE merges are applied.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes quadratic time, so longer strings are tokenised in chunks.
_CHUNK_LENGTH = 512
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_FINDING_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int


def scan_secrets(
    documents: DataFrame,
    vocabulary: str = VOCABULARY,
    max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``findings`` (kind, start, end) in its full ``text``.

    The kinds are ``assign`` (a password, token or key with its name), ``access`` (a cloud access
    key id), ``hex`` (a long hexadecimal string) and ``random`` (a string that tokenises poorly and
    is not a known digest or identifier). Kinds may overlap. Findings are sorted by start and then
    by kind as listed; offsets are in code points and ends are exclusive.

    Null or empty text has no findings. Duplicate rows and rows with a null id are scanned as
    usual, other columns are ignored, and empty input returns no rows.
    """
    scanner = _Scanner(documents.sparkSession, vocabulary, max_characters_per_token)

    def scan_chunk(texts: pa.Array) -> pa.Array:
        spans = [
            [finding[:3] for finding in findings] for findings in scanner.scan(texts)
        ]
        return pa.array(spans, pa.list_(_FINDING_TYPE))

    return documents.select(
        "doc_id", map_texts("text", scan_chunk, _FINDINGS_SCHEMA).alias("findings")
    )


def redact_secrets(
    documents: DataFrame,
    vocabulary: str = VOCABULARY,
    max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` detects in ``text`` with ``placeholder``.

    All rows and columns are preserved, as is the name before an assigned value. Null text and text
    without secrets are unchanged.
    """
    scanner = _Scanner(documents.sparkSession, vocabulary, max_characters_per_token)

    def redact_chunk(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _redact(text.as_py(), findings, placeholder) if findings else None
            for text, findings in zip(texts, scanner.scan(texts), strict=True)
        ]
        return pa.array(redacted_texts, pa.string())

    return documents.withColumn(
        "text", F.coalesce(map_texts("text", redact_chunk, "string"), "text")
    )


class _Scanner:
    """Scans texts within a Spark task, loading the vocabulary lazily on first use."""

    def __init__(
        self, spark: SparkSession, vocabulary: str, max_characters_per_token: float
    ):
        self._ranks = broadcast_vocabulary(spark, vocabulary)
        self._max_characters_per_token = max_characters_per_token
        self._encoding = None

    def scan(self, texts: pa.Array) -> list[list[_Finding]]:
        findings_by_row: list[list[_Finding]] = [[] for _ in range(len(texts))]
        for kind, pattern in _SECRET_PATTERNS.items():
            # Prefilter with Arrow's much cheaper regex engine, so Python scans only a few texts.
            has_match = pc.match_substring_regex(
                texts, pattern.lead + pattern.alphabet * pattern.length
            )
            for row in np.flatnonzero(has_match).tolist():
                findings_by_row[row].extend(self._find(kind, texts[row].as_py()))
        return [
            sorted(findings, key=lambda finding: finding.start)
            for findings in findings_by_row
        ]

    def _find(self, kind: str, text: str) -> Iterator[_Finding]:
        prefix, alphabet, min_length = _SECRET_PATTERNS[kind]
        # After a prefix, the match consumes the value even if it is too short to report.
        for match in re.finditer(
            f"{prefix}({alphabet}{{{1 if prefix else min_length},}})", text, re.ASCII
        ):
            if len(match[1]) >= min_length and (
                kind != RANDOM or self._looks_random(match[1])
            ):
                yield _Finding(
                    kind, *match.span(), match.start(1 if kind == ASSIGN else 0)
                )

    def _looks_random(self, candidate: str) -> bool:
        if _ALLOWLIST_PATTERN.fullmatch(candidate):
            return False
        if _IDENTIFIER.fullmatch(candidate) and self._is_made_of_words(candidate):
            return False
        return len(candidate) <= self._max_characters_per_token * self._count_tokens(
            candidate
        )

    def _is_made_of_words(self, candidate: str) -> bool:
        """Return whether the lowercased alphabetic parts are one token each or have long tokens.

        Padding such as ``zzzz`` tokenises poorly without being random, so it counts as one letter.
        """
        parts = _LETTER_PART.findall(_REPEATED_CHARS.sub(r"\1", candidate))
        n_letters = sum(map(len, parts))
        n_tokens = sum(self._count_tokens(part.lower()) for part in parts)
        return (
            n_tokens == len(parts)
            or n_letters > self._max_characters_per_token * n_tokens
        )

    def _count_tokens(self, text: str) -> int:
        self._encoding = self._encoding or _load_encoding(self._ranks.value)
        return sum(
            len(self._encoding.encode_ordinary(text[start : start + _CHUNK_LENGTH]))
            for start in range(0, len(text), _CHUNK_LENGTH)
        )


def _load_encoding(vocabulary_bytes: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_bytes.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "secrets",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _redact(text: str, findings: list[_Finding], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
