"""Tests for secret scanning and redaction. All credentials are fake test data."""

import hashlib
import random
import re
import string

import pytest

from adlogs.llm import queries
from adlogs.llm.secrets import redact_secrets, scan_secrets
from tests.llm.corpus import documents, sort_rows, make_text, collect_sorted

RANDOM_KEY = "q8Zt3LxV0bN7mKf2RwY9cHs4JdP1"


def find_pattern_matches(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    matches.sort(key=lambda pair: pair[1].start())
    return [f"{kind}:{match.start()}:{match.end()}" for kind, match in matches]


def test_query_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWD",
        "api_key",
        "apikey",
        "toKen",
        "ſecret",
        ": ",
        *"=\"' \n",
    ]
    parts += [
        "abc",
        "x.y/z",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "😀",
        "é",
        "token=",
        RANDOM_KEY,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)] + [
        None
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for text, row in zip(texts, result, strict=True):
        expected = find_pattern_matches(text or "")
        assert [
            span for span in row.spans.split(",") if span[:1] in ("a", "h")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        kinds = [span.partition(":")[0] for span in expected]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
    assert min(sum(row[column] for row in result) for column in (1, 2, 3)) > 5


def test_detects_random_strings(spark):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(300)]
    result = collect_sorted(
        scan_secrets(documents(spark, enumerate(f"é {key}." for key in keys)))
    )
    detected = [
        findings == [("random", 2, 2 + len(keys[doc_id]))]
        for doc_id, findings in result
    ]
    assert sum(detected) >= 297


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize("separator", ["", "-"])
def test_detects_and_redacts_single_case_random_keys(spark, alphabet, separator):
    # The keys are fake test data.
    rng = random.Random(3)
    keys = [
        separator.join(
            "".join(rng.choices(alphabet, k=8)) for _ in range(rng.randint(3, 8))
        )
        for _ in range(300)
    ]
    docs_df = documents(spark, enumerate(f"é {key}." for key in keys))
    result = collect_sorted(scan_secrets(docs_df))
    detected = [
        (doc_id,)
        for doc_id, findings in result
        if findings == [("random", 2, 2 + len(keys[doc_id]))]
    ]
    assert len(detected) >= 294
    assert (
        collect_sorted(redact_secrets(docs_df).filter("text = 'é <SECRET>.'"), "doc_id")
        == detected
    )


def test_does_not_flag_digests_or_identifiers(spark):
    non_secrets = [
        hashlib.sha256(b"").hexdigest().upper(),
        "123e4567-e89b-12d3-a456-426614174000",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "getHTTPResponseCodeFromUtf8Url",
        "x86_64-pc-linux-gnu/libz_1_2/MAX_BUF_SZ",
        "Donaudampfschifffahrtsgesellschaft",
        "314159265358979323846",
        "id-2025-03-04/v1/0815_4711",
        "international2national4development",
        make_text(1, 50),
    ]
    assert (
        scan_secrets(documents(spark, enumerate(non_secrets)))
        .filter("size(findings) > 0")
        .isEmpty()
    )


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = make_text(1, 20_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, f'é token = "{"ab12" * 10}" {RANDOM_KEY}', 'é token = "<SECRET>" <SECRET>'),
        (None, "AKIA" + "A" * 16, "<SECRET>"),
        (4, f"{long_text} passwd:hunter2", f"{long_text} passwd:<SECRET>"),
        (5, RANDOM_KEY * 40_000, "<SECRET>"),
        (6, "z" * 10**6, "z" * 10**6),
    ]
    cases.append(cases[2])
    docs_df = documents(spark, [(doc_id, text) for doc_id, text, _ in cases])
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted(redacted_df, "doc_id", "text") == sort_rows(
        (case[0], case[2]) for case in cases
    )
    counts = collect_sorted(
        scan_secrets(docs_df).selectExpr("doc_id", "size(findings)")
    )
    assert counts == [(None, 1), (1, 0), (2, 0), (3, 3), (3, 3), (4, 1), (5, 1), (6, 0)]


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
    assert redact_secrets(documents(spark, [])).collect() == []
