"""Test byte-level word splitting and shingling against plain Python string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adlogs.llm.arrays import distinct
from adlogs.llm.texts import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    Words,
    iter_chunks,
    map_texts,
    set_default_batch_size,
)

TEXTS = st.lists(st.text("abAB é\x00.\n\t\xa0", max_size=60), max_size=6)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    words = Words.between_spaces(pa.array(texts, pa.string()))
    hashes, bounds = words.shingles(width, whole_if_short=True)
    expected = []
    for text in texts:
        tokens = text.encode().lower().split()
        shingles = [
            tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
        ]
        expected.append(shingles if tokens else [])
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert np.diff(bounds).tolist() == [len(shingles) for shingles in expected]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes, strict=True)))
    )
    assert np.diff(distinct(hashes, bounds)[1]).tolist() == [
        len(set(shingles)) for shingles in expected
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    assert len(set(Words.between_spaces(pa.array(variants)).hashes)) == len(variants)


def test_alphanumeric_words_ignore_case_and_punctuation():
    words = Words.alphanumeric(pa.array(["“ÉTÉ”—well,\xa0so!! 42", "été well so 42"]))
    assert words.bounds.tolist() == [0, 4, 8]
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * size for size in (0, 5, 300, 0, 0, 90, 20)])
    assert [text for chunk in iter_chunks(texts, 100) for text in texts[chunk]] == list(
        texts
    )
    assert len(list(iter_chunks(texts, 100))) == 3


def test_map_texts_converts_nulls_and_invalid_utf8_to_strings(spark):
    df = spark.sql(
        "SELECT string(bytes) AS text FROM VALUES (X'61FF'), (NULL) AS it (bytes)"
    )
    prefixed_col = map_texts(
        "text", lambda batch: pa.array([f">{text}" for text in batch]), "string"
    )
    assert [row[0] for row in df.select(prefixed_col).collect()] == [">a\ufffd", ">"]


def test_default_batch_size_applies_only_when_unset(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, "100")
    for session, expected in (
        (default_session, BATCH_BYTES),
        (configured_session, 100),
    ):
        set_default_batch_size(session)
        assert session.conf.get(BATCH_BYTES_SETTING) == str(expected)
