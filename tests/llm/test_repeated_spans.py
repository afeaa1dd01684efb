"""Test repeated span removal against hand-written cases and a sentence-level reference."""

import itertools
import random
import re

import pyarrow as pa
import pytest

from adlogs.llm.repeated_spans import SpanLength, remove_repeated_spans
from adlogs.llm.texts import Words
from adlogs.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_text,
    make_sentence,
    collect_sorted,
)


def reference_remaining_words(texts: list[str], length: SpanLength) -> list[list[str]]:
    def is_long_enough(window: list[list[str]]) -> bool:
        num_words = sum(map(len, window))
        has_min_sentences = len(window) >= length.sentences
        return (
            num_words >= length.enough_words
            or has_min_sentences
            and num_words >= length.min_words
        )

    seen, results = set(), []
    for text in texts:
        sentences = [
            part.split() for part in re.split(r"(?<=\.) |\n", text) if part.split()
        ]
        words, spans = text.split(), set()
        bounds = [0, *itertools.accumulate(map(len, sentences))]
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                window = sentences[start:end]
                is_shortest = not is_long_enough(window[1:]) or not is_long_enough(
                    window[:-1]
                )
                if is_long_enough(window) and is_shortest:
                    spans.add((bounds[start], bounds[end]))
        spans, removed = spans or {(0, len(words))}, set()
        for start, end in sorted(spans | select_representatives(text, spans, length)):
            span = " ".join(words[start:end]).lower()
            removed.update(range(start, end) if span in seen else ())
            seen.add(span)
        results.append(
            [word for index, word in enumerate(words) if index not in removed]
        )
    return results


def select_representatives(
    text: str, spans: set[tuple], length: SpanLength
) -> set[tuple]:
    width, selected = length.stand_in_words, set()
    hashes, _ = Words.between_spaces(pa.array([text])).shingles(width)
    for start in range(len(text.split()) - length.passage_words + 1):
        stop = start + length.passage_words
        if not any(
            start < span_start and span_end < stop for span_start, span_end in spans
        ):
            span_start = min(range(start, stop - width + 1), key=hashes.item)
            selected.add((span_start, span_start + width))
    return selected


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_matches_brute_force(spark, setting, many_partitions, broadcast_bytes):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    rng = random.Random(1)
    sentences = [
        make_sentence(rng, num_words) for num_words in (1, 2, 6, 9, 11, 14, 30)
    ]
    texts = [
        "".join(
            rng.choice(sentences) + rng.choice("  \n") for _ in range(rng.randrange(14))
        )
        for _ in range(80)
    ]
    result = collect_sorted(remove_repeated_spans(documents(spark, enumerate(texts))))
    assert [text.split() for _, text, _, _ in result] == reference_remaining_words(
        texts, SpanLength()
    )
    for original, (_, text, removed_spans, removed_chars) in zip(
        texts, result, strict=True
    ):
        removed_indices = {i for start, end in removed_spans for i in range(start, end)}
        remaining = "".join(
            char for i, char in enumerate(original) if i not in removed_indices
        )
        assert (remaining.split(), len(removed_indices)) == (
            text.split(),
            removed_chars,
        )


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = make_text(0, 6)
    unique_texts = [make_text(seed, 3) for seed in range(1, 6)]
    rows = [
        (
            7,
            f"{unique_texts[0]} {passage.upper().replace('É', 'é').replace('Ü', 'ü')} {unique_texts[1]}",
        ),
        (3, f"{passage} {unique_texts[2]}"),
        (9, f"{unique_texts[3]} {passage}\n{unique_texts[4]}"),
    ]
    assert collect_sorted(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text"
    ) == [
        rows[1],
        (7, f"{unique_texts[0]} {unique_texts[1]}"),
        (9, f"{unique_texts[3]}\n{unique_texts[4]}"),
    ]


def test_removes_unpunctuated_passage_except_near_boundaries(spark):
    def make_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}_{i}" for i in range(count))

    passage = make_words("shared", 300)
    rows = [
        (n, f"{make_words(f'a{n}', 70 + n)} {passage} {make_words(f'b{n}', 80)}")
        for n in range(6)
    ]
    first_row, *later_rows = collect_sorted(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text"
    )
    assert first_row == rows[0]
    for doc_id, text in later_rows:
        removed_words = set(rows[doc_id][1].split()) - set(text.split())
        assert set(passage.split()[10:-10]) <= removed_words <= set(passage.split())


def test_detects_fifty_word_repeats_regardless_of_sentence_boundaries(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(150):
        source = " ".join(make_sentence(rng, rng.randint(10, 60)) for _ in range(9))
        start = rng.randrange(40)
        passage = " ".join(source.split()[start : start + 50])
        rows += [
            (doc_id, source),
            (1000 + doc_id, f"{make_text(doc_id)} So {passage} and so on."),
        ]
    result_df = remove_repeated_spans(documents(spark, rows)).filter(
        "removed_chars > 0"
    )
    assert collect_sorted(result_df, "doc_id") == list(zip(range(1000, 1150)))


def test_keeps_repeated_short_sentences(spark):
    rows = [
        (seed, f"{make_text(seed)} Yes. No. Thank you. {make_text(-seed - 9)}")
        for seed in range(4)
    ]
    assert (
        collect_sorted(remove_repeated_spans(documents(spark, rows)), "doc_id", "text")
        == rows
    )


def test_later_duplicates_of_short_text_become_empty(spark):
    short_texts = [
        "Hello",
        "Yes. No. Thank you. Good night.",
        make_sentence(random.Random(3), 24),
    ]
    unchanged = list(
        enumerate([*short_texts, "Hello again", f"{make_text(1)} {short_texts[1]}"])
    )
    duplicates = list(enumerate([*short_texts, "HELLO "], 10))
    result_df = remove_repeated_spans(documents(spark, [*duplicates, *unchanged]))
    assert collect_sorted(result_df, "doc_id", "text") == unchanged + [
        (doc_id, "") for doc_id, _ in duplicates
    ]


def test_handles_edge_case_rows(spark):
    text = make_text(1)
    long_text = make_text(2, 20_000)
    unchanged = [
        (1, text),
        (1, text),
        (1, make_text(3)),
        (None, text),
        (2, None),
        (3, ""),
        (4, " \n"),
    ]
    rows = [*unchanged, (5, text), (6, f"{long_text} {text}")]
    result_df = remove_repeated_spans(documents(spark, rows))
    assert collect_sorted(result_df, "doc_id", "text") == sort_rows(
        [*unchanged, (5, ""), (6, f"{long_text} ")]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
