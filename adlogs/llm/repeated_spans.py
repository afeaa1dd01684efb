"""Deduplicate passages across a corpus by hashing sliding windows of sentences."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogs.llm.arrays import list_array, parent_indices, concat_ranges, struct_array
from adlogs.llm.texts import Words, iter_chunks, map_texts, mix64, sanitise_text
from adlogs.sources.scratch import materialize

_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
_CLOSING_MARKS = np.frombuffer(b"\"')]", np.uint8)
_KEYS_SCHEMA = "array<struct<hash: long, words: int>>"
_DEDUPLICATED_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class SpanLength:
    """Minimum lengths for a run of sentences to count as a duplicate rather than a chance match.

    A run needs at least ``sentences`` sentences and ``min_words`` words, or fewer sentences with
    at least ``enough_words`` words. A duplicate passage of ``passage_words`` words is detected even
    if it contains no such run, as happens with long or unpunctuated sentences.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    passage_words: int = 50

    @property
    def stand_in_words(self) -> int:
        """Size in words of the fallback shingle for a passage with no complete sentence run."""
        return self.passage_words - self.passage_words // 5


class _Spans(NamedTuple):
    """Parallel arrays describing spans, sorted by position.

    ``text`` is the index of the source text, ``start`` and ``end`` are byte offsets within it, and
    ``again`` flags spans that already occurred in the same text.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    words: np.ndarray
    again: np.ndarray


def remove_repeated_spans(
    documents: DataFrame, span_length: SpanLength = SpanLength()
) -> DataFrame:
    """Remove duplicate spans from each ``text``, keeping the first occurrence in the corpus.

    A span is the shortest run of sentences satisfying ``span_length`` that starts or ends at a
    given sentence, so spans fully cover any duplicate passage of that length. Matching ignores
    ASCII case and the amount of whitespace. The first occurrence is the earliest one in the
    document with the smallest id. A sentence ends at a line end, or with a word that ends in ``.``,
    ``!`` or ``?``. Sentences are only split when a passage contains no complete span, in which case
    a shingle of four fifths of its words is used. A text too short for any span is a single span.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the ``removed`` ranges (start
    and end in code points of the original) and their total length ``removed_chars``.

    A null text stays null, and a fully duplicated text becomes empty. Rows that share an id are not
    deduplicated against each other, and a row with a null id is only compared with itself. Other
    columns are ignored, and empty input produces no rows.
    """
    span_keys = map_texts(
        "text", lambda texts: _compute_span_keys(texts, span_length), _KEYS_SCHEMA
    )
    spans = materialize(
        documents.filter("doc_id IS NOT NULL").select("doc_id", F.inline(span_keys))
    )
    # Both lookups grow with the corpus. Materialize them so Spark's skew join optimisation applies.
    duplicate_spans = materialize(
        spans.groupBy("hash", "words")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    seen_hashes_by_doc = materialize(
        spans.join(duplicate_spans, ["hash", "words"])
        .filter("doc_id > first_id")
        .groupBy("doc_id")
        .agg(F.collect_set("hash").alias("known"))
    )

    @F.arrow_udf("text string, removed array<struct<start: long, end: long>>")
    def deduplicate(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _deduplicate_texts(texts[chunk], hashes[chunk], span_length)
                for chunk in iter_chunks(texts)
            ]
        )

    removed_chars = F.expr(
        "aggregate(removed, 0L, (total, it) -> total + it.end - it.start)"
    )
    return (
        documents.select("doc_id", "text")
        .join(seen_hashes_by_doc, "doc_id", "left")
        .withColumn("shortened", deduplicate(sanitise_text("text"), "known"))
        .selectExpr(
            "doc_id",
            "coalesce(shortened.text, text) AS text",
            "coalesce(shortened.removed, array()) AS removed",
        )
        .withColumn("removed_chars", removed_chars)
    )


def _compute_span_keys(texts: pa.Array, span_length: SpanLength) -> pa.Array:
    """Return each text's distinct span keys. Including the word count makes collisions rarer."""
    spans = _extract_spans(texts, span_length)
    keys = struct_array(
        hash=spans.hash.view(np.int64), words=spans.words.astype(np.int32)
    )
    offsets = np.searchsorted(spans.text[~spans.again], np.arange(len(texts) + 1))
    return list_array(keys.filter(~spans.again), offsets)


def _deduplicate_texts(
    texts: pa.Array, seen_hashes: pa.Array, span_length: SpanLength
) -> pa.Array:
    """Remove spans that occur earlier in the same text or are listed in its ``seen_hashes``.

    Returns null for a text with nothing to remove.
    """
    spans = _extract_spans(texts, span_length)
    salts = mix64(np.arange(len(texts), dtype=np.uint64))
    seen_salts = np.repeat(salts, seen_hashes.value_lengths().fill_null(0).to_numpy())
    seen_keys = seen_hashes.flatten().to_numpy().view(np.uint64) + seen_salts
    duplicate_indices = np.flatnonzero(
        spans.again | np.isin(spans.hash + salts[spans.text], seen_keys)
    )
    offsets = np.searchsorted(spans.text[duplicate_indices], np.arange(len(texts) + 1))
    results = [None] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        span_indices = duplicate_indices[offsets[row] : offsets[row + 1]]
        results[row] = _remove_spans(
            texts[row].as_buffer().to_pybytes(),
            spans.start[span_indices],
            spans.end[span_indices],
        )
    return pa.array(results, _DEDUPLICATED_TEXT_TYPE)


def _extract_spans(texts: pa.Array, span_length: SpanLength) -> _Spans:
    words = Words.between_spaces(texts)
    sentence_offsets = _sentence_bounds(words)
    starts, ends = _find_shortest_runs(
        sentence_offsets, np.searchsorted(sentence_offsets, words.bounds), span_length
    )
    starts, ends = _add_short_text_runs(words, starts, ends)
    shingle_starts = _winnow_uncovered_passages(words, starts, ends, span_length)
    starts, ends = _sort_distinct_runs(
        np.append(starts, shingle_starts),
        np.append(ends, shingle_starts + span_length.stand_in_words),
    )
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    hashes = words.run_hashes(starts, ends)
    order = np.argsort(hashes, kind="stable")
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[1:]] = (np.diff(hashes[order]) == 0) & (
        np.diff(text_indices[order]) == 0
    )
    # Include trailing whitespace in each span so that adjacent spans leave no gap.
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(next_word_starts, words.text_starts[text_indices + 1] - 1)
    text_starts = words.text_starts[text_indices]
    return _Spans(
        text_indices,
        words.starts[starts] - text_starts,
        byte_ends - text_starts,
        hashes,
        ends - starts,
        is_duplicate,
    )


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_bytes = words.data[words.ends - 1]
    last_bytes = np.where(
        np.isin(last_bytes, _CLOSING_MARKS), words.data[words.ends - 2], last_bytes
    )
    return np.append(
        0, np.flatnonzero(np.isin(last_bytes, _SENTENCE_ENDS) | words.ends_line()) + 1
    )


def _find_shortest_runs(
    sentence_offsets: np.ndarray, text_bounds: np.ndarray, span_length: SpanLength
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of the shortest qualifying sentence runs, in order."""
    boundaries = np.arange(len(sentence_offsets))

    def seek_forward(num_words: int) -> np.ndarray:
        return np.searchsorted(sentence_offsets, sentence_offsets + num_words)

    def seek_backward(num_words: int) -> np.ndarray:
        return (
            np.searchsorted(sentence_offsets, sentence_offsets - num_words, "right") - 1
        )

    ends = np.maximum(
        boundaries + span_length.sentences, seek_forward(span_length.min_words)
    )
    starts = np.minimum(
        boundaries - span_length.sentences, seek_backward(span_length.min_words)
    )
    starts = np.append(
        boundaries, np.maximum(starts, seek_backward(span_length.enough_words))
    )
    ends = np.append(
        np.minimum(ends, seek_forward(span_length.enough_words)), boundaries
    )
    in_bounds = (starts >= 0) & (ends < len(boundaries))
    starts, ends = _sort_distinct_runs(starts[in_bounds], ends[in_bounds])
    within_text = ends <= text_bounds[parent_indices(np.diff(text_bounds))[starts] + 1]
    return sentence_offsets[starts[within_text]], sentence_offsets[ends[within_text]]


def _add_short_text_runs(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a whole-text run for each text that has words but no run, preserving order."""
    run_offsets = np.searchsorted(starts, words.bounds)
    short_texts = np.flatnonzero(
        (np.diff(run_offsets) == 0) & (np.diff(words.bounds) > 0)
    )
    positions = run_offsets[short_texts]
    return np.insert(starts, positions, words.bounds[short_texts]), np.insert(
        ends, positions, words.bounds[short_texts + 1]
    )


def _winnow_uncovered_passages(
    words: Words, starts: np.ndarray, ends: np.ndarray, span_length: SpanLength
) -> np.ndarray:
    """Return the word offset of a fallback shingle for each passage containing none of the spans.

    Selects the shingle with the smallest hash (winnowing; Schleimer et al., SIGMOD 2003). All
    copies of a passage select the same shingle, as do most passages that overlap it.
    """
    passage_counts = np.maximum(
        np.diff(words.bounds) - span_length.passage_words + 1, 0
    )
    passage_starts = concat_ranges(words.bounds[:-1], passage_counts)
    # Ignore spans touching the passage edge, where sentence boundaries depend on surrounding text.
    next_span_ends = np.append(ends, len(words.starts))[
        np.searchsorted(starts, passage_starts, "right")
    ]
    is_uncovered = next_span_ends >= passage_starts + span_length.passage_words
    hashes, offsets = words.shingles(span_length.stand_in_words)
    shifts = np.arange(span_length.passage_words - span_length.stand_in_words + 1)
    candidate_hashes = hashes[
        concat_ranges(offsets[:-1], passage_counts)[is_uncovered, None] + shifts
    ]
    return passage_starts[is_uncovered] + candidate_hashes.argmin(axis=1)


def _sort_distinct_runs(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the runs and sort them by start, then end."""
    runs = np.sort(starts << 32 | ends)
    return np.divmod(runs[np.diff(runs, prepend=-1) != 0], 1 << 32)


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[str, list[tuple]]:
    """Remove the sorted spans and return the remaining text and the removed code point ranges."""
    ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    segments = []
    removed_ranges = []
    byte_offset = 0
    char_offset = 0
    for start, end in zip(
        starts[np.append(0, gaps + 1)], ends[np.append(gaps, -1)], strict=True
    ):
        prefix = text[byte_offset:start].decode()
        span_text = text[start:end].decode()
        needs_newline = "\n" in span_text and prefix.rpartition("\n")[2].strip()
        segments.append(prefix.rstrip(" ") + "\n" if needs_newline else prefix)
        char_offset += len(prefix) + len(span_text)
        removed_ranges.append((char_offset - len(span_text), char_offset))
        byte_offset = end
    return "".join([*segments, text[byte_offset:].decode()]), removed_ranges
