"""Document-level statistics that separate prose from junk in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adlogs.llm.arrays import distinct, parent_indices, segment_sums
from adlogs.llm.texts import Words, utf8_bytes

# The byte classes whose share of each text is measured.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "quote_or_bracket": b"\"'()[]{}",
    "symbol": b"#$%&*+<=>@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text statistics. Ratios with a zero denominator are 0, so values are finite."""
    return _byte_statistics(texts) | _word_statistics(Words.between_spaces(texts))


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    byte_to_class = bytearray([len(_BYTE_CLASSES)]) * 256
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        for byte in members:
            byte_to_class[byte] = class_id
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(n_classes * np.arange(len(texts)), sizes)
    bin_indices += np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    counts = np.bincount(bin_indices, minlength=n_classes * len(texts)).reshape(
        -1, n_classes
    )
    return {"characters": pc.utf8_length(texts).to_numpy()} | {
        f"{name}_share": _share(counts[:, class_id], sizes)
        for class_id, name in enumerate(_BYTE_CLASSES)
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    word_counts = np.diff(words.bounds)
    word_sizes = words.ends - words.starts
    _, distinct_offsets, frequencies = distinct(words.hashes, words.bounds)
    line_ends = np.flatnonzero(words.ends_line()) + 1
    line_starts = np.append(0, line_ends)[:-1]
    line_offsets = np.searchsorted(line_starts, words.bounds)
    line_counts = np.diff(line_offsets)
    distinct_line_counts = np.diff(
        distinct(words.run_hashes(line_starts, line_ends), line_offsets)[1]
    )
    has_previous_word = np.diff(parent_indices(word_counts), prepend=-1) == 0
    repeats_previous_word = has_previous_word & (
        words.hashes == np.roll(words.hashes, 1)
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _share(segment_sums(values, words.bounds), word_counts)

    return {
        "words": word_counts,
        "mean_word_bytes": average_over_words(word_sizes),
        "short_word_share": average_over_words(word_sizes <= _SHORT_WORD_BYTES),
        "long_word_share": average_over_words(word_sizes >= _LONG_WORD_BYTES),
        "stutter_share": average_over_words(repeats_previous_word),
        "distinct_word_share": _share(np.diff(distinct_offsets), word_counts),
        "equal_word_pair_share": _share(
            segment_sums(frequencies * (frequencies - 1), distinct_offsets),
            word_counts * (word_counts - 1),
        ),
        "words_per_line": _share(word_counts, line_counts),
        "repeated_line_share": _share(line_counts - distinct_line_counts, line_counts),
    }


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
