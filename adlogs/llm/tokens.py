"""Batch encoding of texts to token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from adlogs.llm.arrays import binary_array, sizes_to_offsets, concat_ranges
from adlogs.llm.texts import hash_bytes, utf8_bytes

_WORDS_PER_CALL = 512
_REMEMBERED_BYTES = 16 * 1024 * 1024
_CACHE_SLOTS = 1 << 22
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_BOUNDARY_CHARS = " \n.,;:!?"
_IS_BOUNDARY_CHAR = bytes(chr(byte) in _BOUNDARY_CHARS for byte in range(256))


class Encoder:
    """Wraps a ``tokenizers`` tokenizer to encode without special tokens or truncation.

    Byte-level BPE never merges a word with the space or punctuation after it. Texts can therefore
    be split at those boundaries and each distinct word encoded once, which gives the same ids
    several times faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids and their per-text offsets."""
        if self._token_bytes is None:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, text_offsets = utf8_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        cache_indices = self._word_numbers(data, boundaries)
        starts = self._word_bounds[cache_indices]
        token_counts = self._word_bounds[cache_indices + 1] - starts
        ids = self._word_ids[concat_ranges(starts, token_counts)]
        return (
            ids,
            sizes_to_offsets(token_counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _forget_words(self) -> None:
        """Reset the cache to just the empty word. A slot indexes the last word hashed to it."""
        self._words = pa.array([b""], pa.large_binary())
        self._word_ids, self._word_bounds = np.empty(0, np.uint32), np.zeros(
            2, np.int64
        )
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)

    def _word_numbers(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return each word's cache index, encoding and inserting words on a cache miss."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget_words()
        words = binary_array(data, boundaries)
        slots = hash_bytes(data.tobytes(), boundaries[:-1], boundaries[1:]).view(
            np.int64
        ) & (_CACHE_SLOTS - 1)
        indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        misses = words.filter(is_miss).dictionary_encode()
        indices[is_miss] = self._slots[slots[is_miss]] = (
            len(self._words) + misses.indices.to_numpy()
        )
        ids, offsets = self._encode_words(misses.dictionary)
        self._words = pa.concat_arrays([self._words, misses.dictionary])
        self._word_bounds = np.concatenate(
            [self._word_bounds, len(self._word_ids) + offsets[1:]]
        )
        self._word_ids = np.concatenate([self._word_ids, ids])
        return indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        batches = np.array_split(word_strings, len(word_strings) // _WORDS_PER_CALL + 1)
        ids = np.concatenate([self._ids(batch.tolist()) for batch in batches])
        # Tokens cover the words byte for byte, so token lengths determine the word boundaries.
        return ids, np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), utf8_bytes(words)[1]
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths by id, or None if texts cannot be encoded word by word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    vocabulary = tokenizer.get_vocab()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or not vocabulary.keys() >= set(ByteLevel.alphabet())
        or any(
            token.lstrip or token.rstrip or set(token.content) & set(_BOUNDARY_CHARS)
            for token in added_tokens
        )
        or not all(token.content.isascii() for token in added_tokens)
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the data can safely be split.

    These are text boundaries, spaces or newlines after a character known not to be whitespace, and
    punctuation after an ASCII letter.
    """
    candidates = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(_IS_BOUNDARY_CHAR), bool)
        )
        + 2
    )
    prev_byte = data[candidates - 1]
    prev2_byte = data[candidates - 2]
    may_be_space = (prev_byte <= ord(" ")) | (prev_byte > 127) & np.isin(
        prev2_byte, _WIDE_SPACE_BYTES
    )
    is_letter = (ord("a") <= prev_byte | 32) & (prev_byte | 32 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[np.where(data[candidates] <= ord(" "), ~may_be_space, is_letter)]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
