"""Vectorised word splitting and hashing on the raw bytes of an Arrow string column."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adlogs.llm.arrays import sizes_to_offsets, concat_ranges

# Small enough for the working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

_IS_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    With Spark's default, the JVM and each worker hold several off-heap buffers of up to 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes each, without splitting a text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // chunk_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF, returning one value per text."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunks(texts)])

    set_default_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each filter on it.
    return F.arrow_udf(compute_batch, return_type).asNondeterministic()(
        sanitise_text(text)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range of ``data`` in eight-byte blocks."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
    long_indices = np.flatnonzero(sizes > 8)
    if len(long_indices):
        n_extra_blocks = (sizes[long_indices] - 1) // 8
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        block_sizes = np.minimum(
            np.repeat(sizes[long_indices], n_extra_blocks) - offsets, 8
        )
        blocks = (
            uint64_view[np.repeat(starts[long_indices], n_extra_blocks) + offsets]
            & _LOW_BYTES[block_sizes]
        )
        blocks = mix64(blocks + offsets.astype(np.uint64) * _BASE)
        hashes[long_indices] += np.add.reduceat(
            blocks, sizes_to_offsets(n_extra_blocks)[:-1]
        )
    return mix64(hashes + sizes.astype(np.uint64))


def permutations(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which permutes the 32-bit hash space."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1


@dataclass(frozen=True)
class Words:
    """Word offsets and hashes for a batch of texts, stored newline-terminated in ``data``.

    Text ``t`` starts at byte ``text_starts[t]`` and contains words ``bounds[t]`` to
    ``bounds[t + 1]`` (exclusive). Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
        data, text_starts = _concat_bytes(texts)
        data = data.lower()
        return cls._where(
            np.frombuffer(data.translate(_IS_NOT_SPACE), bool), data, text_starts
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric words, ignoring case and punctuation."""
        data, text_starts = _concat_bytes(pc.utf8_lower(texts))
        word_mask = np.frombuffer(data.translate(_IS_ALPHANUMERIC), bool).copy()
        byte_values = np.frombuffer(data, np.uint8)
        # In UTF-8, Latin-1 symbols start with C2, and general punctuation and symbols with E2.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            word_mask[
                np.flatnonzero(byte_values == lead_byte)[:, None] + np.arange(width)
            ] = False
        return cls._where(word_mask, data, text_starts)

    @classmethod
    def _where(
        cls, word_mask: np.ndarray, data: bytes, text_starts: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        bounds = np.searchsorted(starts, text_starts)
        hashes = hash_bytes(data, starts, ends)
        return cls(
            np.frombuffer(data, np.uint8), text_starts, bounds, starts, ends, hashes
        )

    def ends_line(self) -> np.ndarray:
        """Return a boolean mask marking the last word of each line."""
        follows_newline = np.zeros(len(self.starts) + 1, bool)
        follows_newline[
            np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
        ] = True
        return follows_newline[1:]

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each word range ``[start, end)``."""
        size = len(self.hashes) + 1
        powers = np.cumprod(np.full(size, _BASE, np.uint64))
        inverse_powers = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
        prefix_sums = np.zeros(size, np.uint64)
        np.cumsum(self.hashes * powers[1:], out=prefix_sums[1:])
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def shingles(
        self, width: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their per-text offsets."""
        word_counts = np.diff(self.bounds)
        shingle_counts = np.maximum(
            word_counts - width + 1, (word_counts > 0) & whole_if_short
        )
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
        return self.run_hashes(starts, ends), sizes_to_offsets(shingle_counts)


def _concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    data, offsets = utf8_bytes(pc.binary_join_element_wise(texts, empty, newline))
    return data.tobytes(), offsets
