"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024): only documents
longer than the context window are split. The steps are ``tokenise_into_pieces``, ``pack`` and
``assemble_sequences``.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogs.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from adlogs.llm.texts import iter_chunks, set_default_batch_size, sanitise_text
from adlogs.llm.tokens import Encoder
from adlogs.llm.vocabularies import broadcast_vocabulary
from adlogs.operators.joins import broadcast_if_small, join_null_safe
from adlogs.sources.scratch import materialize, materialize_and_aggregate

CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
TOKENIZER = "byte_bpe_50k.json"
PIECES_PER_GROUP = 16_384

_TEXT_BYTES_PER_STEP = 1024 * 1024
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenise_into_pieces(
    documents: DataFrame,
    window: int = CONTEXT_LENGTH,
    tokenizer: str = TOKENIZER,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split into full windows and a remainder.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32 token ids). A null or empty text yields only
    the EOS token. Every row is processed, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces no pieces.
    """
    set_default_batch_size(documents.sparkSession)
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary.value)
            for chunk in iter_chunks(batch["text"], _TEXT_BYTES_PER_STEP):
                token_ids, offsets = encoder.encode(batch["text"][chunk])
                token_ids = np.insert(token_ids, offsets[1:], eos_id).astype(
                    "<u4", copy=False
                )
                yield _build_piece_batch(
                    batch["doc_id"][chunk], token_ids, np.diff(offsets) + 1, window
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    return texts.mapInArrow(tokenise_batches, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame,
    window: int = CONTEXT_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if present.

    Pieces are hash-partitioned into groups of about ``pieces_per_group``. Each group is packed
    independently from the lengths alone, which keeps task memory low. Sequence ids are unique but
    not consecutive. Pieces of equal length are ordered by ``doc_id`` and ``start``; as long as ids
    are unique, the result does not depend on how the input is partitioned.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces, piece_count = materialize_and_aggregate(pieces, F.count("*"), materialize)
    num_groups = max(-(-piece_count // pieces_per_group), 1)
    row_key_exprs = (
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.row_index AS row",
    )
    lengths = pieces.selectExpr(*row_key_exprs, "doc_id", "start", "length")
    duplicate_ids = (
        pieces.filter("start = 0").groupBy("doc_id").count().filter("count > 1")
    )
    # Salt duplicate ids with the file row index, or they would all hash to the same group.
    group_expr = (
        f"pmod(xxhash64(doc_id, start, if(count > 1, row, 0)), {num_groups}) AS group"
    )
    assignments = (
        join_null_safe(lengths, broadcast_if_small(duplicate_ids), ["doc_id"], "left")
        .selectExpr(group_expr, *lengths.columns)
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, window),
            "file long, row long, sequence_id long, offset long",
        )
    )
    packed_df = pieces.selectExpr(*row_key_exprs, "struct(*) AS piece").join(
        assignments, ["file", "row"]
    )
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences: ``sequence_id``, ``ids``, ``n_tokens`` and ``pieces``.

    A sequence is padded to ``window`` tokens unless its length is a power of two. ``pieces``
    records the document boundaries, for building attention masks.
    """
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, length, doc_id, ids))) AS parts"
            ),
            F.sum("length").alias("n_tokens"),
        )
        .selectExpr(
            "sequence_id",
            "concat(aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)), unhex(repeat("
            f"'{pad_hex}', if(bit_count(n_tokens) = 1, 0, {window} - n_tokens)))) AS ids",
            "n_tokens",
            "transform(parts, part -> struct(part.doc_id, part.offset, part.length)) AS pieces",
        )
    )


def pack_best_fit(lengths: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to its best-fit sequence and return (sequences, offsets)."""
    if lengths and not 0 < min(lengths) <= max(lengths) <= window:
        raise ValueError(f"a piece must have 1 to {window} tokens")
    open_sequences = _CapacitySegmentTree(window)
    num_sequences = 0
    assignments = []
    for length in lengths:
        sequence, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence + 1)
        assignments.append((sequence, window - capacity))
        if capacity > length:
            open_sequences.add(sequence, capacity - length)
    sequences, offsets = np.array(assignments, np.int64).reshape(-1, 2).T.copy()
    return sequences, offsets


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity; each node holds its subtree's maximum."""

    def __init__(self, window: int):
        self._leaves = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]

    def add(self, sequence: int, capacity: int) -> None:
        self._with_room[capacity].append(sequence)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the (sequence, capacity) with the least capacity that fits ``length``, if any."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        sequence = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set_leaf(capacity, 0)
        return sequence, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def _pack_group(group: pa.Table, window: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]
    group = group.sort_by([*sort_keys, ("file", "ascending"), ("row", "ascending")])
    sequences, offsets = pack_best_fit(group["length"].to_pylist(), window)
    sequence_ids = (group["group"][0].as_py() << 32) + sequences
    return pa.table(
        {
            "file": group["file"],
            "row": group["row"],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, window: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // window)
    doc_indices = parent_indices(piece_counts)
    starts = window * concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": binary_array(token_ids, sizes_to_offsets(lengths)).cast(pa.binary()),
        }
    )
