"""Test sequence packing against a reference tokenizer and a linear best-fit search."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from adlogs.llm import packing, queries, tokens
from tests.llm.corpus import documents, make_text, collect_sorted


def read_tokenizer_definition(name: str = packing.TOKENIZER) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def reference_token_ids(
    texts: list[str | None], name: str = packing.TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [packing.TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 50_000)
    parts = [
        *" \n\t\r\x1c\x00\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000\ufeffaé😀'.1",
        " ",
        " ",
    ]
    parts += ["'s", "the", " of", "<|endoftext|>", "<|end", "Z", ",", "?!", "@"]
    rng = random.Random(1)
    encoder = tokens.Encoder(read_tokenizer_definition(name))
    for batch_size in (1, 500, 500, 500, 500):
        texts = ["".join(rng.choices(parts, k=n % 50)) for n in range(batch_size)]
        ids, bounds = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])
        ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("window", [1, 64, 100])
def test_assigns_each_piece_to_best_fit_sequence(window):
    rng = random.Random(window)
    lengths = sorted((rng.randint(1, window) for _ in range(500)), reverse=True)
    remaining_capacity = {}
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_best_fit(lengths, window), strict=True
    ):
        best_fit = min(
            (free for free in remaining_capacity.values() if free >= length),
            default=window,
        )
        assert (
            remaining_capacity.setdefault(sequence_id, window)
            == best_fit
            == window - offset
        )
        remaining_capacity[sequence_id] -= length


def test_query_packs_every_token_once_with_little_padding(spark, medium_source):
    table = pq.read_table(f"{medium_source}/documents.parquet").to_pydict()
    expected = []
    for doc_id, ids in zip(
        table["doc_id"], reference_token_ids(table["text"]), strict=True
    ):
        ids = np.array([*ids, 1], "<u4")
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    actual = collect_sorted(queries.packed_pieces(spark, medium_source))
    assert [row[:5] for row in actual] == sorted(expected)
    sequence_lengths = {}
    for _, _, length, _, _, sequence_id, offset in sorted(
        actual, key=lambda row: row[5:]
    ):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_sequences(spark, many_partitions):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, make_text(1, 3000)),
        (4, "x" * 5000),
    ]
    rows += [(n, make_text(n, 1)) for n in range(5, 60)]
    packed_df = packing.pack(
        packing.tokenise_into_pieces(documents(spark, rows), 48),
        48,
        pieces_per_group=500,
    )
    starts = {(row.sequence_id, row.offset): row.start for row in packed_df.collect()}
    pieces = {doc_id: [] for doc_id, _ in rows}
    for sequence in packing.assemble_sequences(packed_df, 48, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 48 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [7] * padding
        for doc_id, offset, length in sequence.pieces:
            start = starts[sequence.sequence_id, offset]
            pieces[doc_id].append((start, ids[offset : offset + length]))
    actual = [
        [token_id for _, ids in sorted(pieces[doc_id]) for token_id in ids]
        for doc_id, _ in rows
    ]
    assert actual == [
        [*ids, 1] for ids in reference_token_ids([text for _, text in rows])
    ]


def test_result_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [(n, "tie " * (n % 7)) for n in range(200)])
    partitioned_df, coalesced_df = (
        packing.tokenise_into_pieces(df, 16) for df in (docs_df, docs_df.coalesce(1))
    )
    assert collect_sorted(packing.pack(partitioned_df, 16, 50)) == collect_sorted(
        packing.pack(coalesced_df, 16, 50)
    )


def test_duplicate_rows_are_all_packed_and_distributed_across_groups(spark):
    pieces_df = packing.tokenise_into_pieces(documents(spark, [(1, "a")] * 400))
    packed_df = packing.pack(pieces_df, pieces_per_group=50)
    piece_counts = [
        count for _, count in packed_df.groupBy("sequence_id").count().collect()
    ]
    assert sum(piece_counts) == 400 and max(piece_counts) < 120


def test_handles_empty_input(spark):
    assert (
        packing.assemble_sequences(
            packing.pack(packing.tokenise_into_pieces(documents(spark, [])))
        ).collect()
        == []
    )
