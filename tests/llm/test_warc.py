"""Tests for WARC round trips and for reading deliberately corrupted synthetic archives."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pyarrow.parquet as pq
import pytest

from adlogs.llm import queries
from adlogs.llm.warc import read_warc, write_warc
from adlogs.llm.warc_records import digest, encode_record, read_records
from adlogs.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import make_df, sort_rows, make_text, collect_sorted

VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"body\r\n\r\nWARC/1.1\r\n")


def pages(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string")


def mutate_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_parses_gzip_members_across_read_boundaries():
    blocks = [
        random.Random(size).randbytes(size) for size in (0, 1, 32_600, 200_000, 5)
    ]
    members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive)))
    assert [(rec.payload, rec.error) for rec in records] == [
        (block, None) for block in blocks
    ]
    assert [archive[rec.offset : rec.offset + rec.length] for rec in records] == members


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (mutate_record(b"body", b"bodx"), "wrong block digest"),
        (mutate_record(b"Length: 18", b"Length: 17"), "wrong content length"),
        (mutate_record(b"Content-Length", b"Size"), "wrong content length"),
        (
            encode_record({"WARC-Payload-Digest": digest(b"other")}, b"x"),
            "wrong payload digest",
        ),
        (gzip.compress(b"hello"), "not a WARC record"),
        (VALID_RECORD[:-6] + b"\0\0" + VALID_RECORD[-4:], "broken gzip member"),
        (VALID_RECORD[:40], "broken gzip member"),
        (b"junk" * 30_000, "broken gzip member"),
    ],
    ids=range(8),
)
def test_corrupt_record_does_not_affect_other_records(damaged, error):
    records = list(
        read_records(io.BytesIO(VALID_RECORD + damaged + VALID_RECORD + damaged))
    )
    assert [rec.error for rec in records] == [None, error, None, error]
    assert [rec.length for rec in records] == [len(VALID_RECORD), len(damaged)] * 2


def test_reads_third_party_archives(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nCONTENT-TYPE: text/plain\r\n\r\nhello"
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://a.test/\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'hello').hexdigest()}\r\n"
        f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    member = gzip.compress(header.encode() + block + b"\r\n\r\n")
    (tmp_path / "a crawl 100%.warc.gz").write_bytes(member)
    actual = collect_sorted(
        read_warc(spark, str(tmp_path)), "url", "content_type", "payload", "error"
    )
    assert actual == [("http://a.test/", "text/plain", b"hello", None)]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_edge_case_pages_round_trip(spark, setting, tmp_path, broadcast_bytes):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    long_text = make_text(1, 20_000)
    warc_like = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nPage-ID: 9", warc_like),
        (4, "b", long_text),
    ]
    rows += [(None, "c", "same"), (5, "d", "same"), (6, "e", "same"), (6, "e", "same")]
    output_dir = tmp_path / "new archives"
    write_warc(pages(spark, rows), str(output_dir), archive_bytes=500)
    (output_dir / "of-a-lost-executor.warc.gz").write_bytes(VALID_RECORD)
    records_df = read_warc(spark, str(output_dir))
    columns = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload")
    assert collect_sorted(records_df, *columns) == [
        (None, "c", "revisit", 6, 4, b""),
        (1, None, "revisit", 2, 0, b""),
        (2, "", "response", None, 0, b""),
        (
            3,
            "http://a/%0D%0APage-ID:%209",
            "response",
            None,
            len(warc_like) + 1,
            warc_like.encode(),
        ),
        (4, "b", "response", None, len(long_text.encode()), long_text.encode()),
        (5, "d", "revisit", 6, 4, b""),
        *[(6, "e", "response", None, 4, b"same")] * 2,
    ]
    actual = records_df.drop("payload").collect()
    record_ids = {row.page_id: row.record_id for row in actual}
    assert all(
        row.refers_to_record == record_ids[row.refers_to]
        for row in actual
        if row.refers_to
    )
    assert {row.error for row in actual} == {None}
    assert len({row.file for row in actual}) > 3


def test_write_skips_revisits_for_small_payloads_and_rejects_overwrite(spark, tmp_path):
    pages_df = pages(
        spark, [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")]
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    assert collect_sorted(
        read_warc(spark, str(tmp_path)).filter("refers_to > 0"), "page_id"
    ) == [(3,)]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_archived_pages_returns_metadata_for_every_page(spark, medium_source):
    rows = (
        pq.read_table(f"{medium_source}/pages.parquet").sort_by("page_id").to_pylist()
    )
    max_id_by_html = {row["html"]: row["page_id"] for row in rows}
    expected = []
    for row in rows:
        payload = row["html"].encode()
        original_id = max_id_by_html[row["html"]]
        type_and_ref = (
            ("response", None)
            if original_id == row["page_id"]
            else ("revisit", original_id)
        )
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((row["page_id"], len(payload), sha1, *type_and_ref))
    assert collect_sorted(queries.archived_pages(spark, medium_source)) == sort_rows(
        expected
    )


def test_handles_empty_input(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("head", "error"),
    [
        (b"WARC/1.1\r\nContent-Length: 2\r\n\r\nok\r\n\r\n", "wrong content length"),
        (b"no record", "not a WARC record"),
    ],
)
def test_gzip_bomb_is_not_buffered_in_memory(head, error):
    # Synthetic gzip bomb: a small member that decompresses to 100 MB.
    gzip_bomb = gzip.compress(head + bytes(10**8), 1)
    block = b"many steps " * 300_000
    archive = io.BytesIO(gzip_bomb + encode_record({}, block))
    tracemalloc.start()
    try:
        corrupt, valid = read_records(archive)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (corrupt.error, corrupt.length) == (error, len(gzip_bomb))
    assert (valid.error, valid.offset, valid.payload) == (None, len(gzip_bomb), block)
    assert peak_bytes < 25 * 10**6
