"""Encode and read WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_COMPRESSION_LEVEL = 3
_READ_CHUNK_BYTES = 32 * 1024
# Maximum output per decompression call. A record's headers must also fit within this size.
_DECOMPRESS_CHUNK_BYTES = 1024 * 1024
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record parsed from the gzip member of ``length`` bytes at ``offset``.

    Header names are lowercased. If the member is corrupt, ``error`` describes the problem and the
    record contains whatever could be parsed.
    """

    offset: int
    length: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes | None
    error: str | None


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its length and digest and omitting null fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a seekable stream in order, holding one in memory at a time.

    A byte range that is not a complete gzip member yields a single error record, and reading
    resumes at the next member. A member that exceeds its ``Content-Length`` is also an error, and
    the excess is discarded as it is read, regardless of its decompressed size.
    """
    offset, pending, corrupt_start = 0, b"", None
    while pending := pending or stream.read(_READ_CHUNK_BYTES):
        try:
            content, length, pending = _decompress_member(stream, pending)
        except zlib.error:
            corrupt_start = offset if corrupt_start is None else corrupt_start
            offset, pending = _seek_member(stream, offset + 1), b""
            continue
        if corrupt_start is not None:
            yield _make_corrupt_record(corrupt_start, offset)
        yield WarcRecord(offset, length, *_parse_record(content))
        offset, corrupt_start = offset + length, None
    if corrupt_start is not None:
        yield _make_corrupt_record(corrupt_start, offset)


def _make_corrupt_record(start: int, end: int) -> WarcRecord:
    return WarcRecord(start, end - start, {}, {}, None, "broken gzip member")


def _decompress_member(stream: BinaryIO, pending: bytes) -> tuple[bytes, int, bytes]:
    """Return the next member's content, its compressed length, and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    length = 0
    declared_length = None
    while not decompressor.eof:
        compressed = pending or stream.read(_READ_CHUNK_BYTES)
        decompressed = decompressor.decompress(compressed, _DECOMPRESS_CHUNK_BYTES)
        if not compressed and not decompressed:
            raise zlib.error("the stream ends within a member")
        pending = (
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
        length += len(compressed) - len(pending)
        if declared_length is None and len(content) >= _DECOMPRESS_CHUNK_BYTES:
            declared_length = _get_declared_length(bytes(content))
        if declared_length is None or len(content) <= declared_length:
            content += decompressed
    return bytes(content), length, pending


def _get_declared_length(prefix: bytes) -> int:
    """Return the total record length implied by the headers in ``prefix``, or 0 if unknown."""
    fields, body = _split_headers(prefix)
    length = parse_long(fields.get("content-length"))
    if length is None or not prefix.startswith(b"WARC/"):
        return 0
    return len(prefix) - len(body) + length + len(_BLANK_LINE)


def _seek_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic number at or after ``offset``, or EOF, and return the position."""
    while True:
        stream.seek(offset)
        data = stream.read(_READ_CHUNK_BYTES)
        if _GZIP_MAGIC in data:
            return stream.seek(offset + data.index(_GZIP_MAGIC))
        if len(data) < _READ_CHUNK_BYTES:
            return offset + len(data)
        offset += len(data) - len(_GZIP_MAGIC) + 1


def _parse_record(
    content: bytes,
) -> tuple[dict[str, str], dict[str, str], bytes | None, str | None]:
    if not content.startswith(b"WARC/"):
        return {}, {}, None, "not a WARC record"
    fields, body = _split_headers(content)
    length = parse_long(fields.get("content-length"))
    if length is None or length < 0 or body[length:] != _BLANK_LINE:
        return fields, {}, None, "wrong content length"
    block = body[:length]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_fields, payload = _split_headers(block) if is_http else ({}, block)
    # A revisit record's payload digest refers to a payload stored in another record.
    has_payload = fields.get("warc-type") != "revisit"
    if not _matches_digest(fields.get("warc-block-digest"), block):
        return fields, http_fields, payload, "wrong block digest"
    if has_payload and not _matches_digest(fields.get("warc-payload-digest"), payload):
        return fields, http_fields, payload, "wrong payload digest"
    return fields, http_fields, payload, None


def parse_long(value: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    try:
        number = int(value)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields and body, skipping the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}, body


def _matches_digest(expected: str | None, data: bytes) -> bool:
    """Check data against a base32 or hex digest. A missing digest or unknown algorithm passes."""
    algorithm, _, value = (expected or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
    return value.rstrip("=") in (actual_base32, actual.hex())
