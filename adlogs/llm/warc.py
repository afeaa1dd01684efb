"""Write web pages to WARC archives and read them back, one file per task.

Tasks open files through pyarrow, so any location accessible to both Spark and pyarrow works: a
shared mount, HDFS, S3 or GCS.
"""

import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adlogs.llm.texts import sanitise_text
from adlogs.llm.warc_records import (
    WarcRecord,
    digest,
    encode_record,
    read_records,
    parse_long,
)
from adlogs.operators.joins import broadcast_if_small
from adlogs.sources.storage import Folder
from adlogs.sources.task_files import resolve_path

ARCHIVE_BYTES = 1024**3
MANIFEST = "_manifest"

_BATCH_BYTES = 4 * 1024 * 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "content_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. A task rolls over to a new archive after
    ``archive_bytes``. The manifest lists only archives from committed task attempts, so orphaned
    files from a lost executor are never read.

    A null ``html`` becomes an empty payload, a null ``url`` or id is omitted from the record, and
    control characters and spaces in a URL are percent-encoded. Rows that tie on the largest id are
    all responses, and a null id sorts lowest. Other columns are ignored, and empty input produces
    an empty manifest.
    """
    folder = Folder(pages.sparkSession, location)
    if folder.names():
        raise FileExistsError(f"{folder.location} is not empty")
    output_dir = folder.location
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_encode_page(date=date, **page) for page in _rows(batches))
        for first in records:
            name = f"{uuid.uuid4().hex}.warc.gz"
            remaining = itertools.chain([first], records)
            size = _write_archive(f"{output_dir}/{name}", remaining, archive_bytes)
            yield pa.record_batch({"name": [name], "bytes": [size]})

    with_original_ids = _with_original_ids(pages, min_revisit_bytes)
    with_original_ids.mapInArrow(
        write_partition, "name string, bytes long"
    ).write.parquet(folder.path(MANIFEST))


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per record from the manifest's archives, falling back to all ``*.warc.gz``.

    ``file``, ``offset`` and ``length`` locate the record. ``payload_bytes`` and ``payload_digest``
    describe the full payload, even for a revisit, whose own ``payload`` is empty and whose
    ``refers_to`` is the original page's id. ``error`` is null if the record's compression, length
    and digests are valid; a corrupt record does not affect the others.
    """
    folder = Folder(spark, location)
    if folder.exists(MANIFEST):
        manifest = spark.read.parquet(folder.path(MANIFEST) + "/part-*")
        files = manifest.select(F.concat(F.lit(folder.path("")), "name").alias("file"))
    else:
        file_listing = spark.read.format("binaryFile").load(
            location, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        files = file_listing.selectExpr("path AS file")
    repartitioned = files.repartition(max(files.count(), 1))
    return repartitioned.mapInArrow(_read_archives, from_arrow_schema(_RECORDS_SCHEMA))


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page id to each duplicate. Groups by hash rather than full payload."""
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        sanitise_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    return pages.join(
        broadcast_if_small(duplicates.drop("pages")), "content", "left"
    ).selectExpr("page_id", "url", "payload", "nullif(original, page_id) AS original")


def _rows(batches: Iterable[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _encode_page(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    payload_digest = digest(payload)

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {record_page_id} {payload_digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original is None:
        return encode_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "Refers-To-Page-ID": original,
    }
    return encode_record(fields | revisit_fields, http_headers)


def _write_archive(file: str, records: Iterator[bytes], archive_bytes: int) -> int:
    """Write records to a temporary file until it is full, and rename it once complete."""
    file_system, path = resolve_path(file)
    file_system.create_dir(path.rpartition("/")[0])
    bytes_written = 0
    with file_system.open_output_stream(f"{path}.open", None, _BATCH_BYTES) as archive:
        for record in records:
            bytes_written += archive.write(record)
            if bytes_written >= archive_bytes:
                break
    file_system.move(f"{path}.open", path)
    return bytes_written


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_row in _rows(batches):
        file_system, path = resolve_path(file_row["file"])
        rows, buffered_bytes = [], 0
        with file_system.open_input_file(path) as archive:
            for record in read_records(io.BufferedReader(archive, _BATCH_BYTES)):
                rows.append(_as_row(file_row["file"], record))
                buffered_bytes += record.length + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _as_row(file: str, record: WarcRecord) -> dict:
    fields, payload = record.fields, record.payload
    is_payload_absent = payload is None or fields.get("warc-type") == "revisit"
    content_length = parse_long(record.http_fields.get("content-length"))
    return {
        "file": file,
        "offset": record.offset,
        "length": record.length,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": parse_long(fields.get("page-id")),
        "refers_to": parse_long(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "content_type": (record.http_fields or fields).get("content-type"),
        "payload_bytes": content_length if is_payload_absent else len(payload),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": payload,
        "error": record.error,
    }
