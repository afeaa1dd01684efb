"""Header-only and quote-aware CSV reads, which Spark's text reader does not support.

Both run in tasks that open the files directly. A ``path`` is a URL from Spark's file listing.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adlogs.functions.windows import so_far
from adlogs.sources.scratch import materialize_and_aggregate
from adlogs.sources.task_files import resolve_path

SPLIT_BYTES = 128 * 1024 * 1024
# A quote still open after this many bytes is treated as unterminated, and its file is rejected.
MAX_RECORD_BYTES = 64 * 1024 * 1024
# Compressed files are not split. Only Spark can decompress the Hadoop codec formats.
COMPRESSED = (".gz", ".bz2", ".zst")
COMPRESSED_BY_HADOOP = (".deflate", ".lz4", ".snappy")

_READ_BYTES = 64 * 1024
_ROWS_PER_BATCH = 4096
_CLOSED_FIELD = rb'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'
_CLOSED_LINE = re.compile(rb"%b(?:,%b)*+" % (_CLOSED_FIELD, _CLOSED_FIELD))


def read_headers(files: DataFrame, multiline: bool) -> DataFrame:
    """Read the ``header`` of each ``path``: its first non-blank record, or null if it has none."""

    def read_header(path: str) -> Iterator[tuple]:
        with closing(_iter_lines(path)) as lines:
            records = (
                _records(lines)
                if multiline
                else (line.rstrip(b"\r\n") for _, line in lines)
            )
            yield path, next(
                (record for record in records if record.strip(b" \t")), None
            )

    return _flat_map(files, read_header, "path string, header binary").selectExpr(
        "path", "string(header)"
    )


def read_multiline_records(files: DataFrame) -> DataFrame:
    """Read each record of each ``path`` as one ``line``, preserving line breaks inside quotes.

    Large files are read in splits. Whether a split starts inside quotes depends on all preceding
    data, so a first pass computes each split's final quote state for both possible initial states.
    """

    def plan_splits(path: str) -> Iterator[tuple]:
        file_system, fs_path = resolve_path(unquote(path))
        size = (
            0 if path.endswith(COMPRESSED) else file_system.get_file_info(fs_path).size
        )
        ends = range(SPLIT_BYTES, size, SPLIT_BYTES)
        return (
            (path, start, end)
            for start, end in zip([0, *ends], [*ends, None], strict=True)
        )

    def scan_quote_states(path: str, start: int, end: int | None) -> Iterator[tuple]:
        state_if_unquoted, state_if_quoted = False, True
        with closing(_iter_lines(path, start)) as lines:
            for offset, line in lines:
                if end is None or offset >= end:
                    break
                state_if_unquoted = _ends_quoted(line, state_if_unquoted)
                state_if_quoted = _ends_quoted(line, state_if_quoted)
        yield path, start, end, state_if_unquoted, state_if_quoted

    def read_split(
        path: str, start: int, end: int | None, quoted: bool
    ) -> Iterator[tuple]:
        with closing(_iter_lines(path, start)) as lines:
            yield from ((path, record) for record in _records(lines, end, quoted))

    split_schema = "path string, start long, end long"
    splits, num_splits = materialize_and_aggregate(
        _flat_map(files, plan_splits, split_schema), F.count("*")
    )
    quote_state_schema = f"{split_schema}, from_outside boolean, from_within boolean"
    quote_states = _flat_map(
        splits.repartition(num_splits), scan_quote_states, quote_state_schema
    )
    records = _flat_map(
        _with_initial_quote_state(quote_states).repartition(num_splits),
        read_split,
        "path string, line binary",
    )
    return records.selectExpr("path", "string(line)")


def _with_initial_quote_state(splits: DataFrame) -> DataFrame:
    """Return each split with a ``quoted`` flag indicating whether it starts inside quotes.

    A split with the same final state for both initial states resets the state. Any other split
    preserves or toggles it.
    """
    file_window = Window.partitionBy("path").orderBy("start")
    reset_count = F.count_if(F.col("from_outside") == F.col("from_within")).over(
        so_far(file_window)
    )
    since_reset_window = so_far(
        Window.partitionBy("path", "settlings").orderBy("start")
    )
    return (
        splits.withColumn("settlings", reset_count)
        .withColumn(
            "ends_quoted", F.count_if("from_outside").over(since_reset_window) % 2 == 1
        )
        .select(
            "path",
            "start",
            "end",
            F.lag("ends_quoted", 1, False).over(file_window).alias("quoted"),
        )
    )


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(**row)
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(map_batches, ddl)


def _iter_lines(path: str, start: int = 0) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, line)`` for lines beginning at or after ``start``, keeping line endings."""
    file_system, fs_path = resolve_path(unquote(path))
    offset, remainder = max(start - 1, 0), b""
    with (file_system.open_input_file if start else file_system.open_input_stream)(
        fs_path
    ) as stream:
        if start:
            stream.seek(offset)
        while (chunk := stream.read(max(_READ_BYTES, len(remainder)))) or remainder:
            lines = (remainder + chunk).splitlines(keepends=True)
            remainder = lines.pop() if chunk else b""
            for line in lines:
                if offset >= start:
                    yield offset, line if offset else line.removeprefix(BOM_UTF8)
                offset += len(line)


def _records(
    lines: Iterator[tuple[int, bytes]], end: int | None = None, in_quotes: bool = False
) -> Iterator[bytes]:
    """Yield records that begin before ``end``, skipping any continued from the previous split."""
    record = bytearray()
    in_previous_record = in_quotes
    for offset, line in lines:
        if end is not None and offset >= end and not record:
            return
        in_quotes = _ends_quoted(line, in_quotes)
        if not in_previous_record:
            record += line
        in_previous_record &= in_quotes
        if in_quotes and len(record) > MAX_RECORD_BYTES:
            break
        if record and not in_quotes:
            yield bytes(record.rstrip(b"\r\n"))
            record.clear()
    if record:
        yield bytes(record)


def _ends_quoted(line: bytes, starts_quoted: bool) -> bool:
    if b'"' not in line:
        return starts_quoted
    return not _CLOSED_LINE.fullmatch(b'"' + line if starts_quoted else line)
