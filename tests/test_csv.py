"""Tests for reading CSV exports. The malformed lines are synthetic test data."""

import csv
import gzip
import io
import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlogs.errors import DataError
from adlogs.functions.csv_fields import MISSING_TOKENS, has_unclosed_quote, split_fields
from adlogs.functions.numbers import parse_decimal, parse_integer
from adlogs.operators.csv_parsing import parse_headers, parse_lines
from adlogs.operators.frames import create_local_df
from adlogs.operators.joins import BROADCAST_BYTES_SETTING
from adlogs.plans import sql
from adlogs.plans.csv_load import (
    FILE_FINDINGS,
    load_csv,
    load_csv_files,
    parse_accepted_rows,
)
from adlogs.plans.models import publish_data_model
from adlogs.plans.nightly import read_published_metrics, refresh_from_csv
from adlogs.quality.csv_audit import find_malformed_lines
from adlogs.schema import EXPORT_COLUMNS
from adlogs.sources import csv_export, csv_records
from adlogs.sources.csv_export import CsvExport
from adlogs.sources.warehouse import DATA_MODEL, STAGING
from tests.compare import assert_matches_sql
from tests.odd_data import make_csv_tables
from tests.rows import values

WHOLE_NUMBERS = {
    "12": 12,
    " +12 ": 12,
    "-12.000": -12,
    "12.": 12,
    "1.2E+1": 12,
    "1200e-2": 12,
    ".0": 0,
    "0e999999999999": 0,
    "0" * 50 + "7": 7,
    "9007199254740993.0": 2**53 + 1,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
}
NOT_WHOLE = [
    "2.5",
    "125e-1",
    "1e-400",
    "1." + "0" * 50 + "1",
    "9223372036854775808",
    "1e19",
]
NOT_NUMBERS = [
    "7d",
    "1f",
    "0x1p3",
    "Infinity",
    "1,204",
    "$3",
    "-",
    ".",
    "1e",
    "\t1",
    "1\n",
    " ",
]


def make_csv_export(spark, files: dict[str, list[str]]) -> CsvExport:
    return CsvExport(
        *(spark.createDataFrame(table) for table in make_csv_tables(files).values())
    )


def write_csv_files(source: str, output_dir: Path) -> str:
    """Write the raw export tables in the source directory out as CSV files."""
    output_dir.mkdir()
    line_rows = pq.read_table(f"{source}/export_lines.parquet").to_pylist()
    for file in pq.read_table(f"{source}/export_files.parquet").to_pylist():
        lines = [row["line"] for row in line_rows if row["file_id"] == file["file_id"]]
        (output_dir / file["file_name"]).write_text(
            "\n".join([file["header"], *lines]), "utf-8"
        )
    return str(output_dir)


def test_split_fields_matches_stdlib_csv_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a,"', repeat=n)
    ]
    line = F.col("line")
    parsed = create_local_df(spark, zip(lines), "line string").select(
        line, has_unclosed_quote(split_fields(line)), split_fields(line)
    )
    for text, unclosed, fields in parsed.collect():
        records = list(csv.reader([text, "next"]))
        assert unclosed == (len(records) == 1), text
        assert unclosed or fields == records[0], text


def test_long_field_is_not_truncated(spark):
    name = 'long, "quoted" \\' * 20_000
    export = make_csv_export(
        spark, {"ad_name,ad_id": ['"' + name.replace('"', '""') + '",5']}
    )
    assert values(parse_accepted_rows(export), "ad_name", "ad_id") == [(name, 5)]


def test_numbers_parse_exactly_or_return_null(spark):
    texts = create_local_df(
        spark, zip([*WHOLE_NUMBERS, *NOT_WHOLE, *NOT_NUMBERS]), "text string"
    )
    parsed = texts.select(
        "text", parse_integer(F.col("text")), parse_decimal(F.col("text"))
    )
    for text, integer, decimal in parsed.collect():
        assert integer == WHOLE_NUMBERS.get(text), text
        assert decimal == (None if text in NOT_NUMBERS else float(text)), text


def test_digit_only_lines_are_validated_as_int64(spark):
    export = make_csv_export(
        spark, {"ad_id,clicks": [f"{2**63 - 1},007", f"{2**63},1", "1,\u0661"]}
    )
    assert values(
        find_malformed_lines(export).orderBy("line_id"), "line_id", "bad_column"
    ) == [
        (2, "ad_id"),
        (3, "clicks"),
    ]


def test_only_exact_missing_tokens_are_null(spark):
    names = [*MISSING_TOKENS, '"NA"', " NA", "none"]
    export = make_csv_export(spark, {"ad_id,ad_name": [f"1,{name}" for name in names]})
    actual = values(parse_accepted_rows(export).orderBy("line_id"), "ad_name")
    assert actual == [None] * (len(MISSING_TOKENS) + 1) + [" NA", "none"]


def test_reports_first_error_and_leftmost_invalid_column(spark):
    export = make_csv_export(
        spark, {"clicks,ad_id": ['x,y,"z', "x,y,", "x,y", "1,y", "1", ""]}
    )
    assert values(
        find_malformed_lines(export).orderBy("line_id"), "reason", "bad_column"
    ) == [
        ("unclosed_quote", None),
        ("too_many_fields", None),
        ("bad_number", "clicks"),
        ("bad_number", "ad_id"),
    ]


def test_load_rejects_malformed_files_and_keeps_extra_columns(spark, warehouse, caplog):
    files = {
        "ad_id,clicks,Line,a.b,outcome": ["1,,x,y,z", "2,-1", ",", ",,,,kept"],
        "ad_id,spent": ["3,1.5", "4,oops"],
        "ad_id,AD ID": ["5,5"],
    }
    result = load_csv(make_csv_export(spark, files), warehouse)
    assert (result.read, result.cleaned, result.written, result.refused_files) == (
        4,
        2,
        2,
        2,
    )
    staged = warehouse.read(STAGING).orderBy("ad_id")
    assert values(
        staged, "ad_id", "clicks", "spent", "age", "line", "`a.b`", "outcome"
    ) == [
        (None, 0, None, None, None, None, "kept"),
        (1, 0, None, None, "x", "y", "z"),
    ]
    assert (
        "1.csv lacks approved_conversion, impressions, spent, total_conversion"
        in caplog.text
    )
    assert "refused 2.csv: malformed lines {'bad_number': 1}" in caplog.text
    assert "refused 3.csv" in caplog.text
    statuses = values(warehouse.read(FILE_FINDINGS).orderBy("file_name"), "status")
    assert statuses == ["loaded", "bad_lines", "bad_header"]


def test_rejected_file_with_wide_header_does_not_affect_other_files(spark, warehouse):
    wide_header = ",".join(["ad_id", *(f"extra{i}" for i in range(10_001))])
    result = load_csv(
        make_csv_export(spark, {wide_header: ["x"], "ad_id": ["1"]}), warehouse
    )
    assert (result.written, warehouse.read(STAGING).columns) == (
        1,
        list(EXPORT_COLUMNS),
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    ("files", "reason"),
    [
        (None, "does not exist"),
        ([], "holds no files"),
        ([b""], "it is empty"),
        ([b"ad_id,ad_n\xffme\n1,a"], "header is not UTF-8"),
        ([b"ad_id,ad_name\n1,caf\xe9"], "not_utf8"),
        ([b'ad_name\n"never closed\nmore', b"ad_id\n\n"], "unclosed_quote"),
    ],
)
def test_load_fails_on_unreadable_export(warehouse, tmp_path, files, reason, multiline):
    if files is not None:
        (tmp_path / "export").mkdir()
    for i, content in enumerate(files or []):
        (tmp_path / "export" / f"{i}.csv").write_bytes(content)
    with pytest.raises(DataError, match=reason):
        load_csv_files(str(tmp_path / "export"), warehouse, multiline)
    assert not warehouse.table(STAGING).exists()


@pytest.mark.parametrize("reachable", [True, False])
def test_loads_any_line_ending_and_treats_repeated_header_as_data(
    warehouse, tmp_path, monkeypatch, reachable
):
    monkeypatch.setattr(csv_export, "is_reachable", lambda file: reachable)
    for i, newline in enumerate(["\n", "\r\n", "\r"]):
        lines = [*[" "] * i, "ad_name", f"ad {i}", "ad_name", ""]
        (tmp_path / f"100% of {i}+.csv").write_bytes(
            newline.join(lines).encode("utf-8-sig")
        )
    (tmp_path / "empty.csv").write_text("")
    assert load_csv_files(f"{tmp_path}/*.csv", warehouse).refused_files == 1
    names = sorted(values(warehouse.read(STAGING), "ad_name"))
    assert names == ["ad 0", "ad 1", "ad 2", *["ad_name"] * 3]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_multiline_records_can_span_input_splits(warehouse, tmp_path, monkeypatch, end):
    monkeypatch.setattr(csv_records, "SPLIT_BYTES", 97)
    rng, buffer = random.Random(end), io.StringIO()
    names = [
        "x" + "".join(rng.choices('a,"\n\r', k=rng.randrange(12))) for _ in range(150)
    ]
    rows = list(enumerate([*names, "\n" * 400, "1,a\n" * 100]))
    csv.writer(buffer, quoting=csv.QUOTE_STRINGS, lineterminator=end).writerows(rows)
    content = f'ad_id,ad_name{end}-1,5" disk{end}{buffer.getvalue()}'.encode()
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    load_csv_files(f"{tmp_path}/p*.csv*", warehouse, multiline=True)
    staged = sorted(values(warehouse.read(STAGING), "ad_id", "ad_name"))
    assert staged == sorted([(-1, '5" disk'), *rows] * 2)


def test_multi_split_file_is_scanned_once_without_shuffle(spark, tmp_path, setting):
    (tmp_path / "export.csv").write_text("ad_id" + "\n1234567" * 5000)
    setting("spark.sql.files.maxPartitionBytes", 400)
    setting(BROADCAST_BYTES_SETTING, 1000)
    export = CsvExport.from_files(spark, str(tmp_path))
    parsed = parse_lines(export.lines, parse_headers(export.files))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 2


def test_extra_columns_allow_arbitrary_names(spark, warehouse):
    names = [
        "",
        "*",
        "a`b",
        "it's",
        "cost(eur)",
        "x=y",
        "file_id",
        "record",
        "\N{EURO SIGN}",
    ]
    line = ",".join(map(str, range(len(names) + 1)))
    load_csv(make_csv_export(spark, {",".join([*names, "ad_id"]): [line]}), warehouse)
    publish_data_model(warehouse)
    (row,) = warehouse.read(DATA_MODEL).collect()
    assert [row[name] for name in names] == line.split(",")[:-1]


def test_all_or_nothing_load_fails_on_malformed_file(spark, warehouse):
    with pytest.raises(DataError):
        load_csv(
            make_csv_export(spark, {"ad_id": ["1"], "clicks": ["x"]}),
            warehouse,
            all_or_nothing=True,
        )
    assert not warehouse.table(STAGING).exists()


def test_allow_empty_load_succeeds_when_all_files_are_rejected(spark, warehouse):
    load_csv(make_csv_export(spark, {"ad_id": ["1"]}), warehouse)
    result = load_csv(
        make_csv_export(spark, {"ad_id": ["2", "x"]}), warehouse, allow_empty=True
    )
    assert (result.written, result.refused_files) == (0, 1)
    assert warehouse.read(STAGING).isEmpty()
    assert warehouse.read(FILE_FINDINGS).first().status == "bad_lines"


def test_refresh_fails_when_all_files_are_malformed(spark, warehouse, tmp_path):
    (tmp_path / "export.csv").write_text("ad_id\n1\nx")
    run = refresh_from_csv(str(tmp_path / "export.csv"), warehouse)
    assert run.results[0].error.startswith("1 of 1 files are damaged")
    assert not warehouse.table(STAGING).exists()
    assert values(read_published_metrics(run, warehouse), "campaign_id", "reach") == []


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, setting):
    lines = ["ad_id", *map(str, range(2, 300)), "", "ad_id"]
    (tmp_path / "windows line ends.csv").write_bytes(
        "\r\n".join(lines).encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    setting("spark.sql.files.maxPartitionBytes", 300)
    setting("spark.sql.files.openCostInBytes", 1)
    export = CsvExport.with_line_numbers(spark, str(tmp_path))
    setting("spark.sql.files.maxPartitionBytes", 1000)
    assert values(export.files, "header") == ["ad_id", "ad_id"]
    for file_id in values(export.files, "file_id"):
        actual = values(
            export.lines.filter(F.col("file_id") == file_id), "line_id", "line"
        )
        assert sorted(actual) == list(enumerate(lines, start=1))[1:]


def test_large_gzip_file_is_repartitioned_evenly(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"ad_id" + b"\n7" * 999))
    lines = CsvExport.from_files(spark, str(tmp_path)).lines.filter("header_of IS NULL")
    counts = values(lines.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(counts) == 999
        and max(counts) <= 1000 / spark.sparkContext.defaultParallelism
    )


def test_header_is_first_non_blank_line(spark, tmp_path, setting):
    (tmp_path / "late header.csv").write_text(" \n" * 200 + "ad_id\n7")
    (tmp_path / "blank.csv").write_text("\n\t\n")
    (tmp_path / "empty.csv").write_text("")
    setting("spark.sql.files.maxPartitionBytes", 300)
    for read_export in (CsvExport.from_files, CsvExport.with_line_numbers):
        export = read_export(spark, str(tmp_path))
        assert values(export.files.orderBy("file_name"), "header") == [
            None,
            None,
            "ad_id",
        ]
        assert values(parse_accepted_rows(export), "ad_id") == [7]
    assert values(parse_accepted_rows(export), "line_id") == [202]


def test_part_files_are_rejected_together(spark, warehouse, tmp_path):
    parts = {
        "good.csv": ["ad_id\n1", "ad_id\n2"],
        "bad.csv": ["ad_id,note\n3", "ad_id,note\nx"],
    }
    for name, texts in parts.items():
        (tmp_path / "export" / name).mkdir(parents=True)
        for i, text in enumerate(texts):
            (tmp_path / "export" / name / f"part-{i}").write_text(text)
    result = load_csv_files(str(tmp_path / "export"), warehouse)
    assert (result.files.count(), result.refused_files) == (2, 1)
    assert sorted(values(warehouse.read(STAGING), "ad_id")) == [1, 2]
    assert "note" not in warehouse.read(STAGING).columns


def test_edge_case_load_matches_reference_sql(spark, odd_source, warehouse, tmp_path):
    load_csv_files(write_csv_files(odd_source, tmp_path / "export"), warehouse)
    staged = warehouse.read(STAGING).select(*EXPORT_COLUMNS)
    assert_matches_sql(staged, odd_source, sql.STAGED_CSV_ROWS)


def test_refresh_builds_campaign_metrics_from_csv_files(
    spark, small_source, warehouse, tmp_path
):
    run = refresh_from_csv(
        write_csv_files(small_source, tmp_path / "export"), warehouse
    )
    assert run.succeeded
    query = sql.refreshed_metrics_sql(sql.STAGED_CSV_ROWS)
    assert_matches_sql(read_published_metrics(run, warehouse), small_source, query)
    assert "placement,_device" in warehouse.read(DATA_MODEL).columns
