"""Audit reports for the sender of a CSV export: load status per file and malformed lines.

Both require line numbers, so use a landed export or ``CsvExport.with_line_numbers``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.csv_parsing import (
    MALFORMED_OUTCOMES,
    summarise_files,
    parse_headers,
    parse_lines,
)
from adlogs.operators.joins import broadcast_if_small
from adlogs.sources.csv_export import CsvExport
from adlogs.sources.warehouse import Warehouse

FILE_REPORT = "csv_file_report"
MALFORMED_LINES = "csv_malformed_lines"


def find_malformed_lines(export: CsvExport) -> DataFrame:
    """Return lines that cause a file to be rejected, with the reason and first invalid column."""
    parsed = parse_lines(export.lines, parse_headers(export.files))
    # With a filter, predicate pushdown would repeat the parsing for every field that the outcome
    # depends on. Exploding an array of at most one reason selects the same lines.
    reason = F.explode(
        F.when(F.col("outcome").isin(*MALFORMED_OUTCOMES), F.array("outcome"))
    )
    return parsed.select(
        "line_id", "file_id", reason.alias("reason"), "bad_column", "line"
    )


def build_file_report(export: CsvExport) -> DataFrame:
    """Report each file's load status, header issues and line counts by outcome."""
    headers = parse_headers(export.files)
    return summarise_files(parse_lines(export.lines, headers), headers).select(
        "file_id",
        "status",
        "missing_measures",
        "extra_columns",
        "line_count",
        "blank_lines",
        "empty_rows",
        "negative_rows",
        "staged_rows",
    )


def publish_audit(export: CsvExport, warehouse: Warehouse) -> None:
    """Publish both reports with file names added, ready to return to the sender."""
    file_names = broadcast_if_small(export.files.select("file_id", "file_name"))
    warehouse.table(FILE_REPORT).replace(
        build_file_report(export).join(file_names, "file_id")
    )
    warehouse.table(MALFORMED_LINES).replace(
        find_malformed_lines(export).join(file_names, "file_id")
    )


def csv_malformed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the malformed lines in the landed CSV export for the sender to fix."""
    return find_malformed_lines(CsvExport.from_tables(spark, source))


def csv_file_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the load status and line counts for each file in the landed CSV export."""
    return build_file_report(CsvExport.from_tables(spark, source))
