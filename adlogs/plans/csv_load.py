"""Read a CSV export and load it into staging. Malformed files are rejected in full.

A file can only be accepted once all of its lines have been checked. Lines are therefore parsed once
into a scratch table, which is used both to validate the files and to select the accepted rows. No
step collects a file's lines in one place, so individual files can be arbitrarily large.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from adlogs.errors import DataError
from adlogs.operators import csv_parsing
from adlogs.operators.joins import broadcast_if_small
from adlogs.plans.staging import StagingWriter, replace_staging
from adlogs.schema import EXPORT_COLUMNS
from adlogs.sources.csv_export import CsvExport, drop_header_lines
from adlogs.sources.scratch import materialize
from adlogs.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_FINDINGS = "staging_file_findings"
# Maximum number of files to log warnings for; the findings table lists them all.
MAX_LOGGED_FILES = 100


class InvalidExportError(DataError):
    """Raised when an export has too little valid data to overwrite staging."""


@dataclass(frozen=True)
class CsvLoadResult:
    """Row counts for a load, with per-file validation findings in ``files``."""

    read: int
    cleaned: int
    written: int
    refused_files: int
    files: DataFrame


def load_csv(
    export: CsvExport,
    warehouse: Warehouse,
    all_or_nothing: bool = False,
    min_rows: int = 0,
    stage: StagingWriter = replace_staging,
    allow_empty: bool = False,
) -> CsvLoadResult:
    """Clean the accepted files and overwrite staging with their rows, including extra columns.

    An empty table would pass both quality gates and wipe out the models. The load therefore fails
    without modifying any table if rejections leave no data rows, or if fewer than ``min_rows`` rows
    remain after cleaning. With ``all_or_nothing``, any rejected file fails the load. With
    ``allow_empty``, rejections alone do not, and staging is overwritten even if no rows remain.
    """
    accepted_lines, findings_df = _validate_export(export)
    rows_read, rows_cleaned, files_loaded, files_rejected, found_extra_columns = (
        findings_df.selectExpr(
            "coalesce(sum(empty_rows + negative_rows + staged_rows), 0)",
            "coalesce(sum(staged_rows), 0)",
            "count_if(status = 'loaded')",
            "count_if(status != 'loaded')",
            "array_distinct(flatten(collect_set(extra_columns) FILTER (WHERE status = 'loaded')))",
        ).first()
    )
    if files_rejected and (all_or_nothing or not (rows_read or allow_empty)):
        first_error = _format_finding(
            findings_df.filter("status != 'loaded'").orderBy("file_name").first()
        )
        raise InvalidExportError(
            f"{files_rejected} of {files_rejected + files_loaded} files are damaged; {first_error}"
        )
    if rows_cleaned < min_rows:
        raise InvalidExportError(
            f"only {rows_cleaned} rows are left to stage, of {min_rows} required"
        )
    extra_columns = sorted(set(found_extra_columns) - set(EXPORT_COLUMNS))
    rows_written = stage(
        csv_parsing.staged_rows(accepted_lines, extra_columns=extra_columns), warehouse
    )
    warehouse.table(FILE_FINDINGS).replace(findings_df)
    log.info(
        "read %d rows, %d left after cleaning, wrote %d to staging",
        rows_read,
        rows_cleaned,
        rows_written,
    )
    return CsvLoadResult(
        rows_read, rows_cleaned, rows_written, files_rejected, findings_df
    )


def load_csv_files(
    path: str, warehouse: Warehouse, multiline: bool = False, **options
) -> CsvLoadResult:
    """Load a CSV file, directory tree or glob, passing ``options`` to ``load_csv``.

    Line breaks in quoted fields require ``multiline``; otherwise the file is rejected.
    """
    return load_csv(
        CsvExport.from_files(warehouse.spark, path, multiline), warehouse, **options
    )


def parse_accepted_rows(export: CsvExport) -> DataFrame:
    """Parse the non-blank lines of the accepted files into typed rows, without cleaning them."""
    accepted_lines, _ = _validate_export(export)
    id_columns = [
        name for name in ("line_id", "file_id") if name in accepted_lines.columns
    ]
    return accepted_lines.filter("outcome != 'blank'").select(*id_columns, "record.*")


def read_csv_export(spark: SparkSession, source: str) -> DataFrame:
    """Read the landed CSV export into typed rows, logging and skipping malformed files."""
    return parse_accepted_rows(CsvExport.from_tables(spark, source))


def _validate_export(export: CsvExport) -> tuple[DataFrame, DataFrame]:
    """Return the parsed lines of the accepted files and the validation findings for all files."""
    headers = csv_parsing.parse_headers(export.files)
    parsed_df = csv_parsing.parse_lines(export.lines, headers).drop(
        "line", "bad_column"
    )
    parsed_df = drop_header_lines(materialize(parsed_df))
    findings_df = broadcast_if_small(csv_parsing.summarise_files(parsed_df, headers))
    warnings_df = findings_df.filter("status != 'loaded' OR size(missing_measures) > 0")
    for finding in warnings_df.orderBy("status", "file_name").take(MAX_LOGGED_FILES):
        log.warning("%s", _format_finding(finding))
    return (
        parsed_df.join(findings_df.filter("status = 'loaded'"), "file_id", "left_semi"),
        findings_df,
    )


def _format_finding(finding: Row) -> str:
    if finding.status == "bad_header" and finding.extra_columns is None:
        return f"refused {finding.file_name}: it is empty, or its header is not UTF-8"
    if finding.status == "bad_header":
        return f"refused {finding.file_name}: its header names a column twice"
    if finding.status == "bad_lines":
        error_counts = {
            reason: finding[reason]
            for reason in csv_parsing.MALFORMED_OUTCOMES
            if finding[reason]
        }
        return f"refused {finding.file_name}: malformed lines {error_counts}"
    return f"{finding.file_name} lacks {', '.join(finding.missing_measures)}"
