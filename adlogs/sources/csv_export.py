"""Read a CSV export as two DataFrames: files with their headers, and data lines."""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogs.errors import DataError
from adlogs.functions.csv_fields import is_blank
from adlogs.functions.windows import so_far, whole
from adlogs.operators.frames import create_local_df
from adlogs.operators.joins import broadcast_if_small
from adlogs.sources import csv_records, inputs
from adlogs.sources.scratch import checkpoint
from adlogs.sources.task_files import is_reachable

_SPLIT_KEYS = ["path", "split_start"]
_PART_FILE_PATTERN = r"(?<=\.csv)/part-[^/]*\z"


@dataclass(frozen=True)
class CsvExport:
    """The files and lines of a CSV export.

    ``files`` has file_id, file_name and header; ``lines`` has file_id, line and optionally line_id.

    A file's header is its first non-blank line, or null if there is none. A directory named
    ``*.csv`` whose ``part-*`` files share a header, as written by parallel exporters, is treated
    as one file. Lines may end with LF, CRLF or CR.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, source: str) -> "CsvExport":
        """Load an export landed in the source directory as a files table and a lines table."""
        return cls(
            inputs.read(spark, source, inputs.EXPORT_FILES),
            inputs.read(spark, source, inputs.EXPORT_LINES),
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, path: str, multiline: bool = False
    ) -> "CsvExport":
        """Load an export from a CSV file, directory tree or glob in a single pass.

        Only the start of each file is read for its header, and lines are joined to it by file
        alone. The lines still include the headers; see ``drop_header_lines``. With ``multiline``,
        quoted fields may contain line breaks.
        """
        text, paths = _read_lines(spark, path)
        needs_hadoop_codec = any(
            url.endswith(csv_records.COMPRESSED_BY_HADOOP) for url in paths
        )
        if needs_hadoop_codec or not is_reachable(unquote(paths[0])):
            if multiline:
                raise DataError(
                    f"records that span lines need files that pyarrow can open: {path}"
                )
            return cls.with_line_numbers(spark, path)
        paths_df = create_local_df(spark, zip(paths), "path string")
        part_files = checkpoint(
            _with_file_metadata(csv_records.read_headers(paths_df, multiline))
        )
        # Hashing keeps the lookup to a few bytes per file, regardless of path and header length.
        file_lookup = part_files.selectExpr(
            "xxhash64(path) AS part", "file_id", "xxhash64(header) AS head"
        )
        records = csv_records.read_multiline_records(paths_df) if multiline else text
        joined_df = records.join(
            broadcast_if_small(file_lookup), F.expr("xxhash64(path) = part"), "left"
        )
        lines = joined_df.selectExpr(
            "coalesce(file_id, raise_error(path || ' is not in the listing')) AS file_id",
            "line",
            "if(xxhash64(line) = head, part, NULL) AS header_of",
        )
        files = part_files.select("file_id", "file_name", "header").distinct()
        return cls(files, _repartition_if_needed(lines, paths))

    @classmethod
    def with_line_numbers(cls, spark: SparkSession, path: str) -> "CsvExport":
        """Load an export with per-file line numbers as ``line_id``, at the cost of an extra pass.

        The extra pass finds the first line and the line count of each file split.
        """
        text, paths = _read_lines(spark, path)
        text = _with_positions(text)
        splits = broadcast_if_small(_get_split_metadata(text))
        headerless_files = create_local_df(spark, zip(paths), "path string").join(
            splits, "path", "anti"
        )
        files = _with_file_metadata(
            headerless_files.withColumn("header", F.lit(None))
        ).unionByName(splits.filter("lines_before = 0"), allowMissingColumns=True)
        line_id_expr = "lines_before + position - first_position + 1 AS line_id"
        lines = (
            text.join(splits.drop("file_name", "header"), _SPLIT_KEYS)
            .filter("position != header_position")
            .selectExpr(line_id_expr, "file_id", "line")
        )
        return cls(files.select("file_id", "file_name", "header"), lines)


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header from materialized lines. Repeats of a header are kept as data."""
    if "header_of" not in lines.columns:
        return lines
    occurrence = F.row_number().over(Window.partitionBy("header_of").orderBy("file_id"))
    header_lines = lines.filter("header_of IS NOT NULL").withColumn(
        "header_of", occurrence
    )
    return (
        lines.filter("header_of IS NULL")
        .union(header_lines.filter("header_of > 1"))
        .drop("header_of")
    )


def _read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return each ``line`` with its ``path`` and ``split_start``, and the input file paths."""
    try:
        text = spark.read.text(path, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise DataError(f"{path} does not exist") from None
    # Normalise URLs without a host: inputFiles() uses file:/// but _metadata.file_path uses file:/.
    paths = [re.sub(r"^(\w+):///", r"\1:/", url) for url in text.inputFiles()]
    if not paths:
        raise DataError(f"{path} holds no files")
    metadata_exprs = (
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
    )
    return text.selectExpr(*metadata_exprs, "value AS line"), paths


def _with_file_metadata(df: DataFrame) -> DataFrame:
    named_df = df.withColumn(
        "file_name", F.regexp_replace("path", _PART_FILE_PATTERN, "")
    )
    return named_df.withColumn("file_id", F.xxhash64("file_name", "header"))


def _repartition_if_needed(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Repartition only if all files are gzipped and there are fewer files than cores.

    Gzip is not splittable, so one task decompresses each file, and parsing a line costs far more
    than shuffling it.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    needs_repartition = len(paths) < num_cores and all(
        path.endswith(".gz") for path in paths
    )
    return lines.repartition(num_cores) if needs_repartition else lines


def _with_positions(text: DataFrame) -> DataFrame:
    """Add a ``position`` column that is consecutive within a split and stable across jobs."""
    spark = text.sparkSession
    text = text.withColumn("position", F.monotonically_increasing_id())
    # Spark repacks splits into partitions for each job, based on the cores then available. A round
    # trip through the JVM RDD pins the partitioning, and so the positions, without storing a copy.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        text._jdf.rdd(), text._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def _get_split_metadata(text: DataFrame) -> DataFrame:
    """Return each split's file, that file's header, and the number of preceding lines in it."""
    non_blank_position = F.when(~is_blank(F.col("line")), F.col("position"))
    splits = text.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("line_count"),
        F.min("position").alias("first_position"),
        F.min(non_blank_position).alias("header_position"),
        F.min_by("line", non_blank_position).alias("header"),
    )
    path_window = whole(Window.partitionBy("path").orderBy("split_start"))
    splits_with_header = splits.withColumns(
        {
            "header_position": F.first("header_position", ignorenulls=True).over(
                path_window
            ),
            "header": F.first("header", ignorenulls=True).over(path_window),
        }
    )
    file_window = so_far(Window.partitionBy("file_id").orderBy(*_SPLIT_KEYS))
    lines_before = F.sum("line_count").over(file_window) - F.col("line_count")
    return _with_file_metadata(
        splits_with_header.filter("header IS NOT NULL")
    ).withColumn("lines_before", lines_before)
