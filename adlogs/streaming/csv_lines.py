"""Streaming CSV ingestion. Malformed lines are quarantined without rejecting the whole file."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.csv_parsing import (
    INVALID_OUTCOMES,
    parse_headers,
    parse_lines,
    staged_rows,
)
from adlogs.sources import inputs
from adlogs.sources.warehouse import Warehouse
from adlogs.streaming.runner import append_once, read_stream, run_stream

STAGED_LINES = "staged_lines"
QUARANTINED_LINES = "quarantined_lines"


def load_lines(
    source: str, lines: DataFrame, batch_id: int, warehouse: Warehouse
) -> None:
    """Append a micro-batch's cleaned rows to staging and quarantine its invalid lines.

    Headers are reloaded from the source directory for each batch because new files may arrive.
    """
    headers = parse_headers(inputs.read(warehouse.spark, source, inputs.EXPORT_FILES))
    is_invalid = F.col("outcome").isin(*INVALID_OUTCOMES)
    parsed_df = parse_lines(lines, headers).withColumn(
        "line", F.when(is_invalid, F.col("line"))
    )
    parsed_df = parsed_df.drop("extras").persist()
    try:
        quarantined_df = parsed_df.filter(is_invalid).selectExpr(
            "line_id", "file_id", "outcome AS reason", "bad_column", "line"
        )
        staged_df = staged_rows(parsed_df, keep=["line_id", "file_id"])
        append_once(warehouse.table(QUARANTINED_LINES), quarantined_df, batch_id)
        append_once(warehouse.table(STAGED_LINES), staged_df, batch_id)
    finally:
        parsed_df.unpersist()


def stream_csv_to_staging(
    spark: SparkSession, source: str, root: str | None = None, every: str | None = None
) -> DataFrame:
    """Clean CSV export lines and load them into a staging table as they arrive.

    Lines that are malformed or have no valid header go to ``quarantined_lines`` with the reason.
    Returns the staged rows once all available input has been processed.
    """
    warehouse = Warehouse.at(spark, root)
    lines = read_stream(spark, source, inputs.EXPORT_LINES)
    run_stream(STAGED_LINES, lines, partial(load_lines, source), warehouse, every)
    return warehouse.read(STAGED_LINES)
