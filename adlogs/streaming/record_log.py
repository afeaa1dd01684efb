"""A cleaned, deduplicated log of feed records."""

from pyspark.sql import DataFrame, SparkSession

from adlogs.operators.cleaning import clean_logs, drop_empty_rows
from adlogs.plans.deliveries import read_merge_candidates, with_delivery_day
from adlogs.plans.folding import compact_partitions
from adlogs.schema import LOG_COLUMNS
from adlogs.sources import inputs
from adlogs.sources.warehouse import Warehouse
from adlogs.streaming.runner import append_once, read_stream, run_stream

CLEAN_REPORTS = "clean_reports"


def append_new_records(
    records_df: DataFrame, batch_id: int, warehouse: Warehouse, table_name: str
) -> None:
    """Append the records from a micro-batch that are not already in the named table.

    A redelivered record keeps its original ``delivered_at``, so deduplication only needs to read
    the IDs for that delivery date, however late the duplicate arrives.
    """
    log_table = warehouse.table(table_name, partition_by="delivery_week")
    records_df = with_delivery_day(records_df)
    # Redeliveries are exact duplicates, so they can be dropped before the shuffle without a sort.
    new_df = records_df.distinct()
    if log_table.exists():
        existing_df = read_merge_candidates(
            log_table, records_df, ["record_id"], "delivery_date"
        )
        new_df = new_df.join(existing_df, "record_id", "left_anti")
    append_once(log_table, new_df, batch_id)
    compact_partitions(log_table)


def update_clean_reports(feed: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Clean a micro-batch and append its new records. The empty-row check uses only log columns."""
    cleaned_df = clean_logs(drop_empty_rows(feed, LOG_COLUMNS), drop_empty=False)
    append_new_records(cleaned_df, batch_id, warehouse, CLEAN_REPORTS)


def stream_clean_reports(
    spark: SparkSession, source: str, root: str | None = None, every: str | None = None
) -> DataFrame:
    """Clean the feed, deduplicate redelivered records and append the result to a log table.

    Restatements are separate records and are all retained. Returns the log once all available
    input has been processed.
    """
    warehouse = Warehouse.at(spark, root)
    feed = read_stream(spark, source, inputs.FEED)
    run_stream(CLEAN_REPORTS, feed, update_clean_reports, warehouse, every)
    return warehouse.read(CLEAN_REPORTS).drop("delivery_date", "delivery_week")
