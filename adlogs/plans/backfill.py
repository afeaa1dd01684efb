"""Backfill date partitions of the daily campaign table to include late-arriving reports."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.ad_days import (
    CAMPAIGN_METRIC_COLUMNS,
    campaign_day_metrics,
    standing_records,
)
from adlogs.plans.deliveries import split_by_delivery
from adlogs.sources.cleaned import read_cleaned_feed
from adlogs.sources.tables import Table
from adlogs.sources.warehouse import Warehouse

CAMPAIGN_DAYS = "campaign_days"


def build_campaign_days(records: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the whole table, partitioned by report date, and return its row count."""
    return _get_campaign_days_table(warehouse).replace(_compute_daily_metrics(records))


def backfill_campaign_days(
    records: DataFrame, warehouse: Warehouse, first_day: date, last_day: date
) -> int:
    """Atomically overwrite an inclusive date range and return the number of rows written.

    Partitions in the range that have no records are emptied. Files outside it are not touched.
    """
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    in_range_df = records.filter(F.col("report_date").between(first_day, last_day))
    return _get_campaign_days_table(warehouse).replace_partitions(
        _compute_daily_metrics(in_range_df), days
    )


def backfill_report_days(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    built_at: datetime = datetime(2025, 3, 25, tzinfo=UTC),
    first_day: date = date(2025, 3, 16),
    last_day: date = date(2025, 3, 22),
) -> DataFrame:
    """Backfill a date range of the daily campaign table to include late-arriving reports.

    If the table does not exist, it is first built from the feed as of ``built_at``. Returns the
    whole table.
    """
    warehouse = Warehouse.at(spark, root)
    records = read_cleaned_feed(spark, source)
    if not _get_campaign_days_table(warehouse).exists():
        initial_records, _ = split_by_delivery(records, built_at)
        build_campaign_days(initial_records, warehouse)
    backfill_campaign_days(records, warehouse, first_day, last_day)
    return warehouse.read(CAMPAIGN_DAYS)


def _get_campaign_days_table(warehouse: Warehouse) -> Table:
    return warehouse.table(CAMPAIGN_DAYS, partition_by="report_date")


def _compute_daily_metrics(records: DataFrame) -> DataFrame:
    return campaign_day_metrics(standing_records(records, CAMPAIGN_METRIC_COLUMNS))
