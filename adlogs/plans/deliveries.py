"""Shared helpers for jobs that process the feed incrementally, one delivery at a time."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogs.functions.dates import utc_date, week_start
from adlogs.operators.frames import MAX_PARTITIONS, collect_bounded
from adlogs.operators.joins import fits_broadcast
from adlogs.sources.tables import Table

# Default timestamp at which the queries split a stored feed into two deliveries.
DEFAULT_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def split_by_delivery(
    records: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split records into those delivered before ``cutoff`` and those delivered at or after it."""
    is_before_cutoff = F.col("delivered_at") < cutoff
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)


def with_delivery_day(records: DataFrame) -> DataFrame:
    """Add the UTC ``delivery_date``, and the ``delivery_week`` by which logs are partitioned."""
    delivery_date = utc_date("delivered_at")
    return records.withColumns(
        {"delivery_date": delivery_date, "delivery_week": week_start(delivery_date)}
    )


def read_merge_candidates(
    table: Table, delivery: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Read a subset of a partitioned table that includes every row matching the delivery's keys.

    Rows with equal keys must have the same ``date_column`` value, as the read is pruned to the
    delivery's dates. If the delivery's keys are small enough to broadcast, a semi join filters the
    result further, so that very few existing rows are shuffled.
    """
    counts_df = delivery.groupBy(
        table.partition_by, F.col(date_column).alias("day")
    ).count()
    daily_counts = collect_bounded(counts_df, MAX_PARTITIONS, "days")
    existing_df = table.read(row[table.partition_by] for row in daily_counts)
    existing_df = existing_df.filter(
        F.col(date_column).isin([row.day for row in daily_counts])
    )
    incoming_keys_df = delivery.select(*keys)
    if not fits_broadcast(incoming_keys_df, sum(row["count"] for row in daily_counts)):
        return existing_df
    return existing_df.join(F.broadcast(incoming_keys_df), list(keys), "left_semi")
