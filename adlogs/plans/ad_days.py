"""Incrementally maintain the ad-day table, which holds the latest record per ad and day.

Late-arriving records spread a delivery across most date partitions, so rewriting them would cost
nearly as much as a full reload. The table uses merge-on-read instead: a delivery appends only new
and updated records, and reads deduplicate the partitions that have such appends. A partition is
compacted once it accumulates too many.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adlogs.operators.ad_days import AD_DAY_KEYS, DEDUP_ORDER_COLUMNS, standing_records
from adlogs.plans.deliveries import (
    DEFAULT_CUTOFF,
    split_by_delivery,
    read_merge_candidates,
)
from adlogs.plans.folding import compact_partitions, count_writes_per_partition
from adlogs.sources.cleaned import read_cleaned_feed
from adlogs.sources.tables import Table
from adlogs.sources.warehouse import Warehouse

AD_DAYS = "ad_days"


def get_ad_days_table(warehouse: Warehouse) -> Table:
    """Return the table of record versions, including superseded ones awaiting compaction."""
    return warehouse.table(f"{AD_DAYS}_versions", partition_by="report_date")


def read_ad_days(warehouse: Warehouse) -> DataFrame:
    """Return the latest record for each ad and day."""
    versions = get_ad_days_table(warehouse)
    write_counts = count_writes_per_partition(versions)
    compacted_df = versions.read(day for day in write_counts if write_counts[day] == 1)
    return compacted_df.union(
        standing_records(
            versions.read(day for day in write_counts if write_counts[day] > 1)
        )
    )


def upsert_records(records: DataFrame, warehouse: Warehouse) -> int:
    """Upsert a delivery and return the number of ad-days inserted or updated.

    Existing and incoming records are deduplicated with the same ordering, so the upsert is
    idempotent and deliveries may arrive out of order. Each delivery is committed atomically.
    """
    versions = get_ad_days_table(warehouse)
    candidates_df = records.selectExpr("false AS is_stored", "*")
    if versions.exists():
        existing_df = read_merge_candidates(
            versions, records, AD_DAY_KEYS, "report_date"
        )
        existing_keys_df = existing_df.selectExpr(
            "true AS is_stored", *AD_DAY_KEYS, *DEDUP_ORDER_COLUMNS
        )
        candidates_df = candidates_df.unionByName(
            existing_keys_df, allowMissingColumns=True
        )
    rows_written = versions.append(
        standing_records(candidates_df).filter("NOT is_stored").drop("is_stored")
    )
    compact_partitions(versions, standing_records)
    return rows_written


def upsert_ad_reports(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge the feed into the ad-day table, replacing old values with restated ones.

    The feed is applied as two deliveries, split at ``cut``, and the first is then replayed to
    simulate a retry. Returns the table, with one row per ad and report date.
    """
    warehouse = Warehouse.at(spark, root)
    first_delivery, second_delivery = split_by_delivery(
        read_cleaned_feed(spark, source), cut
    )
    for delivery in (first_delivery, second_delivery, first_delivery):
        upsert_records(delivery, warehouse)
    return read_ad_days(warehouse)
