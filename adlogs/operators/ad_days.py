"""Validate the incremental feed and deduplicate it to one record per ad and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogs.operators.cleaning import clean_logs
from adlogs.operators.models import aggregate_campaign_totals
from adlogs.schema import MEASURES

AD_DAY_KEYS = ("ad_id", "report_date")
CAMPAIGN_DAY_KEYS = ("report_date", "xyz_campaign_id")
# Deduplication keeps the record that sorts highest by these columns for each ad-day.
DEDUP_ORDER_COLUMNS = ("delivered_at", "record_id")
# Columns required to compute per-campaign and per-ad totals.
CAMPAIGN_METRIC_COLUMNS = ("xyz_campaign_id", *MEASURES)


def get_valid_records(feed: DataFrame) -> DataFrame:
    """Return cleaned records that have an ad ID, a report date and no negative measures."""
    return clean_logs(
        feed.filter("ad_id IS NOT NULL AND report_date IS NOT NULL"), drop_empty=False
    )


def standing_records(
    records: DataFrame, values: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest record per ad-day.

    If ``values`` is given, keep only those columns plus the key and ordering columns.
    Uses an aggregation rather than a window so that duplicates are combined before the shuffle.
    """
    dedup_columns = AD_DAY_KEYS + DEDUP_ORDER_COLUMNS
    output_columns = [
        name
        for name in records.columns
        if values is None or name in (*dedup_columns, *values)
    ]
    latest = F.max(
        F.struct(
            *DEDUP_ORDER_COLUMNS,
            *[name for name in output_columns if name not in dedup_columns],
        )
    )
    latest_df = records.groupBy(*AD_DAY_KEYS).agg(latest.alias("latest"))
    return latest_df.selectExpr(
        *[name if name in AD_DAY_KEYS else f"latest.{name}" for name in output_columns]
    )


def campaign_day_metrics(latest_df: DataFrame) -> DataFrame:
    """Compute ad count, measure totals and click-through rate per report date and campaign."""
    return aggregate_campaign_totals(latest_df, CAMPAIGN_DAY_KEYS, F.count("*"))
