"""Common groupings and aggregations of cleaned logs."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from adlogs.operators.frames import sum_columns

# Maps each report column to its source measure.
FUNNEL_MEASURES = {
    "impressions": "impressions",
    "clicks": "clicks",
    "spent": "spent",
    "enquiries": "total_conversion",
    "purchases": "approved_conversion",
}


def group_by_campaign(cleaned: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by campaign, aliased as ``campaign_id``, and any ``extra_keys``."""
    return cleaned.groupBy(F.col("xyz_campaign_id").alias("campaign_id"), *extra_keys)


def aggregate_funnel(groups: GroupedData) -> DataFrame:
    """Sum the five measures, aliasing the conversions as ``enquiries`` and ``purchases``."""
    return groups.agg(*sum_columns(**FUNNEL_MEASURES))


def ad_totals(cleaned: DataFrame) -> DataFrame:
    """Sum the funnel measures per campaign and ad, excluding rows with a null ``ad_id``."""
    return aggregate_funnel(
        group_by_campaign(cleaned.filter("ad_id IS NOT NULL"), "ad_id")
    )
