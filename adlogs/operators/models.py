"""The four models built from staging.

::

    staging --+-- daily_ad_logs -- campaign_daily_metrics
              +-- data_model ----- campaign_metrics

Both aggregate models use partial aggregation before the shuffle, so campaign skew adds no cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlogs.functions.audience import age_midpoint, gender_label, is_valid_age
from adlogs.functions.rates import click_through_rate, row_ratio, total_ratio
from adlogs.operators.cleaning import cast_interest_to_string
from adlogs.operators.frames import sum_columns
from adlogs.schema import AUDIENCE_COLUMNS, LOG_COLUMNS

SEGMENT_KEYS = ("campaign_id", "fb_campaign_id", *AUDIENCE_COLUMNS)

# Maps each output column to the measure it sums.
CAMPAIGN_TOTALS = {
    "total_impressions": "impressions",
    "total_clicks": "clicks",
    "total_spent": "spent",
    "total_conversion": "total_conversion",
    "total_approved_conversion": "approved_conversion",
}
SEGMENT_TOTALS = {
    "total_impressions": "impressions",
    "total_clicks": "clicks",
    "total_spent": "spent",
    "total_conversion": "total_conversion",
    "approved_conversion": "approved_conversion",
}


def daily_ad_logs(staging: DataFrame) -> DataFrame:
    """Select the eleven log columns, lowercasing gender and filling missing interest codes."""
    return staging.withColumns(
        {
            "gender": F.lower("gender"),
            "interest": cast_interest_to_string(staging.schema["interest"]),
        }
    ).select(*LOG_COLUMNS)


def campaign_daily_metrics(logs: DataFrame) -> DataFrame:
    """Compute distinct ad count, measure totals and click-through rate per campaign.

    The exact distinct count shuffles by campaign and ad, which distributes skewed campaigns evenly.
    """
    return aggregate_campaign_totals(
        logs, ["xyz_campaign_id"], F.count_distinct("ad_id")
    )


def aggregate_campaign_totals(
    logs: DataFrame, keys: Sequence[str], total_ads: Column
) -> DataFrame:
    """Compute ``campaign_daily_metrics`` with the given grouping keys and ad count expression."""
    return (
        logs.groupBy(*keys)
        .agg(total_ads.alias("total_ads"), *sum_columns(**CAMPAIGN_TOTALS))
        .withColumn("ctr", click_through_rate("total_clicks", "total_impressions"))
    )


def with_report_labels(logs: DataFrame) -> DataFrame:
    """Rename ``xyz_campaign_id`` to ``campaign_id`` and map gender codes to report labels.

    An existing ``campaign_id`` column is preserved as ``export_campaign_id``.
    """
    return (
        logs.withColumnRenamed("campaign_id", "export_campaign_id")
        .withColumnRenamed("xyz_campaign_id", "campaign_id")
        .withColumn("gender", gender_label(F.col("gender")))
    )


def data_model(staging: DataFrame) -> DataFrame:
    """Enrich every staging row with report labels, the age midpoint and three row-level rates.

    Invalid ages get a null midpoint; jobs that must fail on them can use ``find_invalid_ages``.
    """
    reach = row_ratio("clicks", "impressions")
    return with_report_labels(staging).withColumns(
        {
            "age_mid": age_midpoint(F.col("age")),
            "click_rate": reach * 100,
            "spent_rate": row_ratio("spent", "clicks") * 100,
            "reach": reach,
        }
    )


def find_invalid_ages(staging: DataFrame) -> DataFrame:
    """Return age values that are not a number, a range or unknown, with their row counts."""
    # Validate inside the aggregation so each distinct age is parsed once, not once per row.
    invalid_count = F.when(~is_valid_age(F.col("age")), F.count("*"))
    ages = staging.groupBy("age").agg(invalid_count.alias("row_count"))
    return ages.filter("row_count IS NOT NULL")


def campaign_metrics(model: DataFrame) -> DataFrame:
    """Compute totals and rates per campaign, platform campaign, age, gender and interest."""
    return with_segment_rates(
        model.groupBy(*SEGMENT_KEYS).agg(*sum_columns(**SEGMENT_TOTALS))
    )


def with_segment_rates(totals: DataFrame) -> DataFrame:
    """Add the ``campaign_metrics`` rates. Unlike row-level rates, these are not scaled by 100."""
    clicks_per_impression = total_ratio("total_clicks", "total_impressions")
    return totals.withColumns(
        {
            "click_rate": clicks_per_impression,
            "spent_rate": total_ratio("total_spent", "total_clicks"),
            "reach": clicks_per_impression,
        }
    )
