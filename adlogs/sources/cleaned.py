"""Readers that clean inputs on the fly, for analyses that do not need a staging table."""

from pyspark.sql import DataFrame, SparkSession

from adlogs.operators.ad_days import get_valid_records
from adlogs.operators.cleaning import clean_logs
from adlogs.operators.joins import join_null_safe
from adlogs.sources import inputs


def read_cleaned_export(
    spark: SparkSession,
    source: str,
    name: str = inputs.LATEST_EXPORT,
    drop_empty: bool = True,
) -> DataFrame:
    """Read an export and clean it as for staging. See ``clean_logs`` for when to keep empty rows."""
    return clean_logs(inputs.read(spark, source, name), drop_empty=drop_empty)


def read_cleaned_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read the feed's valid records, including restatements and redeliveries."""
    return get_valid_records(inputs.read(spark, source, inputs.FEED))


def read_new_ads(spark: SparkSession, source: str) -> DataFrame:
    """Read the latest export's cleaned rows for ads that are absent from the prior export.

    These form a leakage-free test set for a model trained on the prior export.
    """
    prior_ad_ids = (
        inputs.read(spark, source, inputs.PRIOR_EXPORT).select("ad_id").distinct()
    )
    latest_df = read_cleaned_export(spark, source, drop_empty=False).filter(
        "ad_id IS NOT NULL"
    )
    return join_null_safe(latest_df, prior_ad_ids, ["ad_id"], "left_anti")
