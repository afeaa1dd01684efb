"""Diagnostics for failed quality gates: the offending keys, values, rows and campaigns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.functions.text import quoted
from adlogs.operators.frames import sum_columns
from adlogs.operators.models import daily_ad_logs
from adlogs.operators.rules import get_failing_rows
from adlogs.plans.gates import DAILY_LOG_TESTS
from adlogs.schema import ACCEPTED_GENDERS, ID_COLUMNS
from adlogs.sources import inputs

# Row-level failure conditions of the staging gate, keyed by output column name.
_NULL_CHECKS = {
    "null_ad_ids": "ad_id IS NULL",
    "null_impressions": "impressions IS NULL",
    "null_clicks": "clicks IS NULL",
}
_RANGE_CHECKS = {
    "negative_impressions": "impressions < 0",
    "negative_clicks": "clicks < 0",
    "negative_spent": "spent < 0",
}


def find_duplicate_keys(staging_df: DataFrame) -> DataFrame:
    """Return duplicated composite keys. ``versions`` counts distinct rows; 1 means exact copies."""
    return (
        staging_df.groupBy(*map(quoted, staging_df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*ID_COLUMNS)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
    )


def find_duplicate_ads(staging_df: DataFrame) -> DataFrame:
    """Return ads with more than one row.

    The duplicate key check misses an ad if each of its rows has a different pair of campaign IDs.
    """
    return (
        staging_df.filter("ad_id IS NOT NULL")
        .groupBy(*ID_COLUMNS)
        .count()
        .groupBy("ad_id")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("campaign_pairs"))
        .filter("row_count > 1")
        .withColumn("missed_by_key_check", F.expr("campaign_pairs = row_count"))
    )


def find_invalid_genders(
    df: DataFrame, accepted: Sequence[str] = ACCEPTED_GENDERS
) -> DataFrame:
    """Return each gender value not in ``accepted``, with its row and campaign counts."""
    return (
        df.filter(~F.col("gender").isin(*accepted))
        .groupBy("gender")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("xyz_campaign_id").alias("campaigns"),
        )
    )


def count_failures_by_campaign(staging_df: DataFrame) -> DataFrame:
    """Count failures of the seven staging checks per campaign in a single scan."""
    row_checks = _NULL_CHECKS | _RANGE_CHECKS
    key_counts_df = staging_df.groupBy(*ID_COLUMNS).agg(
        F.count("*").alias("row_count"),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in row_checks.items()
        ],
    )
    return (
        key_counts_df.groupBy("xyz_campaign_id")
        .agg(
            *sum_columns("row_count", *_NULL_CHECKS),
            F.expr("count_if(row_count > 1) AS duplicate_keys"),
            *sum_columns(*_RANGE_CHECKS),
        )
        .withColumn("passed", F.greatest("duplicate_keys", *row_checks) == 0)
    )


def duplicate_key_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate staging keys, distinguishing exact duplicates from conflicting rows."""
    return find_duplicate_keys(inputs.read(spark, source, inputs.STAGING))


def unique_ad_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return ads that fail the uniqueness test, flagging those the duplicate key check misses."""
    return find_duplicate_ads(inputs.read(spark, source, inputs.STAGING))


def not_null_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return daily log rows that fail a not-null test, once per failing column."""
    return get_failing_rows(
        _load_daily_logs(spark, source), DAILY_LOG_TESTS, "not_null"
    )


def non_negative_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return daily log rows that fail a non-negative test, once per failing measure."""
    return get_failing_rows(
        _load_daily_logs(spark, source), DAILY_LOG_TESTS, "non_negative"
    )


def accepted_values_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return gender values that fail the daily log model's accepted-values test."""
    return find_invalid_genders(_load_daily_logs(spark, source))


def quality_by_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each campaign passes the staging gate, with failure counts per check."""
    return count_failures_by_campaign(inputs.read(spark, source, inputs.STAGING))


def _load_daily_logs(spark: SparkSession, source: str) -> DataFrame:
    return daily_ad_logs(inputs.read(spark, source, inputs.STAGING))
