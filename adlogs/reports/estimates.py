"""Approximate aggregations using sketches and sampling, with documented accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogs.functions.dates import report_date_window
from adlogs.operators.grouping import ad_totals, group_by_campaign
from adlogs.operators.ranking import with_row_numbers
from adlogs.sources.cleaned import read_cleaned_export, read_cleaned_feed
from adlogs.sources.warehouse import Warehouse

ACTIVE_AD_SKETCHES = "active_ad_sketches"

# Sketches of 2**14 entries have a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's rank error is at most 0.1% of its group's row count.
_QUANTILE_ACCURACY = 1000


def estimate_distinct_counts(logs_df: DataFrame) -> DataFrame:
    """Estimate distinct ads and platform campaigns per campaign, with an exact row count.

    A theta sketch is exact and no larger than its input for the many small campaigns, has a fixed
    size for large ones, and is unaffected by row order or duplicates.
    """
    sketch_columns = {
        "approx_ads": "ad_id",
        "approx_platform_campaigns": "fb_campaign_id",
    }
    return logs_df.groupBy("xyz_campaign_id").agg(
        F.count("*").alias("row_count"),
        *[
            F.theta_sketch_estimate(F.theta_sketch_agg(column, _SKETCH_BITS)).alias(
                name
            )
            for name, column in sketch_columns.items()
        ],
    )


def build_daily_ad_sketches(feed_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` per report date of the ads with impressions in any record."""
    return (
        feed_df.filter("impressions > 0")
        .groupBy("report_date")
        .agg(F.hll_sketch_agg("ad_id", _SKETCH_BITS).alias("sketch"))
    )


def estimate_active_ads_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct active ads in an inclusive date range by merging the daily sketches."""
    in_range_df = sketches_df.filter(F.col("report_date").between(start_date, end_date))
    return in_range_df.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0]


def estimate_active_ads_over_time(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative active ad counts from one sketch per day."""
    windows = {
        "week_ads": report_date_window(-6, 0),
        "ads_to_date": report_date_window(Window.unboundedPreceding, 0),
    }
    return sketches_df.select(
        "report_date",
        F.hll_sketch_estimate("sketch").alias("day_ads"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(name)
            for name, window in windows.items()
        ],
    )


def estimate_rate_quantiles(logs_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the row-level click and spend rates per campaign."""
    rates = {
        "click_rate": "try_divide(clicks, impressions) * 100",
        "spent_rate": "try_divide(spent, clicks) * 100",
    }
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(F.expr(rate_sql)).alias("value_count"),
            F.percentile_approx(
                F.expr(rate_sql), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("at"),
        )
        for metric, rate_sql in rates.items()
    ]
    return (
        group_by_campaign(logs_df)
        .agg(F.array(*summaries).alias("summaries"))
        .select("campaign_id", F.inline("summaries"))
        .filter("value_count > 0")
        .selectExpr(
            "campaign_id",
            "metric",
            "value_count",
            "at[0] p50",
            "at[1] p90",
            "at[2] p99",
        )
    )


def sample_ads(
    logs_df: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``downsample_factor``) of each campaign's n ads; weights sum to n.

    Ads are selected in hash order, so the sample is deterministic for a given input and seed.
    """
    ads_df = ad_totals(logs_df).drop("enquiries", "purchases")
    hashed_df = ads_df.withColumn(
        "lot", F.xxhash64(F.lit(seed), "campaign_id", "ad_id")
    )
    return (
        with_row_numbers(hashed_df, ["campaign_id"], ["lot", "ad_id"])
        .withColumn(
            "drawn",
            F.expr(f"(group_size + {downsample_factor - 1}) DIV {downsample_factor}"),
        )
        .filter("position <= drawn")
        .selectExpr(*ads_df.columns, "group_size / drawn AS weight")
    )


def approx_campaign_ads(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct ads and platform campaigns of each campaign in the latest export."""
    return estimate_distinct_counts(read_cleaned_export(spark, source))


def approx_active_ads(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Write daily sketches of active ads and use them to estimate active ad counts over time."""
    sketch_table = Warehouse.at(spark, root).table(ACTIVE_AD_SKETCHES)
    sketch_table.replace(build_daily_ad_sketches(read_cleaned_feed(spark, source)))
    return estimate_active_ads_over_time(sketch_table.read())


def approx_rate_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate click and spend rate percentiles for each campaign in the latest export."""
    return estimate_rate_quantiles(read_cleaned_export(spark, source, drop_empty=False))


def stratified_ad_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a weighted 10% sample of the latest export's ads, with at least one per campaign."""
    return sample_ads(read_cleaned_export(spark, source, drop_empty=False))
