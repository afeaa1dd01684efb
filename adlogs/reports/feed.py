"""Reports on the incremental feed. All transformations expect cleaned feed records.

Window partitions hold one row per day for an ad or campaign, so the date range bounds their size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogs.functions.dates import report_date_window, utc_date
from adlogs.functions.rates import total_ratio
from adlogs.operators.ad_days import AD_DAY_KEYS, DEDUP_ORDER_COLUMNS, standing_records
from adlogs.operators.frames import sum_columns
from adlogs.sources.cleaned import read_cleaned_feed

_TRAFFIC_MEASURES = ("impressions", "clicks", "spent")


def compute_rolling_week_metrics(feed_df: DataFrame) -> DataFrame:
    """Compute rolling 7-day metrics, prior-week spend and cumulative spend per campaign and day."""
    campaign_key = "xyz_campaign_id"
    daily_df = (
        standing_records(feed_df, [campaign_key, *_TRAFFIC_MEASURES])
        .groupBy(campaign_key, "report_date")
        .agg(*sum_columns(*_TRAFFIC_MEASURES))
    )
    week_window = report_date_window(-6, 0, campaign_key)
    previous_week_spent = F.sum("spent").over(report_date_window(-13, -7, campaign_key))
    cumulative_window = report_date_window(Window.unboundedPreceding, 0, campaign_key)
    week_totals = {
        f"week_{name}": F.sum(name).over(week_window) for name in _TRAFFIC_MEASURES
    }
    return daily_df.withColumns(week_totals).select(
        campaign_key,
        "report_date",
        *week_totals,
        F.coalesce(previous_week_spent, F.lit(0.0)).alias("previous_week_spent"),
        total_ratio("week_clicks", "week_impressions").alias("week_click_rate"),
        F.sum("spent").over(cumulative_window).alias("spent_to_date"),
    )


def summarise_restatements(feed_df: DataFrame) -> DataFrame:
    """Count late and restated ad-days per report date, with initial and final totals."""
    record = F.struct(*DEDUP_ORDER_COLUMNS, "spent", "approved_conversion")
    ad_days_df = feed_df.groupBy(*AD_DAY_KEYS).agg(
        F.min(record).alias("first"), F.max(record).alias("final")
    )
    delay_days = F.datediff(utc_date("first.delivered_at"), "report_date")
    return ad_days_df.groupBy("report_date").agg(
        F.count("*").alias("ad_days"),
        F.expr("count_if(first.record_id != final.record_id) AS restated"),
        F.count_if(delay_days > 1).alias("late"),
        *sum_columns(
            first_spent="first.spent",
            final_spent="final.spent",
            first_purchases="first.approved_conversion",
            final_purchases="final.approved_conversion",
        ),
    )


def missing_days(feed_df: DataFrame) -> DataFrame:
    """Return one row for each gap between an ad's report dates."""
    previous_date = F.lag("report_date").over(
        Window.partitionBy("ad_id").orderBy("report_date")
    )
    return (
        feed_df.select(*AD_DAY_KEYS)
        .distinct()
        .withColumn("previous", previous_date)
        .selectExpr(
            "ad_id",
            "date_add(previous, 1) AS gap_start",
            "date_sub(report_date, 1) AS gap_end",
            "datediff(report_date, previous) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def compute_freshness(
    feed_df: DataFrame, late_after: int = 1, stale_after: int = 7
) -> DataFrame:
    """Return each campaign's latest report and delivery dates, and its lag behind the feed in days.

    ``status`` is ``fresh``, ``late`` or ``stale``. Lag is measured from the latest report date in
    the whole feed, so the result does not depend on when the job runs.
    """
    as_of_date = feed_df.agg(F.max("report_date")).scalar()
    status = (
        F.when(F.col("days_behind") > stale_after, "stale")
        .when(F.col("days_behind") > late_after, "late")
        .otherwise("fresh")
    )
    return (
        feed_df.groupBy("xyz_campaign_id")
        .agg(
            F.max("report_date").alias("last_report_date"),
            utc_date(F.max("delivered_at")).alias("last_delivery_date"),
        )
        .withColumn("days_behind", F.datediff(as_of_date, "last_report_date"))
        .withColumn("status", status)
    )


def campaign_rolling_week(spark: SparkSession, source: str) -> DataFrame:
    """Report rolling week-over-week metrics for each campaign and day in the feed."""
    return compute_rolling_week_metrics(read_cleaned_feed(spark, source))


def restatement_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report late arrivals and the effect of restatements on each day's totals."""
    return summarise_restatements(read_cleaned_feed(spark, source))


def report_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return the date ranges missing from the feed for each ad, so they can be backfilled."""
    return missing_days(read_cleaned_feed(spark, source))


def feed_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Report freshness per campaign. Gap detection misses campaigns that have stopped reporting."""
    return compute_freshness(read_cleaned_feed(spark, source))
