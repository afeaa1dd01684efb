"""Forecast daily spend per campaign.

A campaign's total jumps whenever one of its ads starts or stops, while each ad's spend is stable
apart from rare spikes. The forecast therefore sums the median spend of the active ads and applies
the account's weekly seasonality.
"""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.ad_days import standing_records
from adlogs.operators.frames import sum_columns
from adlogs.operators.grouping import group_by_campaign
from adlogs.sources.cleaned import read_cleaned_feed
from adlogs.sources.scratch import materialize


def forecast_spend(
    current_records: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Return ``forecast_spent`` per campaign and day from ``start_date``, using earlier records."""
    history = materialize(
        current_records.filter("xyz_campaign_id IS NOT NULL").filter(
            F.col("report_date") < start_date
        )
    )
    seasonality, last_report_date = _estimate_weekly_seasonality(history)
    # An ad has one current record per day, so each median's input is bounded by the number of days.
    ads = group_by_campaign(history, "ad_id").agg(
        F.median(F.try_divide("spent", seasonality)).alias("usual"),
        (F.max("report_date") == F.lit(last_report_date)).alias("running"),
    )
    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
    )
    return (
        ads.groupBy("campaign_id")
        .agg(F.expr("coalesce(sum(usual) FILTER (WHERE running), 0) AS level"))
        .withColumn("report_date", F.explode(forecast_dates))
        .select(
            "campaign_id",
            "report_date",
            (F.col("level") * seasonality).alias("forecast_spent"),
        )
    )


def forecast_campaign_spend(
    spark: SparkSession, source: str, start_date: date = date(2025, 4, 7)
) -> DataFrame:
    """Forecast one week of spend per campaign, alongside the actual spend from the feed."""
    current_records = standing_records(
        read_cleaned_feed(spark, source), ["xyz_campaign_id", "spent"]
    )
    week_records = current_records.filter(
        F.col("report_date").between(start_date, start_date + timedelta(6))
    )
    actuals = group_by_campaign(week_records, "report_date").agg(*sum_columns("spent"))
    return (
        forecast_spend(current_records, start_date)
        .join(actuals, ["campaign_id", "report_date"], "left")
        .selectExpr(
            "campaign_id",
            "report_date",
            "coalesce(spent, 0) AS actual_spent",
            "forecast_spent",
        )
    )


def _estimate_weekly_seasonality(history: DataFrame) -> tuple[Column, date | None]:
    """Return the day-of-week factor (relative to an average day) and the latest report date."""
    weekday_stats = (
        history.groupBy("report_date")
        .agg(*sum_columns("spent"))
        .groupBy(F.weekday("report_date").alias("weekday"))
        .agg(F.median("spent").alias("usual"), F.max("report_date").alias("last"))
        .collect()
    )
    factors = [1.0] * 7
    if any(row.usual for row in weekday_stats):
        average = fmean(row.usual for row in weekday_stats)
        for row in weekday_stats:
            factors[row.weekday] = row.usual / average
    last_report_date = max((row.last for row in weekday_stats), default=None)
    return F.get(F.lit(factors), F.weekday("report_date")), last_report_date
