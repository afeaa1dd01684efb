"""Reconciliation across the published tables, and between the feed and the export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.ad_days import DEDUP_ORDER_COLUMNS
from adlogs.operators.frames import union_all
from adlogs.sources.cleaned import read_cleaned_export, read_cleaned_feed
from adlogs.sources.warehouse import (
    CAMPAIGN_DAILY_METRICS,
    CAMPAIGN_METRICS,
    DAILY_AD_LOGS,
    DATA_MODEL,
    STAGING,
    Warehouse,
)

_METRIC_NAMES = ("impressions", "clicks", "spent", "purchases")
_ROW_LEVEL_COLUMNS = ("impressions", "clicks", "spent", "approved_conversion")
_TRAFFIC_TOTALS = ("total_impressions", "total_clicks", "total_spent")

# Each table's source columns for the four metrics, in _METRIC_NAMES order.
_METRIC_COLUMNS_BY_TABLE = {
    STAGING: _ROW_LEVEL_COLUMNS,
    DAILY_AD_LOGS: _ROW_LEVEL_COLUMNS,
    CAMPAIGN_DAILY_METRICS: (*_TRAFFIC_TOTALS, "total_approved_conversion"),
    DATA_MODEL: _ROW_LEVEL_COLUMNS,
    CAMPAIGN_METRICS: (*_TRAFFIC_TOTALS, "approved_conversion"),
}


def compute_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and metric sums per published table. Sums match after a complete run."""
    return union_all(
        warehouse.read(table_name).selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            *[
                f"coalesce(sum({column}), 0) AS {metric}"
                for metric, column in zip(_METRIC_NAMES, columns, strict=True)
            ],
        )
        for table_name, columns in _METRIC_COLUMNS_BY_TABLE.items()
        if table_name == STAGING or warehouse.table(table_name).exists()
    )


def find_unmatched_ads(feed_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return feed ads that the export does not list under their latest reported campaign.

    ``finding`` is ``other_campaign`` if the export has the ad under a different campaign, otherwise
    ``not_exported``. Uses a union and aggregation instead of a join, so duplicates cannot fan out.
    """
    latest = F.max(F.struct("report_date", *DEDUP_ORDER_COLUMNS, "xyz_campaign_id"))
    feed_ads_df = feed_df.groupBy("ad_id").agg(
        latest["xyz_campaign_id"].alias("xyz_campaign_id"),
        latest["report_date"].alias("day"),
    )
    export_ads_df = export_df.filter("ad_id IS NOT NULL").select(
        "ad_id", "xyz_campaign_id"
    )
    ad_campaigns_df = (
        union_all([feed_ads_df, export_ads_df], fill=True)
        .groupBy("ad_id", "xyz_campaign_id")
        .agg(F.expr("max(day) AS day"), F.expr("any(day IS NULL) AS exported"))
    )
    finding_sql = """CASE WHEN NOT any(exported) THEN 'not_exported'
                      WHEN NOT every(exported) THEN 'other_campaign' END AS finding"""
    return (
        ad_campaigns_df.groupBy("ad_id")
        .agg(
            F.expr("max_by(xyz_campaign_id, day) AS xyz_campaign_id"),
            F.expr("max(day) AS last_report_date"),
            F.expr(finding_sql),
        )
        .filter("finding IS NOT NULL")
    )


def unmatched_feed_ads(spark: SparkSession, source: str) -> DataFrame:
    """Return feed ads with no match in the latest export; these cause report discrepancies."""
    export_df = read_cleaned_export(spark, source, drop_empty=False)
    return find_unmatched_ads(read_cleaned_feed(spark, source), export_df)
