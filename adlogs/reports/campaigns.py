"""Campaign and ad performance reports. All transformations expect cleaned logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.frames import sum_columns, union_all
from adlogs.operators.grouping import ad_totals, group_by_campaign, aggregate_funnel
from adlogs.operators.joins import broadcast_if_small, join_null_safe
from adlogs.operators.ranking import top_per_group
from adlogs.sources.cleaned import read_cleaned_export
from adlogs.sources.scratch import materialize


def compute_funnel(logs_df: DataFrame) -> DataFrame:
    """Compute funnel stage totals, unit costs and conversion rates per campaign."""
    return aggregate_funnel(group_by_campaign(logs_df)).selectExpr(
        "*",
        "try_divide(clicks, impressions) AS click_rate",
        "try_divide(enquiries, clicks) AS enquiry_rate",
        "try_divide(purchases, enquiries) AS approval_rate",
        "1000 * try_divide(spent, impressions) AS cost_per_thousand",
        "try_divide(spent, clicks) AS cost_per_click",
        "try_divide(spent, enquiries) AS cost_per_enquiry",
        "try_divide(spent, purchases) AS cost_per_purchase",
    )


def compute_drilldown(logs_df: DataFrame) -> DataFrame:
    """Roll up spend and purchases to the platform campaign, campaign and account levels.

    Each row includes its share of the parent total. Parent totals use a join instead of a window
    to avoid skew, since one campaign may contain a large fraction of all platform campaigns.
    """
    sum_exprs = sum_columns("spent", "purchases")
    platform_df = materialize(
        group_by_campaign(logs_df, "fb_campaign_id").agg(
            *sum_columns("spent", purchases="approved_conversion")
        )
    )
    campaign_df = platform_df.groupBy("campaign_id").agg(*sum_exprs)
    account_df = platform_df.agg(*sum_exprs).filter("spent IS NOT NULL")
    parent_struct = F.struct("spent", "purchases").alias("parent")
    parent_totals_df = broadcast_if_small(
        campaign_df.select("campaign_id", parent_struct)
    )
    dfs_by_level = {
        "platform": join_null_safe(platform_df, parent_totals_df, ["campaign_id"]),
        "campaign": campaign_df.withColumn(
            "parent", account_df.select(parent_struct).scalar()
        ),
        "account": account_df,
    }
    rollup_df = union_all(
        (df.withColumn("level", F.lit(level)) for level, df in dfs_by_level.items()),
        fill=True,
    )
    return rollup_df.selectExpr(
        "level",
        "campaign_id",
        "fb_campaign_id",
        "spent",
        "purchases",
        "try_divide(spent, parent.spent) AS spent_share",
        "try_divide(purchases, parent.purchases) AS purchase_share",
    )


def get_top_ads(logs_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each campaign's top ads by purchases, breaking ties by most clicks, then lowest ID."""
    ads_df = ad_totals(logs_df).filter("campaign_id IS NOT NULL")
    order_by = [F.desc("purchases"), F.desc("clicks"), "ad_id"]
    return top_per_group(ads_df, ["campaign_id"], order_by, top_n).select(
        "campaign_id", "place", "ad_id", "purchases", "clicks", "spent"
    )


def compute_wasted_spend(logs_df: DataFrame) -> DataFrame:
    """Count each campaign's paid ads with no purchases and compute their share of its spend."""
    return (
        ad_totals(logs_df)
        .filter("spent > 0")
        .groupBy("campaign_id")
        .agg(
            F.expr("count(*) AS paid_ads"),
            F.expr("count_if(purchases = 0) AS wasted_ads"),
            *sum_columns("spent", wasted_spent="if(purchases = 0, spent, 0)"),
        )
        .withColumn("wasted_share", F.expr("wasted_spent / spent"))
    )


def campaign_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report the impression-to-purchase funnel for each campaign in the latest export."""
    return compute_funnel(read_cleaned_export(spark, source))


def campaign_drilldown(spark: SparkSession, source: str) -> DataFrame:
    """Break down the latest export's account totals by campaign and platform campaign."""
    return compute_drilldown(read_cleaned_export(spark, source))


def top_ads_per_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five ads by purchases for each campaign in the latest export."""
    return get_top_ads(read_cleaned_export(spark, source, drop_empty=False))


def wasted_spend(spark: SparkSession, source: str) -> DataFrame:
    """Report spend on ads with no purchases for each campaign in the latest export."""
    return compute_wasted_spend(read_cleaned_export(spark, source, drop_empty=False))
