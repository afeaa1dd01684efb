"""Reports on spend concentration across ads and cost-per-click outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogs.functions.numbers import to_cents
from adlogs.functions.windows import so_far, whole
from adlogs.operators.frames import sum_columns
from adlogs.operators.joins import broadcast_if_small
from adlogs.operators.ranking import compute_lower_medians, with_row_numbers
from adlogs.sources.cleaned import read_cleaned_export


def compute_spend_concentration(
    cleaned_df: DataFrame, num_buckets: int = 100
) -> DataFrame:
    """Bucket ads evenly by descending spend and compute cumulative spend and purchase shares."""
    spent_cents = F.sum(to_cents("spent")).alias("spent_cents")
    ad_totals = (
        cleaned_df.filter("ad_id IS NOT NULL")
        .groupBy("ad_id")
        .agg(spent_cents, *sum_columns(purchases="approved_conversion"))
    )
    bucket_totals = (
        with_row_numbers(ad_totals, [], [F.desc("spent_cents"), "ad_id"])
        .groupBy(
            F.expr(f"int((position - 1) * {num_buckets} DIV group_size) + 1 AS bucket")
        )
        .agg(F.count("*").alias("ads"), *sum_columns("spent_cents", "purchases"))
    )
    # These unpartitioned windows process only one row per bucket.
    running_window = so_far(Window.orderBy("bucket"))
    full_window = whole(Window.orderBy("bucket"))
    share_columns = {
        "cumulative_spent_share": "spent_cents",
        "cumulative_purchase_share": "purchases",
    }
    return bucket_totals.withColumns(
        {
            name: F.try_divide(
                F.sum(metric).over(running_window), F.sum(metric).over(full_window)
            )
            for name, metric in share_columns.items()
        }
    )


def find_cpc_outliers(
    cleaned_df: DataFrame, factor: float = 4, min_rows: int = 10
) -> DataFrame:
    """Return rows whose cost per click exceeds ``factor`` times their campaign's exact median."""
    costs = cleaned_df.filter(
        "xyz_campaign_id IS NOT NULL AND clicks > 0 AND spent > 0"
    ).selectExpr(
        "xyz_campaign_id AS campaign_id",
        "ad_id",
        "clicks",
        "spent",
        "try_divide(spent, clicks) AS cost_per_click",
    )
    medians = (
        compute_lower_medians(costs, ["campaign_id"], "cost_per_click")
        .filter(F.col("row_count") >= min_rows)
        .selectExpr("campaign_id", "median AS median_cost")
    )
    return costs.join(broadcast_if_small(medians), "campaign_id").filter(
        F.col("cost_per_click") > factor * F.col("median_cost")
    )


def spend_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Return cumulative spend and purchase shares by ad percentile for the latest export."""
    return compute_spend_concentration(
        read_cleaned_export(spark, source, drop_empty=False)
    )


def cost_per_click_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return ads in the latest export with a cost per click over four times the campaign median."""
    return find_cpc_outliers(read_cleaned_export(spark, source, drop_empty=False))
