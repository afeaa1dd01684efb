"""Performance reports by age, gender and interest. All transformations expect cleaned logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogs.functions.numbers import to_cents
from adlogs.functions.rates import total_ratio
from adlogs.functions.windows import whole
from adlogs.operators.frames import sum_columns, union_all
from adlogs.operators.grouping import group_by_campaign
from adlogs.operators.models import with_report_labels
from adlogs.operators.ranking import top_per_group
from adlogs.operators.skew import split_hot_keys
from adlogs.schema import AUDIENCE_COLUMNS, UNKNOWN_INTEREST
from adlogs.sources.cleaned import read_cleaned_export

_CUBE_TOTALS = {
    "total_impressions": "impressions",
    "total_clicks": "clicks",
    "total_spent": "spent",
    "purchases": "approved_conversion",
}


def cube(logs_df: DataFrame) -> DataFrame:
    """Compute distinct ads, totals and rates by age, gender and interest. Null marks a subtotal.

    A distinct count directly over a cube shuffles every ad eight times. Nearly all ads have a
    single audience, so their counts are additive; only multi-audience ads need a distinct count.
    """
    ad_audience_df = _aggregate_by_ad_and_audience(with_report_labels(logs_df))
    # After aggregation, each ad has at most one row per audience, regardless of its input rows.
    is_multi_audience = F.count("*").over(Window.partitionBy("ad_id")) > 1
    pre_aggregated_df = (
        ad_audience_df.withColumn(
            "shared_ad", F.when(is_multi_audience, F.col("ad_id"))
        )
        .groupBy("shared_ad", *AUDIENCE_COLUMNS)
        .agg(
            F.expr("count(ad_id) - count(shared_ad) AS own_ads"),
            *sum_columns(*_CUBE_TOTALS),
        )
    )
    return (
        pre_aggregated_df.cube(*AUDIENCE_COLUMNS)
        .agg(
            F.expr("sum(own_ads) + count(DISTINCT shared_ad) AS ads"),
            *sum_columns(*_CUBE_TOTALS),
        )
        .withColumns(
            {
                "click_rate": total_ratio("total_clicks", "total_impressions"),
                "spent_rate": total_ratio("total_spent", "total_clicks"),
            }
        )
    )


def rank_interests_by_cost(
    logs_df: DataFrame, top_n: int = 3, min_purchases: int = 10
) -> DataFrame:
    """Return the ``top_n`` interests with the lowest cost per purchase for each age and gender.

    Spend is summed in integer cents so that floating-point summation order cannot affect ranks.
    """
    spent_cents = F.sum(to_cents("spent")).alias("spent_cents")
    candidates_df = (
        with_report_labels(logs_df)
        .filter(F.col("interest") != UNKNOWN_INTEREST)
        .groupBy(*AUDIENCE_COLUMNS)
        .agg(*sum_columns(purchases="approved_conversion"), spent_cents)
        .filter(F.col("purchases") >= max(min_purchases, 1))
        .withColumns(
            {
                "interest": F.col("interest").cast("bigint"),
                "cost_per_purchase": F.expr("spent_cents / purchases / 100"),
            }
        )
    )
    top_df = top_per_group(
        candidates_df, ["age", "gender"], ["cost_per_purchase", "interest"], top_n
    )
    return top_df.select(
        "age",
        "gender",
        "place",
        "interest",
        "purchases",
        "spent_cents",
        "cost_per_purchase",
    )


def compute_lift(logs_df: DataFrame) -> DataFrame:
    """Compute click rate lift and z-score per age and gender versus the rest of the campaign."""
    valid_df = logs_df.filter("xyz_campaign_id IS NOT NULL AND clicks <= impressions")
    groups_df = group_by_campaign(valid_df, "age", "gender").agg(
        *sum_columns("impressions", "clicks")
    )
    # Window partitions stay small: one row per age and gender, regardless of the number of ads.
    campaign_window = Window.partitionBy("campaign_id")
    rest_totals = {
        f"rest_{name}": F.sum(name).over(campaign_window) - F.col(name)
        for name in ("impressions", "clicks")
    }
    rates = {
        "click_rate": F.expr("clicks / impressions"),
        "rest_rate": F.expr("rest_clicks / rest_impressions"),
        "pooled": F.expr("(clicks + rest_clicks) / (impressions + rest_impressions)"),
    }
    standard_error_sql = (
        "sqrt(pooled * (1 - pooled) * (1 / impressions + 1 / rest_impressions))"
    )
    return (
        groups_df.withColumns(rest_totals)
        .filter("impressions > 0 AND rest_impressions > 0")
        .withColumns(rates)
        .selectExpr(
            "campaign_id",
            "age",
            "gender",
            "impressions",
            "click_rate",
            "rest_rate",
            "try_divide(click_rate, rest_rate) AS lift",
            f"try_divide(click_rate - rest_rate, {standard_error_sql}) AS z_score",
        )
    )


def audience_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the latest export by age, gender and interest, including all subtotals."""
    return cube(read_cleaned_export(spark, source))


def best_interests_per_audience(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest export's three lowest cost-per-purchase interests per age and gender."""
    return rank_interests_by_cost(read_cleaned_export(spark, source, drop_empty=False))


def audience_lift(spark: SparkSession, source: str) -> DataFrame:
    """Report click rate lift by age and gender within each campaign of the latest export."""
    return compute_lift(read_cleaned_export(spark, source, drop_empty=False))


def _aggregate_by_ad_and_audience(labelled_df: DataFrame) -> DataFrame:
    """Sum measures per ad and audience, partitioned so a window by ad needs no further shuffle.

    Hot keys and null ad IDs are pre-aggregated before repartitioning. Other rows are summed with a
    window that shares its sort with the downstream window; an aggregation would buffer them again.
    """
    measures = [F.col(measure).alias(name) for name, measure in _CUBE_TOTALS.items()]
    df = labelled_df.select("ad_id", *AUDIENCE_COLUMNS, *measures)
    regular_df, hot_df = split_hot_keys(df.filter("ad_id IS NOT NULL"), "ad_id")
    hot_totals_df = hot_df.groupBy("ad_id", *AUDIENCE_COLUMNS).agg(
        *sum_columns(*_CUBE_TOTALS)
    )
    null_ad_df = (
        df.filter("ad_id IS NULL")
        .groupBy(*AUDIENCE_COLUMNS)
        .agg(*sum_columns(*_CUBE_TOTALS))
    )
    ad_audience_window = Window.partitionBy("ad_id", *AUDIENCE_COLUMNS).orderBy("ad_id")
    totals = {
        name: F.sum(name).over(whole(ad_audience_window)) for name in _CUBE_TOTALS
    }
    return (
        union_all([regular_df, hot_totals_df, null_ad_df], fill=True)
        .repartition("ad_id")
        .withColumns({**totals, "place": F.row_number().over(ad_audience_window)})
        .filter("place = 1")
        .drop("place")
    )
