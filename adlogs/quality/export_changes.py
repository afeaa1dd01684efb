"""Compare two cleaned exports for ad-level diffs, audience drift and click rate changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogs.functions.rates import total_ratio
from adlogs.operators.frames import sum_columns
from adlogs.operators.grouping import group_by_campaign
from adlogs.operators.skew import split_hot_keys
from adlogs.schema import AUDIENCE_COLUMNS, LOG_COLUMNS
from adlogs.sources import inputs
from adlogs.sources.cleaned import read_cleaned_export

_SIDES = ("prior", "latest")
_AD_TOTALS = {
    "prior_rows": "in_prior",
    "latest_rows": "in_latest",
    "prior_impressions": "in_prior * impressions",
    "latest_impressions": "in_latest * impressions",
    "prior_spent": "in_prior * spent",
    "latest_spent": "in_latest * spent",
}


def find_changed_ads(prior: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the ads that were ``added``, ``removed`` or ``changed`` in values or row count.

    A single shuffle co-locates each ad's rows for an exact comparison. Only hot keys, which have
    too many rows for one task, need two shuffles.
    """
    combined = _union_exports(prior, latest).filter("ad_id IS NOT NULL")
    regular_rows, hot_key_rows = split_hot_keys(combined, "ad_id")
    changed_ads = _diff_by_sorting(regular_rows).unionByName(
        _diff_by_counting(hot_key_rows)
    )
    change_type_sql = """CASE WHEN prior_rows = 0 THEN 'added'
                     WHEN latest_rows = 0 THEN 'removed'
                     ELSE 'changed' END AS change"""
    return changed_ads.selectExpr("ad_id", change_type_sql, *_AD_TOTALS)


def compute_audience_drift(prior: DataFrame, latest: DataFrame) -> DataFrame:
    """Compute the impression share of each age, gender and interest in both exports.

    ``drift`` is the total variation distance between a dimension's two distributions, from 0 to 1.
    """
    category_totals = (
        _union_exports(prior, latest)
        .unpivot(
            ["in_prior", "in_latest", "impressions"],
            list(AUDIENCE_COLUMNS),
            "dimension",
            "value",
        )
        .groupBy("dimension", "value")
        .agg(
            *sum_columns(
                prior="in_prior * impressions", latest="in_latest * impressions"
            )
        )
    )
    # Aggregation leaves one row per category, so window partitions do not grow with log volume.
    dimension_window = Window.partitionBy("dimension")
    shares = category_totals.withColumns(
        {f"all_{side}": F.sum(side).over(dimension_window) for side in _SIDES}
    ).select(
        "dimension",
        "value",
        total_ratio("prior", "all_prior").alias("prior_share"),
        total_ratio("latest", "all_latest").alias("latest_share"),
    )
    drift = F.expr("sum(abs(latest_share - prior_share))").over(dimension_window) / 2
    return shares.withColumn("drift", F.least(drift, F.lit(1.0)))


def decompose_click_rate_change(prior: DataFrame, latest: DataFrame) -> DataFrame:
    """Decompose the change in each campaign's click rate into additive rate and mix effects.

    ``rate_effect`` is the click rate change within audiences, each weighted by its mean impression
    share. ``mix_effect`` comes from impressions shifting between audiences, including added and
    removed ones (Kitagawa, 1955). Only campaigns with impressions in both exports are returned.
    """
    measures = {
        f"{side}_{name}": f"in_{side} * {name}"
        for side in _SIDES
        for name in ("impressions", "clicks")
    }
    served_ads = _union_exports(prior, latest).filter("impressions > 0")
    prior_rate, latest_rate = (
        F.try_divide(f"{side}_clicks", f"{side}_impressions") for side in _SIDES
    )
    audiences = (
        group_by_campaign(served_ads, *AUDIENCE_COLUMNS)
        .agg(*sum_columns(**measures))
        .withColumn("rise", latest_rate - prior_rate)
    )

    def per_impression(side: str, measure_sql: str) -> Column:
        return F.expr(
            f"try_divide(coalesce(sum({measure_sql}), 0), sum({side}_impressions))"
        )

    rate_effect = (
        per_impression("prior", "rise * prior_impressions")
        + per_impression("latest", "rise * latest_impressions")
    ) / 2
    return (
        audiences.groupBy("campaign_id")
        .agg(
            per_impression("prior", "prior_clicks").alias("prior_rate"),
            per_impression("latest", "latest_clicks").alias("latest_rate"),
            rate_effect.alias("rate_effect"),
        )
        .filter("rate_effect IS NOT NULL")
        .withColumn("mix_effect", F.expr("latest_rate - prior_rate - rate_effect"))
    )


def export_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return the ads that a refresh from the latest export would add, remove or change."""
    return find_changed_ads(
        read_cleaned_export(spark, source, inputs.PRIOR_EXPORT, drop_empty=False),
        read_cleaned_export(spark, source, drop_empty=False),
    )


def audience_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure the drift in audience mix between the prior and latest exports."""
    return compute_audience_drift(
        read_cleaned_export(spark, source, inputs.PRIOR_EXPORT),
        read_cleaned_export(spark, source),
    )


def click_rate_changes(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each campaign's click rate change to audience click rates and audience mix."""
    return decompose_click_rate_change(
        read_cleaned_export(spark, source, inputs.PRIOR_EXPORT, drop_empty=False),
        read_cleaned_export(spark, source, drop_empty=False),
    )


def _union_exports(prior: DataFrame, latest: DataFrame) -> DataFrame:
    return prior.selectExpr(
        *LOG_COLUMNS, "1 AS in_prior", "0 AS in_latest"
    ).unionByName(latest.selectExpr(*LOG_COLUMNS, "0 AS in_prior", "1 AS in_latest"))


def _diff_by_sorting(df: DataFrame) -> DataFrame:
    """Return totals for changed ads by comparing each export's running count over sorted rows."""
    ad_window = Window.partitionBy("ad_id")
    # An ordered window defaults to a RANGE frame, so identical rows are counted together.
    ordered_window = ad_window.orderBy(
        *[name for name in LOG_COLUMNS if name != "ad_id"]
    )
    compared = df.withColumns(
        {
            "is_uneven": F.sum("in_prior").over(ordered_window)
            != F.sum("in_latest").over(ordered_window),
            "is_first": F.row_number().over(ordered_window) == 1,
        }
    )
    totals = {
        name: F.sum(F.expr(expr)).over(ad_window) for name, expr in _AD_TOTALS.items()
    }
    return (
        compared.withColumns(
            {"differs": F.bool_or("is_uneven").over(ad_window), **totals}
        )
        .filter("is_first AND differs")
        .select("ad_id", *totals)
    )


def _diff_by_counting(df: DataFrame) -> DataFrame:
    """Return totals for changed ads by counting each distinct row in both exports.

    Grouping by all log columns spreads a hot key across tasks.
    """
    row_counts = df.groupBy(*LOG_COLUMNS).agg(*sum_columns("in_prior", "in_latest"))
    return (
        row_counts.groupBy("ad_id")
        .agg(
            F.expr("any(in_prior != in_latest) AS differs"), *sum_columns(**_AD_TOTALS)
        )
        .filter("differs")
        .drop("differs")
    )
