"""Empirical Bayes smoothing of purchases per enquiry for small platform campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.learning.beta_binomial import fit_beta_prior
from adlogs.operators.frames import sum_columns
from adlogs.sources.cleaned import read_cleaned_export
from adlogs.sources.scratch import materialize


def smooth_approval_rates(cleaned_df: DataFrame) -> DataFrame:
    """Compute each platform campaign's posterior approval rate.

    The prior is fitted on all campaigns. Those with fewer enquiries shrink more towards its mean.
    """
    aggregations = sum_columns(
        enquiries="total_conversion",
        purchases="least(approved_conversion, total_conversion)",
    )
    totals_df = materialize(
        cleaned_df.filter("fb_campaign_id IS NOT NULL AND total_conversion > 0")
        .groupBy("fb_campaign_id")
        .agg(*aggregations)
    )
    alpha, beta = fit_beta_prior(totals_df, successes="purchases", trials="enquiries")
    return totals_df.withColumns(
        {"alpha": F.lit(alpha), "beta": F.lit(beta)}
    ).withColumn(
        "smoothed_rate", F.expr("(purchases + alpha) / (enquiries + alpha + beta)")
    )


def smoothed_approval_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return the smoothed approval rate of each platform campaign in the latest export."""
    return smooth_approval_rates(read_cleaned_export(spark, source, drop_empty=False))
