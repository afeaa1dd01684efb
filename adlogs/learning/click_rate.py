"""Predict a new ad's click rate from its campaign and audience."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.learning.factors import FactorFit, filter_click_trials, with_rate
from adlogs.schema import AUDIENCE_COLUMNS
from adlogs.sources import inputs
from adlogs.sources.cleaned import read_cleaned_export, read_new_ads
from adlogs.sources.warehouse import Warehouse

CLICK_RATE_MODEL = "click_rate_model"
FEATURES = (*AUDIENCE_COLUMNS, "xyz_campaign_id")


def fit_click_rates(
    cleaned_df: DataFrame, prior_clicks: float = 50.0, sweeps: int = 2
) -> DataFrame:
    """Fit the base click rate and a factor for each age, gender, interest and campaign.

    A category needs about ``prior_clicks`` clicks for its own rate to weigh as much as the base.
    """
    fit = FactorFit(
        filter_click_trials(cleaned_df),
        AUDIENCE_COLUMNS,
        events="clicks",
        exposure="impressions",
    )
    for _ in range(sweeps):
        fit.sweep(prior_clicks)
    return fit.model().union(fit.residual_model("xyz_campaign_id", prior_clicks))


def with_predicted_rate(cleaned_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_rate``, between 0 and 1. Unseen categories leave the base rate unchanged."""
    scored_df = with_rate(cleaned_df, model_df, FEATURES, "predicted_rate")
    return scored_df.withColumn("predicted_rate", F.expr("least(predicted_rate, 1)"))


def predict_click_rate(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Train on the prior export and predict click rates for the new ads in the latest export.

    The model is published as a table and read back for scoring. Actual impressions and clicks are
    returned alongside the prediction for evaluation.
    """
    model_table = Warehouse.at(spark, root).table(CLICK_RATE_MODEL)
    training_df = read_cleaned_export(
        spark, source, inputs.PRIOR_EXPORT, drop_empty=False
    )
    model_table.replace(fit_click_rates(training_df))
    scored_df = with_predicted_rate(
        filter_click_trials(read_new_ads(spark, source)), model_table.read()
    )
    return scored_df.select("ad_id", "impressions", "clicks", "predicted_rate")
