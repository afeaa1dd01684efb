"""Main effects of age, gender and interest on the click rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.learning.factors import FactorFit, filter_click_trials
from adlogs.schema import AUDIENCE_COLUMNS
from adlogs.sources.cleaned import read_cleaned_export


def fit_click_effects(cleaned_df: DataFrame) -> DataFrame:
    """Fit three multiplicative click rate factors and the expected clicks for each audience.

    Raw rates are confounded, since ads pair some interests with some ages. The factors reproduce
    the marginal clicks of every age, gender and interest to within 0.1% or half a click. The age
    factor includes the base rate; the other two are relative multipliers around 1.
    """
    fit = FactorFit(
        filter_click_trials(cleaned_df),
        AUDIENCE_COLUMNS,
        events="clicks",
        exposure="impressions",
    )
    fit.converge(share=0.0009, events=0.45)
    return fit.cells.withColumns(
        {
            "expected_clicks": fit.expected_events(),
            "age_factor": F.col("age_factor") * fit.base_rate,
        }
    )


def audience_click_effects(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the click rate effect of each age, gender and interest in the latest export."""
    return fit_click_effects(read_cleaned_export(spark, source, drop_empty=False))
