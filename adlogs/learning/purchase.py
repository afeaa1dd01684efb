"""Predict an ad's purchase probability from its traffic and its audience's conversion rate.

The audience is first encoded as a single feature, purchases per click. A logistic regression is
then fitted on the log-transformed rate and traffic metrics. Features are rounded to a grid and
weighted by row count, so the cost of each iteration does not grow with the input.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.learning.factors import MODEL_SCHEMA, FactorFit, with_rate
from adlogs.operators.frames import create_local_df
from adlogs.schema import AUDIENCE_COLUMNS
from adlogs.sources import inputs
from adlogs.sources.cleaned import read_cleaned_export, read_new_ads
from adlogs.sources.scratch import checkpoint
from adlogs.sources.warehouse import Warehouse

PURCHASE_MODEL = "purchase_model"

_PURCHASED = "approved_conversion > 0"
_FEATURES = {
    "log_impressions": "log1p(impressions)",
    "log_clicks": "log1p(clicks)",
    "log_spent": "log1p(spent)",
    "log_audience_rate": "log1p(1000 * audience_rate)",
}
_GRID_STEP = 0.2
_COEFFICIENT = "coefficient"


def fit_purchases(cleaned: DataFrame, prior_purchases: float = 30.0) -> DataFrame:
    """Fit the model and return its audience factors and regression coefficients as one table.

    A row's conversions are its label and never a feature.
    """
    fit = FactorFit(
        cleaned, AUDIENCE_COLUMNS, events="approved_conversion", exposure="clicks"
    )
    fit.sweep(prior_purchases)
    factors = fit.model()
    grid = _count_labels_by_grid_point(
        with_rate(cleaned, factors, AUDIENCE_COLUMNS, "audience_rate")
    )
    # With so few features, iteratively reweighted least squares needs a third of L-BFGS's passes.
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=1e-4, tol=1e-4
    ).fit(checkpoint(grid))
    weights = dict(zip(_FEATURES, regression.coefficients, strict=True))
    weights["intercept"] = regression.intercept
    coefficient_rows = [
        (_COEFFICIENT, name, float(weight)) for name, weight in weights.items()
    ]
    return factors.union(
        create_local_df(cleaned.sparkSession, coefficient_rows, MODEL_SCHEMA)
    )


def with_probability(cleaned: DataFrame, model: DataFrame) -> DataFrame:
    """Add each row's predicted purchase ``probability``."""
    coefficients = model.filter(F.col("feature") == _COEFFICIENT).select(
        "value", "factor"
    )
    weights = dict(coefficients.collect())
    log_odds = sum(
        weights[name] * F.expr(feature_sql) for name, feature_sql in _FEATURES.items()
    )
    return (
        with_rate(cleaned, model, AUDIENCE_COLUMNS, "audience_rate")
        .withColumn("probability", 1 / (1 + F.exp(-weights["intercept"] - log_odds)))
        .drop("audience_rate")
    )


def predict_purchase(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Predict purchase probability for the latest export's new ads, without using their outcomes.

    The model is fitted on the prior export, published as a table and read back for scoring.
    The actual ``purchased`` label is returned alongside each prediction for evaluation.
    """
    model_table = Warehouse.at(spark, root).table(PURCHASE_MODEL)
    model_table.replace(
        fit_purchases(read_cleaned_export(spark, source, inputs.PRIOR_EXPORT))
    )
    scored = with_probability(read_new_ads(spark, source), model_table.read())
    return scored.selectExpr("ad_id", f"{_PURCHASED} AS purchased", "probability")


def _count_labels_by_grid_point(df: DataFrame) -> DataFrame:
    """Round the features to the grid and count rows per label and grid point."""
    rounded_features = [
        F.expr(f"rint({feature_sql} / {_GRID_STEP}) * {_GRID_STEP} AS {name}")
        for name, feature_sql in _FEATURES.items()
    ]
    counts = df.groupBy(
        F.expr(f"double({_PURCHASED}) AS label"), *rounded_features
    ).count()
    # One dummy row per label keeps the fit well defined when the input is empty or constant.
    dummy_df = create_local_df(
        df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    return (
        counts.unionByName(dummy_df, allowMissingColumns=True)
        .fillna(0)
        .select(
            "label", "count", array_to_vector(F.array(*_FEATURES)).alias("features")
        )
    )
