"""Response curves that model enquiries as a function of ad spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.grouping import group_by_campaign
from adlogs.sources.cleaned import read_cleaned_export


def fit_response_curves(cleaned: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a least-squares regression of ln(1 + enquiries) on ln(spent) for each campaign.

    A slope below 1 means diminishing returns. Each fit uses moments that are partially aggregated
    before the shuffle, so all campaigns are fitted in one aggregation.
    """
    points = cleaned.filter("xyz_campaign_id IS NOT NULL AND spent > 0").selectExpr(
        "xyz_campaign_id", "spent", "ln(spent) AS x", "log1p(total_conversion) AS y"
    )
    is_constant_y = "min(y) = max(y)"
    return (
        group_by_campaign(points)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"if({is_constant_y}, 0, regr_slope(y, x)) AS slope"),
            F.expr(f"if({is_constant_y}, min(y), regr_intercept(y, x)) AS intercept"),
            F.expr(f"if({is_constant_y}, NULL, regr_r2(y, x)) AS r_squared"),
            F.expr("min(spent) < max(spent) AS spend_varies"),
        )
        .filter(f"spend_varies AND row_count >= {min_rows}")
        .drop("spend_varies")
    )


def spend_response_curves(spark: SparkSession, source: str) -> DataFrame:
    """Fit a spend response curve for each campaign that has enough paid ads."""
    return fit_response_curves(read_cleaned_export(spark, source, drop_empty=False))
