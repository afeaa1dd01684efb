"""Ratio expressions, which differ in how they handle zero denominators and missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_ratio(numerator: str, denominator: str) -> Column:
    """Return a row-level ratio, or 0 if the denominator is 0 or either value is null or NaN."""
    return F.nanvl(
        F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0)), F.lit(0.0)
    )


def total_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two sums if the denominator is positive, otherwise 0."""
    quotient = F.try_divide(F.col(numerator).cast("double"), denominator)
    return F.when(F.col(denominator) > 0, quotient).otherwise(0.0)


def click_through_rate(clicks: str, impressions: str) -> Column:
    """Return clicks per impression to four decimal places, or null if there are no impressions.

    The quotient is a decimal of scale 9, so that 3/20000 rounds to 0.0002. The nearest double is
    just below the midpoint and would round down.
    """
    quotient = F.try_divide(F.col(clicks).cast("decimal(38,9)"), impressions)
    return F.round(F.round(quotient, 9), 4).cast("double")
