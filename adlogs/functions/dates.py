"""Date helpers that are independent of the session time zone."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return F.trunc(date_col, "week")


def report_date_window(start: int, end: int, *keys: str) -> WindowSpec:
    """Build a range window from ``start`` to ``end`` days relative to each row's ``report_date``.

    Intended for DataFrames with one row per key and day, so the date range bounds partition size.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(start, end)
    )
