"""SCD Type 2 history of each ad's campaigns and audience, which a full refresh does not retain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogs.operators.ad_days import standing_records
from adlogs.schema import TARGETING_COLUMNS
from adlogs.sources.cleaned import read_cleaned_feed
from adlogs.sources.warehouse import Warehouse

TARGETING_HISTORY = "targeting_history"


def build_targeting_history(records: DataFrame) -> DataFrame:
    """Return one row per version of an ad's targeting, valid until the next version starts.

    The window functions share one shuffle. Their input has one row per ad and day, so the size of
    each window partition is bounded by the number of days.
    """
    ad_window = Window.partitionBy("ad_id").orderBy("report_date")
    targeting = F.struct(*TARGETING_COLUMNS)
    return (
        standing_records(records, TARGETING_COLUMNS)
        .withColumn("unchanged", targeting.eqNullSafe(F.lag(targeting).over(ad_window)))
        .filter("NOT unchanged")
        .select(
            "ad_id",
            F.row_number().over(ad_window).alias("version"),
            *TARGETING_COLUMNS,
            F.col("report_date").alias("valid_from"),
            F.lead("report_date").over(ad_window).alias("valid_to"),
        )
    )


def ad_targeting_history(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish and return the targeting history of every ad in the feed."""
    history_table = Warehouse.at(spark, root).table(TARGETING_HISTORY)
    history_table.replace(build_targeting_history(read_cleaned_feed(spark, source)))
    return history_table.read()
