"""Recover usable rows from an export that would fail the strict nightly refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.functions.audience import is_valid_age
from adlogs.operators.models import data_model
from adlogs.schema import AUDIENCE_COLUMNS, LOG_COLUMNS, MEASURES
from adlogs.sources.cleaned import read_cleaned_export

# Export measures are cumulative, so higher values are more recent. The other columns break ties.
_DEDUP_ORDER_COLUMNS = (
    *MEASURES,
    "xyz_campaign_id",
    "fb_campaign_id",
    *AUDIENCE_COLUMNS,
)


def deduplicate_by_ad(logs_df: DataFrame) -> DataFrame:
    """Keep the row with the highest measures per ad, with the original row count in ``copies``."""
    return (
        logs_df.filter("ad_id IS NOT NULL")
        .groupBy("ad_id")
        .agg(
            F.max(F.struct(*_DEDUP_ORDER_COLUMNS)).alias("best"),
            F.count("*").alias("copies"),
        )
        .select("ad_id", "best.*", "copies")
        .select(*LOG_COLUMNS, "copies")
    )


def build_flagged_data_model(logs_df: DataFrame) -> DataFrame:
    """Build the data model with ``age_readable``, false for rows that would fail the strict job."""
    return data_model(logs_df).withColumn("age_readable", is_valid_age(F.col("age")))


def dedupe_ads(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest export, cleaned and deduplicated by ad."""
    return deduplicate_by_ad(read_cleaned_export(spark, source, drop_empty=False))


def lenient_data_model(spark: SparkSession, source: str) -> DataFrame:
    """Build the data model directly from the latest export, flagging invalid ages."""
    return build_flagged_data_model(read_cleaned_export(spark, source))
