"""Publish the models. Each job fully overwrites its table and stores the column descriptions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from adlogs.descriptions import with_column_comments
from adlogs.errors import DataError
from adlogs.operators import models
from adlogs.sources import inputs
from adlogs.sources.warehouse import (
    CAMPAIGN_DAILY_METRICS,
    CAMPAIGN_METRICS,
    DAILY_AD_LOGS,
    DATA_MODEL,
    STAGING,
    Warehouse,
)

log = logging.getLogger(__name__)


class InvalidAgeError(DataError):
    """Raised when staging contains an age that is not a number, a range or a missing value."""


def publish_daily_ad_logs(warehouse: Warehouse) -> int:
    """Rebuild the daily log model from staging and return its row count."""
    return _publish(
        warehouse, DAILY_AD_LOGS, models.daily_ad_logs(warehouse.read(STAGING))
    )


def publish_campaign_daily_metrics(
    warehouse: Warehouse, logs: DataFrame | None = None
) -> int:
    """Rebuild the per-campaign model from ``logs``, defaulting to the published daily logs."""
    metrics = models.campaign_daily_metrics(
        warehouse.read(DAILY_AD_LOGS) if logs is None else logs
    )
    return _publish(warehouse, CAMPAIGN_DAILY_METRICS, metrics)


def publish_staging_models(warehouse: Warehouse) -> None:
    """Rebuild the daily log model and the downstream per-campaign model."""
    publish_daily_ad_logs(warehouse)
    publish_campaign_daily_metrics(warehouse)


def publish_data_model(warehouse: Warehouse) -> int:
    """Rebuild the data model and return its row count, which equals the staging row count.

    The age column is validated first, at a fraction of the cost of the write. Any invalid age
    raises ``InvalidAgeError`` and leaves the published table unchanged.
    """
    staging_df = warehouse.read(STAGING)
    invalid_count, most_common_age = (
        models.find_invalid_ages(staging_df)
        .selectExpr("sum(row_count)", "max_by(age, row_count)")
        .first()
    )
    if invalid_count:
        raise InvalidAgeError(
            f"{invalid_count} rows have an unreadable age, such as {most_common_age!r}"
        )
    return _publish(warehouse, DATA_MODEL, models.data_model(staging_df))


def publish_campaign_metrics(
    warehouse: Warehouse, model: DataFrame | None = None
) -> int:
    """Rebuild the reporting model from ``model``, defaulting to the published data model."""
    metrics = models.campaign_metrics(
        warehouse.read(DATA_MODEL) if model is None else model
    )
    return _publish(warehouse, CAMPAIGN_METRICS, metrics)


def create_warehouse_from_staging(
    spark: SparkSession, source: str, root: str | None
) -> Warehouse:
    """Create a warehouse that uses the staging table in the source directory."""
    return Warehouse.at(
        spark, root, **{STAGING: inputs.location(source, inputs.STAGING)}
    )


def build_daily_ad_logs(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish and return the daily log model built from the source's staging table."""
    warehouse = create_warehouse_from_staging(spark, source, root)
    publish_daily_ad_logs(warehouse)
    return warehouse.read(DAILY_AD_LOGS)


def build_campaign_daily_metrics(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish and return the distinct ad count, totals and click-through rate per campaign."""
    warehouse = create_warehouse_from_staging(spark, source, root)
    publish_campaign_daily_metrics(
        warehouse, models.daily_ad_logs(warehouse.read(STAGING))
    )
    return warehouse.read(CAMPAIGN_DAILY_METRICS)


def build_data_model(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish and return the data model, or return an empty DataFrame if any age is invalid."""
    warehouse = create_warehouse_from_staging(spark, source, root)
    try:
        publish_data_model(warehouse)
    except InvalidAgeError as error:
        log.error("the data model was not rebuilt: %s", error)
        return models.data_model(warehouse.read(STAGING)).filter("false")
    return warehouse.read(DATA_MODEL)


def build_campaign_metrics(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish and return totals and rates per campaign, platform campaign and audience."""
    warehouse = create_warehouse_from_staging(spark, source, root)
    publish_campaign_metrics(
        warehouse, models.with_report_labels(warehouse.read(STAGING))
    )
    return warehouse.read(CAMPAIGN_METRICS)


def _publish(warehouse: Warehouse, table_name: str, df: DataFrame) -> int:
    rows_written = warehouse.table(table_name).replace(
        with_column_comments(table_name, df)
    )
    log.info("published %s with %d rows", table_name, rows_written)
    return rows_written
