"""Load a typed export into the staging table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adlogs.descriptions import with_column_comments
from adlogs.operators.cleaning import clean_logs, rejected_rows
from adlogs.schema import EXPORT_SCHEMA
from adlogs.sources import inputs
from adlogs.sources.warehouse import STAGING, Warehouse

log = logging.getLogger(__name__)

REJECTED_ROWS = "rejected_rows"

# Writes cleaned rows to a warehouse's staging table and returns the number of rows written.
StagingWriter = Callable[[DataFrame, Warehouse], int]


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load: rows read, and rows written after cleaning."""

    read: int
    written: int


def replace_staging(cleaned: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the staging table with all cleaned rows."""
    return warehouse.table(STAGING).replace(with_column_comments(STAGING, cleaned))


def load_logs(
    logs: DataFrame, warehouse: Warehouse, stage: StagingWriter = replace_staging
) -> LoadCounts:
    """Clean the logs and overwrite staging, collecting row counts without an extra scan."""
    observation = Observation()
    rows_written = stage(
        clean_logs(logs.observe(observation, F.count("*").alias("rows"))), warehouse
    )
    counts = LoadCounts(observation.get["rows"], rows_written)
    log.info(
        "read %d rows, wrote %d to staging after cleaning", counts.read, counts.written
    )
    return counts


def create_empty_staging(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the staging schema, used as the result of an aborted job."""
    return clean_logs(spark.createDataFrame([], EXPORT_SCHEMA).limit(0))


def clean_ad_logs(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Clean the latest export, load it into staging and return the staging table."""
    warehouse = Warehouse.at(spark, root)
    load_logs(inputs.read(spark, source, inputs.LATEST_EXPORT), warehouse)
    return warehouse.read(STAGING)


def cleaning_rejected_rows(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Write the rows dropped by cleaning to a quarantine table with their rejection reasons."""
    quarantine = Warehouse.at(spark, root).table(REJECTED_ROWS)
    quarantine.replace(rejected_rows(inputs.read(spark, source, inputs.LATEST_EXPORT)))
    return quarantine.read()
