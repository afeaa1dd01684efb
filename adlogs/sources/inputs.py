"""Named inputs in a source directory, each a Parquet file or directory called ``<name>.parquet``.

A published staging table can also be used as a source; see ``staging_as_source``.
"""

from pyspark.sql import DataFrame, SparkSession

from adlogs.errors import TableNotFoundError
from adlogs.schema import (
    EXPORT_FILE_SCHEMA,
    EXPORT_LINE_SCHEMA,
    FEED_SCHEMA,
    RULE_SCHEMA,
)
from adlogs.sources.tables import Table

LATEST_EXPORT = "ad_logs"
PRIOR_EXPORT = "ad_logs_prior"
STAGING = "ad_staging"
FEED = "ad_reports"
EXPORT_FILES = "export_files"
EXPORT_LINES = "export_lines"
RULES = "check_rules"

# Exports and staging may have extra columns, so their schemas are inferred from their files.
SCHEMAS = {
    FEED: FEED_SCHEMA,
    EXPORT_FILES: EXPORT_FILE_SCHEMA,
    EXPORT_LINES: EXPORT_LINE_SCHEMA,
    RULES: RULE_SCHEMA,
}

_STAGING_SOURCE_PREFIX = "staging:"


def staging_as_source(table_location: str) -> str:
    """Return a source backed by a published staging table.

    Its current version serves as staging and the latest export, and its previous version as the
    prior export. This lets queries run against the data the nightly refresh has just loaded.
    """
    return f"{_STAGING_SOURCE_PREFIX}{table_location}"


def location(source: str, name: str) -> str:
    """Return the path of a named input in the source."""
    if not source.startswith(_STAGING_SOURCE_PREFIX):
        return f"{source.rstrip('/')}/{name}.parquet"
    if name not in (STAGING, LATEST_EXPORT, PRIOR_EXPORT):
        raise TableNotFoundError(
            f"{name} needs a source folder; staging cannot stand in for it"
        )
    return source.removeprefix(_STAGING_SOURCE_PREFIX)


def read(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a named input from the source."""
    if source.startswith(_STAGING_SOURCE_PREFIX):
        table = Table(spark, location(source, name))
        return table.read_previous() if name == PRIOR_EXPORT else table.read()
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(location(source, name))
