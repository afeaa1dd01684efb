"""Data dictionary with each column's description, validation rules and completeness."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.descriptions import with_column_comments
from adlogs.functions.numbers import missing_sql
from adlogs.operators import models
from adlogs.operators.frames import create_local_df, union_all
from adlogs.plans import gates
from adlogs.sources import inputs
from adlogs.sources.warehouse import (
    CAMPAIGN_DAILY_METRICS,
    CAMPAIGN_METRICS,
    DAILY_AD_LOGS,
    DATA_MODEL,
    STAGING,
)

_RULES_BY_TABLE = {
    STAGING: gates.STAGING_CHECKS,
    DAILY_AD_LOGS: gates.DAILY_LOG_TESTS,
    CAMPAIGN_METRICS: gates.CAMPAIGN_METRICS_TESTS,
}
_ENTRY_SCHEMA = """table_name string, position int, column_name string, data_type string,
            description string, tests array<string>"""


def build_data_dictionary(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per column of the given tables. ``missing`` counts null and NaN values.

    Descriptions come from the column comments. Each table is scanned once.
    """
    entries = [
        (
            name,
            position,
            field.name,
            field.dataType.simpleString(),
            field.metadata.get("comment"),
            [
                rule.test
                for rule in _RULES_BY_TABLE.get(name, ())
                if field.name in rule.columns
            ],
        )
        for name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    counts = union_all(_count_missing_values(name, df) for name, df in tables.items())
    return create_local_df(spark, entries, _ENTRY_SCHEMA).join(
        counts, ["table_name", "position"]
    )


def data_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Build the data dictionary for the source's staging table and its four downstream models."""
    staging = inputs.read(spark, source, inputs.STAGING)
    logs = models.daily_ad_logs(staging)
    model = models.data_model(staging)
    tables = {
        STAGING: staging,
        DAILY_AD_LOGS: logs,
        CAMPAIGN_DAILY_METRICS: models.campaign_daily_metrics(logs),
        DATA_MODEL: model,
        CAMPAIGN_METRICS: models.campaign_metrics(model),
    }
    return build_data_dictionary(
        spark, {name: with_column_comments(name, df) for name, df in tables.items()}
    )


def _count_missing_values(table_name: str, df: DataFrame) -> DataFrame:
    counts_sql = ", ".join(f"count_if({missing_sql(field)})" for field in df.schema)
    return (
        df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS counts")
        .selectExpr("row_count", "posexplode(counts) AS (position, missing)")
        .withColumns(
            {"table_name": F.lit(table_name), "position": F.col("position") + 1}
        )
    )
