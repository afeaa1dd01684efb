"""Publish from an export that would fail the quality gates by quarantining its invalid rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.errors import DataError
from adlogs.functions.audience import is_valid_age
from adlogs.functions.logic import any_of, matching_labels
from adlogs.operators.joins import broadcast_if_small
from adlogs.operators.models import daily_ad_logs, with_report_labels
from adlogs.operators.rules import Rule, get_rule_failures
from adlogs.plans.gates import DAILY_LOG_TESTS, STAGING_CHECKS, run_quality_gate
from adlogs.plans.models import publish_campaign_metrics
from adlogs.plans.staging import replace_staging
from adlogs.schema import ACCEPTED_GENDERS
from adlogs.sources.cleaned import read_cleaned_export
from adlogs.sources.warehouse import CAMPAIGN_METRICS, STAGING, Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "quarantined_rows"

_GATE_RULES = STAGING_CHECKS + DAILY_LOG_TESTS
_NOT_NULL_COLUMNS = [rule.columns[0] for rule in _GATE_RULES if rule.test == "not_null"]


def split_valid_and_invalid(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass every downstream check, and the rest with all failure ``reasons``."""
    duplicate_ids_df = get_rule_failures(cleaned, Rule("unique", ("ad_id",)))
    flagged_df = cleaned.join(
        broadcast_if_small(duplicate_ids_df.selectExpr("ad_id", "true AS _repeated")),
        "ad_id",
        "left",
    )
    failure_conditions = {
        **{f"null_{name}": F.isnull(name) for name in _NOT_NULL_COLUMNS},
        "unaccepted_gender": ~F.col("gender").isin(*ACCEPTED_GENDERS),
        "unreadable_age": ~is_valid_age(F.col("age")),
        "repeated_ad_id": F.isnotnull("_repeated"),
    }
    is_invalid = any_of(failure_conditions.values())
    invalid_df = flagged_df.filter(is_invalid).withColumn(
        "reasons", matching_labels(failure_conditions)
    )
    return flagged_df.filter(~is_invalid).drop("_repeated"), invalid_df.drop(
        "_repeated"
    )


def stage_with_quarantine(cleaned: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite quarantine with invalid rows and staging with valid rows (a ``StagingWriter``)."""
    valid_df, invalid_df = split_valid_and_invalid(cleaned)
    rows_quarantined = warehouse.table(QUARANTINE).replace(invalid_df)
    log.info("set %d rows aside in %s", rows_quarantined, QUARANTINE)
    return replace_staging(valid_df, warehouse)


def publish_with_quarantine(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish and return campaign metrics from the latest export, excluding invalid rows.

    This is a fast path for reporting when an export fails validation. The remaining rows must pass
    both quality gates, but the intermediate models are not rebuilt. Use
    ``adlogs refresh --salvage`` to rebuild them.
    """
    warehouse = Warehouse.at(spark, root)
    stage_with_quarantine(read_cleaned_export(spark, source), warehouse)
    logs = daily_ad_logs(warehouse.read(STAGING))
    if failed_rules := run_quality_gate(logs, _GATE_RULES).failed_rules:
        raise DataError(
            f"the remaining rows still fail {', '.join(map(str, failed_rules))}"
        )
    publish_campaign_metrics(warehouse, with_report_labels(logs))
    return warehouse.read(CAMPAIGN_METRICS)
