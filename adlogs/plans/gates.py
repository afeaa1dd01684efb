"""Quality gates for the nightly refresh. Each gate is read-only and evaluates all of its rules."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adlogs.operators import models
from adlogs.operators.frames import create_local_df
from adlogs.operators.rules import (
    Rule,
    ValidationResult,
    evaluate_rules,
    build_column_rules,
)
from adlogs.schema import ACCEPTED_GENDERS, ID_COLUMNS
from adlogs.sources import inputs
from adlogs.sources.warehouse import CAMPAIGN_METRICS, DAILY_AD_LOGS, STAGING, Warehouse

log = logging.getLogger(__name__)

STAGING_CHECKS = (
    Rule("not_null", ("ad_id",)),
    Rule("not_null", ("impressions",)),
    Rule("not_null", ("clicks",)),
    Rule("duplicate_key", ID_COLUMNS),
    Rule("min_value", ("impressions",), min_value=0),
    Rule("min_value", ("clicks",), min_value=0),
    Rule("min_value", ("spent",), min_value=0),
)

DAILY_LOG_TESTS = build_column_rules(
    {
        "ad_id": ["not_null", "unique"],
        "xyz_campaign_id": ["not_null"],
        "fb_campaign_id": ["not_null"],
        "age": ["not_null"],
        "gender": ["not_null", Rule("accepted_values", accepted=ACCEPTED_GENDERS)],
        "interest": ["not_null"],
        "impressions": ["not_null", "non_negative"],
        "clicks": ["not_null", "non_negative"],
        "spent": ["not_null", "non_negative"],
        "total_conversion": ["non_negative"],
        "approved_conversion": ["not_null", "non_negative"],
    }
)

CAMPAIGN_METRICS_TESTS: tuple[Rule, ...] = ()

# Maps rule test names to the check names used in the staging report.
_CHECK_NAMES = {"not_null": "null_values", "duplicate_key": "duplicate_keys"}


def run_quality_gate(df: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Validate a DataFrame against ``rules`` and log the result of each rule."""
    result = evaluate_rules(df, rules)
    for rule, failure_count in result.failures.items():
        log.log(
            logging.WARNING if failure_count else logging.INFO,
            "%s: %d failures",
            rule,
            failure_count,
        )
    log.info("%d of %d rules failed", len(result.failed_rules), len(result.failures))
    return result


def check_staging(
    warehouse: Warehouse, rules: Sequence[Rule] = STAGING_CHECKS
) -> ValidationResult:
    """Check staging for nulls, duplicate keys and negative measures (the first quality gate)."""
    return run_quality_gate(warehouse.read(STAGING), rules)


def check_daily_logs(
    warehouse: Warehouse, rules: Sequence[Rule] = DAILY_LOG_TESTS
) -> ValidationResult:
    """Run the column tests on the daily log model (the second quality gate)."""
    return run_quality_gate(warehouse.read(DAILY_AD_LOGS), rules)


def check_campaign_metrics(
    warehouse: Warehouse, rules: Sequence[Rule] = CAMPAIGN_METRICS_TESTS
) -> ValidationResult:
    """Run the campaign metrics tests (the final quality gate). None are defined yet."""
    return run_quality_gate(warehouse.read(CAMPAIGN_METRICS), rules)


def staging_quality_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run the staging checks on the source's staging table and return one row per check."""
    result = run_quality_gate(
        inputs.read(spark, source, inputs.STAGING), STAGING_CHECKS
    )
    return _build_check_report(spark, result, "check_name").replace(
        _CHECK_NAMES, subset="check_name"
    )


def daily_log_test_results(spark: SparkSession, source: str) -> DataFrame:
    """Test the daily logs built from the source's staging table and return one row per test."""
    logs = models.daily_ad_logs(inputs.read(spark, source, inputs.STAGING))
    return _build_check_report(
        spark, run_quality_gate(logs, DAILY_LOG_TESTS), "test_name"
    )


def _build_check_report(
    spark: SparkSession, result: ValidationResult, name_column: str
) -> DataFrame:
    rows = [
        (rule.test, ",".join(rule.columns), failure_count, failure_count == 0)
        for rule, failure_count in result.failures.items()
    ]
    ddl = f"{name_column} string, column_name string, failed bigint, passed boolean"
    return create_local_df(spark, rows, ddl)
