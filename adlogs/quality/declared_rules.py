"""Run user-defined validation rules from a table. An invalid rule must not block the others."""

import itertools
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from adlogs.operators.frames import create_local_df
from adlogs.operators.rules import Rule, evaluate_rules, get_rule_error
from adlogs.sources import inputs

log = logging.getLogger(__name__)

# Keeps each query small enough to plan quickly.
RULES_PER_QUERY = 250


def run_declared_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the ``status`` (pass, fail or error) and failure count of each declared rule.

    ``rules_df`` has ``rule_id``, ``test_name``, ``column_names``, ``min_value`` and ``accepted``.
    Rules are evaluated in batches, so there is no limit on their number.
    """
    batches = itertools.batched(rules_df.toLocalIterator(), RULES_PER_QUERY)
    results = (result for batch in batches for result in _run_batch(df, batch))
    return create_local_df(
        df.sparkSession, results, "rule_id bigint, status string, failed bigint"
    )


def declared_rule_suite(spark: SparkSession, source: str) -> DataFrame:
    """Validate the source's staging table against its rules table."""
    return run_declared_rules(
        inputs.read(spark, source, inputs.STAGING),
        inputs.read(spark, source, inputs.RULES),
    )


def _run_batch(df: DataFrame, rule_rows: Iterable[Row]) -> list[tuple]:
    valid_rules, results = {}, []
    for row in rule_rows:
        rule = _parse_rule(row)
        if error := get_rule_error(rule, df.schema):
            log.warning("rule %s, %s: %s", row.rule_id, rule, error)
            results.append((row.rule_id, "error", None))
        else:
            valid_rules[row.rule_id] = rule
    failures = evaluate_rules(df, list(valid_rules.values())).failures
    for rule_id, rule in valid_rules.items():
        results.append((rule_id, "fail" if failures[rule] else "pass", failures[rule]))
    return results


def _parse_rule(row: Row) -> Rule:
    accepted = None if row.accepted is None else tuple(row.accepted)
    return Rule(row.test_name, tuple(row.column_names or ()), row.min_value, accepted)
