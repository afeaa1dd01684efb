"""Test data quality rules and rule suites."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from adlogs.operators.frames import create_local_df
from adlogs.operators.rules import ROW_TESTS, Rule, evaluate_rules, get_rule_failures
from adlogs.plans.gates import DAILY_LOG_TESTS, STAGING_CHECKS
from adlogs.quality.declared_rules import declared_rule_suite, run_declared_rules
from tests.rows import staging, values

NAN = float("nan")
RULE_DDL = (
    "rule_id bigint, test_name string, column_names array<string>,"
    " min_value double, accepted array<string>"
)


@pytest.fixture
def table(spark):
    return staging(
        spark,
        {"ad_id": 1, "spent": -1.0, "gender": "o"},
        {"ad_id": 1, "spent": -0.0, "gender": "o"},
        {"ad_id": 1, "spent": NAN, "gender": "M"},
        {"ad_id": None, "spent": None, "gender": None},
        {"ad_id": None, "spent": 2.0, "gender": "f"},
    )


def test_failure_counts_per_rule_type(table):
    expected = {
        Rule("not_null", ("spent",)): 1,
        Rule("non_negative", ("spent",)): 1,
        Rule("min_value", ("spent",), min_value=2): 2,
        Rule("unique", ("ad_id",)): 1,
        Rule("duplicate_key", ("ad_id", "age")): 2,
        Rule("accepted_values", ("gender",), accepted=("m", "f", None)): 2,
        Rule("accepted_values", ("gender",), accepted=()): 3,
        Rule("not_null", ("age",)): 0,
    }
    result = evaluate_rules(table, list(expected))
    assert result.failures == expected
    assert not result.passed
    assert {
        rule: get_rule_failures(table, rule).count() for rule in expected
    } == expected


def test_validation_passes_for_empty_table_or_empty_suite(spark, table):
    assert (len(STAGING_CHECKS), len(DAILY_LOG_TESTS)) == (7, 17)
    assert evaluate_rules(staging(spark), STAGING_CHECKS + DAILY_LOG_TESTS).passed
    assert evaluate_rules(table, []).passed


def test_custom_row_test_can_be_registered(table, monkeypatch):
    monkeypatch.setitem(ROW_TESTS, "not_zero", lambda value, rule: value == 0)
    rule = Rule("not_zero", ("spent",))
    assert evaluate_rules(table, [rule]).failures == {rule: 1}


def test_invalid_rule_defined_in_code_raises(table):
    with pytest.raises(ValueError, match="unknown column"):
        evaluate_rules(table, [Rule("not_null", ("Gender",))])


def test_invalid_declared_rules_are_reported_and_valid_rules_still_run(spark, table):
    invalid_rules = [
        ("not_empty", ["age"], None, None),
        ("not_null", ["Age"], None, None),
        ("not_null", [None], None, None),
        ("not_null", None, None, None),
        ("duplicate_key", [], None, None),
        ("unique", ["ad_id", "age"], None, None),
        ("min_value", ["spent"], None, None),
        ("min_value", ["spent"], NAN, None),
        ("non_negative", ["interest"], None, None),
        ("accepted_values", ["gender"], None, None),
        ("accepted_values", ["clicks"], None, ["10"]),
    ]
    valid_rules = [
        ("not_null", ["age"], NAN, ["ignored"]),
        ("duplicate_key", ["ad_id", "ad_id"], None, None),
        ("duplicate_key", ["ad_id", "ad_id"], None, None),
    ]
    rules = [
        (rule_id, *rule) for rule_id, rule in enumerate(invalid_rules + valid_rules)
    ]
    results = run_declared_rules(
        table, create_local_df(spark, rules, RULE_DDL)
    ).orderBy("rule_id")
    expected = [("error", None)] * len(invalid_rules) + [
        ("pass", 0),
        ("fail", 2),
        ("fail", 2),
    ]
    assert values(results, "status", "failed") == expected


def test_declared_suite_scales_to_many_rules(spark, table):
    rules = [(i, "min_value", ["spent"], i % 5 - 1.0, None) for i in range(10_001)]
    results = run_declared_rules(
        table, create_local_df(spark, rules, RULE_DDL)
    ).orderBy("rule_id")
    assert values(results, "failed") == [0, 1, 2, 2, 3] * 2000 + [0]


def reference_violation_count(rows: list[dict], rule: dict) -> int:
    keys = [tuple(row[column] for column in rule["column_names"]) for row in rows]
    non_null = [key[0] for key in keys if key[0] is not None]
    match rule["test_name"]:
        case "not_null":
            return len(keys) - len(non_null)
        case "non_negative":
            return sum(value < 0 for value in non_null)
        case "min_value":
            return sum(value < rule["min_value"] for value in non_null)
        case "accepted_values":
            return len(set(non_null) - set(rule["accepted"]))
    key_counts = Counter(map(repr, non_null if rule["test_name"] == "unique" else keys))
    return sum(count > 1 for count in key_counts.values())


def test_declared_suite_matches_reference_implementation(spark, small_source):
    rows = pq.read_table(f"{small_source}/ad_staging.parquet").to_pylist()
    rules = pq.read_table(f"{small_source}/check_rules.parquet").to_pylist()
    results = {
        row.rule_id: row for row in declared_rule_suite(spark, small_source).collect()
    }
    valid_rules = [rule for rule in rules if results[rule["rule_id"]].status != "error"]
    assert len(valid_rules) == len(rules) - 6
    for rule in valid_rules:
        assert results[rule["rule_id"]].failed == reference_violation_count(
            rows, rule
        ), rule
