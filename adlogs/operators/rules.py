"""Evaluate declarative data quality rules and report their failures.

================  ===============================================================
test              counted as one failure
================  ===============================================================
not_null          a row with a null; NaN is not null
non_negative      a row below 0; null and NaN pass
min_value         a row strictly below ``min_value``; null and NaN pass
unique            a non-null value that occurs more than once
duplicate_key     a key that occurs more than once; nulls compare equal
accepted_values   a distinct non-null value that is not in ``accepted``
================  ===============================================================
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from adlogs.functions.logic import any_of, matching_labels
from adlogs.functions.text import quoted
from adlogs.operators.frames import union_all


@dataclass(frozen=True)
class Rule:
    """A data quality test with its target columns and optional argument."""

    test: str
    columns: tuple[str, ...] = ()
    min_value: float | None = None
    accepted: tuple[str | None, ...] | None = None

    def __str__(self) -> str:
        return f"{self.test}({', '.join(map(str, self.columns))})"


# Maps each row-level test to its failure predicate. Register new row-level tests here.
ROW_TESTS: dict[str, Callable[[Column, Rule], Column]] = {
    "not_null": lambda value, rule: value.isNull(),
    "non_negative": lambda value, rule: value < 0,
    "min_value": lambda value, rule: value < rule.min_value,
}
GROUP_TESTS = ("unique", "duplicate_key", "accepted_values")

_REQUIRED_TYPES = {
    "non_negative": NumericType,
    "min_value": NumericType,
    "accepted_values": StringType,
}


@dataclass(frozen=True)
class ValidationResult:
    """Failure counts for each rule in a suite."""

    failures: Mapping[Rule, int]

    @property
    def failed_rules(self) -> list[Rule]:
        """The rules with at least one failure."""
        return [rule for rule, failure_count in self.failures.items() if failure_count]

    @property
    def passed(self) -> bool:
        """Whether every rule passed. True for an empty suite."""
        return not self.failed_rules


def build_column_rules(
    tests_by_column: Mapping[str, Iterable[str | Rule]],
) -> tuple[Rule, ...]:
    """Build rules from a mapping of column names to test names or unbound rules."""
    return tuple(
        replace(Rule(test) if isinstance(test, str) else test, columns=(column,))
        for column, tests in tests_by_column.items()
        for test in tests
    )


def get_rule_error(rule: Rule, schema: StructType) -> str | None:
    """Return an error message if the rule is invalid for the schema, otherwise None."""
    if rule.test not in ROW_TESTS and rule.test not in GROUP_TESTS:
        return "unknown test"
    if not rule.columns or (len(rule.columns) > 1 and rule.test != "duplicate_key"):
        return "wrong number of columns"
    if any(name not in schema.names for name in rule.columns):
        return "unknown column"
    if not isinstance(
        schema[rule.columns[0]].dataType, _REQUIRED_TYPES.get(rule.test, DataType)
    ):
        return "the test does not suit the column's type"
    if rule.test == "min_value" and (
        rule.min_value is None or math.isnan(rule.min_value)
    ):
        return "min_value is missing"
    if rule.test == "accepted_values" and rule.accepted is None:
        return "the accepted values are missing"
    return None


def evaluate_rules(table: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Evaluate all rules in a single query, without stopping at the first failure.

    Row-level tests share one scan. Group-level tests on the same columns share one aggregation.
    """
    rules = list(dict.fromkeys(rules))
    for rule in rules:
        if error := get_rule_error(rule, table.schema):
            raise ValueError(f"{rule}: {error}")
    aggs_by_keys: dict[tuple[str, ...], list[Column]] = defaultdict(list)
    for index, rule in enumerate(rules):
        keys = () if rule.test in ROW_TESTS else tuple(sorted(set(rule.columns)))
        failure_count = F.count_if(
            _group_violates_rule(rule) if keys else _row_violates_rule(rule)
        )
        aggs_by_keys[keys].append(F.create_map(F.lit(index), failure_count))
    count_dfs = [
        (_count_by_keys(table, keys) if keys else table).select(
            F.map_concat(*aggs).alias("failed")
        )
        for keys, aggs in aggs_by_keys.items()
    ]
    failure_counts = (
        dict(union_all(count_dfs).select(F.explode("failed")).collect())
        if count_dfs
        else {}
    )
    return ValidationResult(
        {rule: failure_counts[index] for index, rule in enumerate(rules)}
    )


def get_rule_failures(table: DataFrame, rule: Rule) -> DataFrame:
    """Return the failing rows for a row-level test, or else the failing keys with ``row_count``."""
    if rule.test in ROW_TESTS:
        return table.filter(_row_violates_rule(rule))
    return _count_by_keys(table, dict.fromkeys(rule.columns)).filter(
        _group_violates_rule(rule)
    )


def get_failing_rows(table: DataFrame, rules: Iterable[Rule], test: str) -> DataFrame:
    """Return rows violating the rules for a row-level test, once per failing column, in one scan."""
    violations = {
        rule.columns[0]: _row_violates_rule(rule) for rule in rules if rule.test == test
    }
    return table.filter(any_of(violations.values())).select(
        F.explode(matching_labels(violations)).alias("column_name"), "*"
    )


def _row_violates_rule(rule: Rule) -> Column:
    return ROW_TESTS[rule.test](F.col(quoted(rule.columns[0])), rule)


def _count_by_keys(table: DataFrame, keys: Iterable[str]) -> DataFrame:
    return table.groupBy(*map(quoted, keys)).agg(F.count("*").alias("row_count"))


def _group_violates_rule(rule: Rule) -> Column:
    value = F.col(quoted(rule.columns[0]))
    is_duplicate = F.col("row_count") > 1
    if rule.test == "duplicate_key":
        return is_duplicate
    if rule.test == "unique":
        return value.isNotNull() & is_duplicate
    return value.isNotNull() & ~value.isin(
        [item for item in rule.accepted if item is not None]
    )
