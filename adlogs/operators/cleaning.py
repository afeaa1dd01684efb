"""Clean raw log rows for staging. All steps are narrow transformations, so none shuffles."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from adlogs.errors import DataError
from adlogs.functions.logic import matching_labels
from adlogs.functions.numbers import all_missing, is_floating, missing_sql
from adlogs.functions.text import normalise_column_name, strip
from adlogs.schema import MEASURES, UNKNOWN_INTEREST, UNKNOWN_TEXT

log = logging.getLogger(__name__)


def clean_logs(
    logs: DataFrame, unknown_text: str | None = UNKNOWN_TEXT, drop_empty: bool = True
) -> DataFrame:
    """Normalise column names, drop empty and negative rows, and fill and standardise values.

    Extra columns, duplicate rows and duplicate keys are preserved. Missing log columns are
    skipped. With ``unknown_text=None`` a missing age or gender stays null.

    Detecting empty rows requires reading every column. Analyses that already ignore rows without
    IDs or measures can pass ``drop_empty=False`` to allow column pruning.
    """
    logs = normalise_columns(logs)
    for name in MEASURES:
        if name not in logs.columns:
            log.warning("the logs have no %s column, so it is not cleaned", name)
    if drop_empty:
        logs = drop_empty_rows(logs)
    return clean_values(drop_negative_rows(logs), unknown_text)


def normalise_columns(logs: DataFrame) -> DataFrame:
    """Rename columns to their canonical names, raising ``DataError`` if any collide."""
    names = [normalise_column_name(name) for name in logs.columns]
    name_counts = Counter(names)
    collisions = [
        old
        for old, new in zip(logs.columns, names, strict=True)
        if name_counts[new] > 1
    ]
    if collisions:
        raise DataError(f"column names are equal once normalised: {collisions}")
    return logs if names == logs.columns else logs.toDF(*names)


def drop_empty_rows(logs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that are null or NaN in all of ``columns`` (default: every column)."""
    return logs.filter(
        ~all_missing(logs.schema[name] for name in columns or logs.columns)
    )


def drop_negative_rows(logs: DataFrame) -> DataFrame:
    """Drop rows with any negative measure, using a filter that supports predicate pushdown."""
    predicates = [
        f"({missing_sql(field)} OR {field.name} >= 0)"
        for field in _get_measure_fields(logs)
    ]
    return logs.filter(" AND ".join(predicates)) if predicates else logs


def has_negative_measure() -> Column:
    """Return a non-null boolean column that is true if any measure is negative."""
    return F.expr(f"coalesce({' OR '.join(f'{name} < 0' for name in MEASURES)}, false)")


def clean_values(
    logs: DataFrame,
    unknown_text: str | None = UNKNOWN_TEXT,
    supplied: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Fill missing measures with 0, standardise age and gender, and cast interest to string.

    Rows may come from files with different schemas. ``supplied`` maps a column name to a predicate
    that is true for rows whose source file had that column; in other rows it stays null.
    """
    cleaned = {
        field.name: F.expr(f"if({missing_sql(field)}, 0, {field.name})")
        for field in _get_measure_fields(logs)
    }
    if "age" in logs.columns:
        cleaned["age"] = F.coalesce(strip(F.col("age")), F.lit(unknown_text))
    if "gender" in logs.columns:
        cleaned["gender"] = F.coalesce(
            F.lower(strip(F.col("gender"))), F.lit(unknown_text)
        )
    if "interest" in logs.columns:
        cleaned["interest"] = cast_interest_to_string(logs.schema["interest"])
    if supplied:
        cleaned = {
            name: F.when(supplied(name), value) for name, value in cleaned.items()
        }
    return logs.withColumns(cleaned)


def cast_interest_to_string(field: StructField) -> Column:
    """Cast the interest code to string, filling missing values with ``UNKNOWN_INTEREST``.

    Some tools store nullable integers as floats, so a code such as 12.0 is formatted as "12".
    """
    string_expr = "CAST(interest AS STRING)"
    if is_floating(field):
        integer_expr = "try_cast(interest AS BIGINT)"
        string_expr = f"if({integer_expr} = interest, CAST({integer_expr} AS STRING), {string_expr})"
    return F.expr(f"if({missing_sql(field)}, '{UNKNOWN_INTEREST}', {string_expr})")


def rejection_reason(logs: DataFrame) -> Column:
    """Return each row's rejection reason, ``empty`` or ``negative``, or null if it is valid."""
    return F.when(has_negative_measure(), "negative").when(
        all_missing(logs.schema), "empty"
    )


def rejected_rows(logs: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, adding ``reason`` and ``negative_columns``."""
    return logs.withColumns(
        {
            "reason": rejection_reason(logs),
            "negative_columns": matching_labels(
                {name: F.expr(f"{name} < 0") for name in MEASURES}
            ),
        }
    ).filter("reason IS NOT NULL")


def _get_measure_fields(logs: DataFrame) -> list[StructField]:
    return [field for field in logs.schema if field.name in MEASURES]
