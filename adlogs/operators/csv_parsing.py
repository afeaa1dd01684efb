"""Join CSV lines to their file headers, parse typed fields and detect malformed records.

Each line is assigned the first ``outcome`` that applies:

- ``blank``: the line contains only spaces and tabs;
- ``unknown_file``, ``bad_header``: the header is missing, has duplicate columns or is not UTF-8;
- ``not_utf8``, ``unclosed_quote``, ``too_many_fields``, ``bad_number``: the line is malformed;
- ``empty``, ``negative``: the line parses, but cleaning drops it;
- ``staged``: the line becomes a staging row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from adlogs.functions.csv_fields import (
    MISSING_TOKENS,
    has_unclosed_quote,
    is_blank,
    is_missing_sql,
    null_if_missing,
    split_fields,
)
from adlogs.functions.logic import any_of
from adlogs.functions.numbers import parse_decimal, parse_integer
from adlogs.functions.text import BYTE_ORDER_MARK, normalised_header_field
from adlogs.operators.cleaning import clean_values, has_negative_measure
from adlogs.operators.joins import broadcast_if_small, join_null_safe
from adlogs.schema import EXPORT_COLUMNS, LOG_COLUMNS, LOG_SCHEMA, MEASURES

MALFORMED_OUTCOMES = ("not_utf8", "unclosed_quote", "too_many_fields", "bad_number")
INVALID_OUTCOMES = ("unknown_file", "bad_header", *MALFORMED_OUTCOMES)
PARSED_OUTCOMES = ("empty", "negative", "staged")

_INTEGER_COLUMNS = tuple(
    field.name for field in LOG_SCHEMA if field.dataType == LongType()
)
_TEXT_COLUMNS = ("age", "gender", "ad_name")
# Normalised names never contain spaces, so this cannot collide with an export column.
_MISSING_COLUMNS_FIELD = "absent columns"


def parse_headers(files: DataFrame) -> DataFrame:
    """Build a lookup table of each file's normalised ``columns`` and ``bad_header`` flag."""
    names = split_fields(F.ltrim(F.try_validate_utf8("header"), F.lit(BYTE_ORDER_MARK)))
    has_duplicates = F.expr(
        "array_size(array_distinct(array_compact(columns))) < array_size(columns)"
    )
    return broadcast_if_small(
        files.withColumn("columns", F.transform(names, normalised_header_field)).select(
            "file_id",
            "file_name",
            "columns",
            (F.isnull("columns") | has_duplicates).alias("bad_header"),
        )
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each line's ``outcome``, its leftmost ``bad_column`` and its typed ``record``.

    The record holds the export columns, and ``extras`` maps any others to their string values.
    Missing trailing fields are null. Columns missing from the file are also null and are listed in
    ``absent``.
    """
    joined = join_null_safe(lines, _get_column_positions(headers), ["file_id"], "left")
    typed_columns = {
        name: parse_integer(F.expr(_field_expr(name))) for name in _INTEGER_COLUMNS
    }
    typed_columns["spent"] = parse_decimal(F.expr(_field_expr("spent")))
    typed_columns |= {
        name: null_if_missing(_field_expr(name)) for name in _TEXT_COLUMNS
    }
    extras = (
        "transform_values(extra_slots, (name, slot) -> get(fields, slot)) AS extras"
    )
    return (
        joined.withColumn("fields", split_fields(F.col("line")))
        .withColumns({**typed_columns, "outcome": _line_outcome()})
        .withColumn("bad_column", F.when(F.isnull("outcome"), _leftmost_bad_column()))
        .select(
            *lines.columns,
            F.coalesce("outcome", _record_outcome()).alias("outcome"),
            "bad_column",
            "absent",
            F.struct(*EXPORT_COLUMNS).alias("record"),
            F.expr(extras),
        )
    )


def summarise_files(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Summarise each file's load status, missing measures, extra columns and line counts.

    Invalid files are rejected entirely, as ``bad_header`` or ``bad_lines``, with null row counts.
    """
    counts = parsed.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        *[
            F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
            for outcome in ("blank", *MALFORMED_OUTCOMES, *PARSED_OUTCOMES)
        ],
    )
    status = (
        F.when(F.col("bad_header"), "bad_header")
        .when(F.greatest(*MALFORMED_OUTCOMES) > 0, "bad_lines")
        .otherwise("loaded")
    )
    summary_columns = {
        "status": status,
        "missing_measures": F.sort_array(_missing_from_header(MEASURES)),
        "extra_columns": F.sort_array(
            F.array_except("columns", F.lit(list(LOG_COLUMNS)))
        ),
    }
    return (
        headers.join(counts, "file_id", "left")
        .fillna(0)
        .withColumns(summary_columns)
        .selectExpr(
            "file_id",
            "file_name",
            *summary_columns,
            "line_count",
            "blank AS blank_lines",
            *[
                f"if(status = 'loaded', {outcome}, NULL) AS {outcome}_rows"
                for outcome in PARSED_OUTCOMES
            ],
            *MALFORMED_OUTCOMES,
        )
    )


def staged_rows(
    parsed: DataFrame, keep: Sequence[str] = (), extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, cleaned record and ``extra_columns`` of each staged line."""
    raw_extras = {name: F.col("extras")[name] for name in extra_columns}
    extras = [
        F.when(~value.isin(*MISSING_TOKENS), value).alias(name)
        for name, value in raw_extras.items()
    ]
    missing_columns = F.col("absent").alias(_MISSING_COLUMNS_FIELD)
    staged_df = parsed.filter("outcome = 'staged'").select(
        *keep, "record.*", *extras, missing_columns
    )
    return clean_values(
        staged_df, supplied=lambda name: ~F.array_contains(_MISSING_COLUMNS_FIELD, name)
    ).drop(_MISSING_COLUMNS_FIELD)


def _get_column_positions(headers: DataFrame) -> DataFrame:
    """Return each column's zero-based position in its file, or -1 if the column is missing."""
    positions = [
        f"int(array_position(columns, '{name}')) - 1 AS {name}"
        for name in EXPORT_COLUMNS
    ]
    entries = "transform(columns, (name, slot) -> struct(name, slot))"
    extra_positions = (
        f"map_from_entries(filter({entries}, it -> it.name NOT IN {EXPORT_COLUMNS}))"
    )
    return headers.select(
        "file_id",
        "bad_header",
        F.size("columns").alias("width"),
        _missing_from_header(LOG_COLUMNS).alias("absent"),
        F.expr(f"struct({', '.join(positions)}) AS slots"),
        F.expr(f"if(bad_header, NULL, {extra_positions}) AS extra_slots"),
    )


def _missing_from_header(names: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(names)), "columns")


def _field_expr(name: str) -> str:
    return f"get(fields, slots.{name})"


def _line_outcome() -> Column:
    """Return the outcome if it can be determined before parsing numbers, otherwise null."""
    return (
        F.when(is_blank(F.col("line")), "blank")
        .when(F.isnull("width"), "unknown_file")
        .when(F.col("bad_header"), "bad_header")
        .when(~F.is_valid_utf8("line"), "not_utf8")
        .when(has_unclosed_quote(F.col("fields")), "unclosed_quote")
        .when(F.expr("size(fields) > width"), "too_many_fields")
        .when(F.expr(f"forall(fields, field -> {is_missing_sql('field')})"), "empty")
    )


def _record_outcome() -> Column:
    return (
        F.when(F.isnotnull("bad_column"), "bad_number")
        .when(has_negative_measure(), "negative")
        .otherwise("staged")
    )


def _leftmost_bad_column() -> Column:
    """Return the name of the first numeric column whose value is present but fails to parse.

    A separate expression per column would make the generated method too large for the JVM to
    compile.
    """
    names = (*_INTEGER_COLUMNS, "spent")
    field_structs = ", ".join(
        f"(slots.{n} AS slot, '{n}' AS name, isnull({n}) AS unread)" for n in names
    )
    is_invalid = f"it.unread AND NOT {is_missing_sql('get(fields, it.slot)')}"
    leftmost = F.expr(
        f"array_min(filter(array({field_structs}), it -> {is_invalid})).name"
    )
    return F.when(any_of(map(F.isnull, names)), leftmost)
