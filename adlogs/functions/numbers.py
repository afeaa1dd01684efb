"""Numeric parsing, null and NaN checks, and conversion to cents."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from adlogs.functions.text import quoted

# Spark's casts also accept "7d", "Infinity" and hexadecimal, so validate with a regex first.
UNSIGNED_DIGITS = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_DECIMAL_NUMBER = rf"\A *+[+-]?{UNSIGNED_DIGITS}(?:[eE][+-]?[0-9]++)? *+\z"
_PLAIN_INTEGER = r"\A-?[0-9]{1,18}\z"


def is_floating(field: StructField) -> bool:
    """Return whether a column has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def missing_sql(field: StructField) -> str:
    """Build a SQL predicate that checks whether a column is null or NaN."""
    name = quoted(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if is_floating(field)
        else f"({name} IS NULL)"
    )


def all_missing(fields: Iterable[StructField]) -> Column:
    """Return true if all the given columns are null or NaN."""
    return F.expr(" AND ".join(map(missing_sql, fields)))


def missing_count(fields: Iterable[StructField]) -> Column:
    """Count how many of the given columns are null or NaN in each row."""
    return F.expr(" + ".join(f"CAST({missing_sql(field)} AS INT)" for field in fields))


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, fraction, exponent and outer spaces; null if invalid."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integral value (``12``, ``12.0``, ``1.2e1``); null if invalid or beyond 64 bits.

    Integrality is checked on the digits. Casting through a double would corrupt ids above 2**53
    and would round ``1.00000000000000001`` to 1.
    """
    mantissa = F.regexp_extract(text, r"[0-9.]+", 0)
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1)
    shift = F.when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    decimal_pos = F.length(F.substring_index(mantissa, ".", 1)) + shift
    last_nonzero_pos = F.length(F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0")))
    return (
        F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_NUMBER), None)
        .when(last_nonzero_pos == 0, 0)
        .when(
            last_nonzero_pos <= decimal_pos,
            text.try_cast("decimal(19,0)").try_cast("bigint"),
        )
    )


def to_cents(amount: str) -> Column:
    """Convert an amount to cents with decimal half-up rounding: 1.005 becomes 101."""
    return F.expr(f"CAST(CAST({amount} AS DECIMAL(19, 2)) * 100 AS BIGINT)")
