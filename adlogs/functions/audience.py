"""Gender labels and age groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlogs.functions.numbers import UNSIGNED_DIGITS
from adlogs.schema import UNKNOWN_TEXT

# The dash separates the bounds of an age group, so a bound never contains a minus sign.
_PADDING = r"\p{IsWhite_Space}*+"
_BOUND = rf"{_PADDING}(\+?{UNSIGNED_DIGITS}(?:[eE]\+?[0-9]++)?){_PADDING}"
_RANGE = rf"{_BOUND}-{_BOUND}(?:-|\z)"
_VALID_AGE = rf"\A(?:{_RANGE}|{_BOUND}\z|{_PADDING}(?i:{UNKNOWN_TEXT}){_PADDING}\z)"
# Fast path: nearly every age has this format, which parses at a quarter of the cost of the others.
_SIMPLE_RANGE = r"\A[0-9]{1,3}-[0-9]{1,3}\z"


def gender_label(gender: Column) -> Column:
    """Return ``Male`` for exactly ``m``, ``Female`` for exactly ``f``, otherwise ``Other``."""
    return (
        F.when(gender == "m", "Male").when(gender == "f", "Female").otherwise("Other")
    )


def is_valid_age(age: Column) -> Column:
    """Return true for an unknown age, a number, or a range whose first two parts are numeric."""
    return age.isNull() | age.rlike(_VALID_AGE)


def age_midpoint(age: Column) -> Column:
    """Return the mean of the first two parts of a range like ``30-34``, or null if not a range."""
    simple_low, simple_high = (
        F.substring_index(age, "-", n).try_cast("int") for n in (1, -1)
    )
    low, high = (
        F.regexp_extract(age, rf"\A{_RANGE}", group).try_cast("double")
        for group in (1, 2)
    )
    return F.when(age.rlike(_SIMPLE_RANGE), (simple_low + simple_high) / 2).when(
        age.rlike(rf"\A{_RANGE}"), (low + high) / 2
    )
